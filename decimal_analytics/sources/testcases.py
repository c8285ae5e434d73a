"""Reading the test cases of xUnit reports that are held as text in a column."""

from __future__ import annotations

import re
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
TESTCASE = pa.struct(
    [
        ("position", pa.int32()),
        ("classname", pa.string()),
        ("name", pa.string()),
        ("seconds", pa.float64()),
        ("outcome", pa.string()),
        ("message", pa.string()),
    ]
)
TESTCASES_DDL = (
    "array<struct<position: int, classname: string, name: string, seconds: double, outcome: string, message: string>>"
)
# Children of a test case that tell its outcome, the stronger first.
OUTCOMES = {"error": "errored", "failure": "failed"}


def parse_testcases(text: str | None) -> list[dict] | None:
    """The ``testcase`` elements of a report in document order; None if it is not a well-formed document."""
    cases, open_elements = [], []  # an open element is its name, its case and the text it collects

    def start(name: str, attributes: dict[str, str]) -> None:
        case, collected = None, open_elements[-1][2] if open_elements else None
        if name == "testcase":
            time = attributes.get("time", "").strip()
            case = {
                "position": len(cases) + 1,
                "classname": attributes.get("classname"),
                "name": attributes.get("name"),
                "seconds": float(time) if NUMBER.fullmatch(time) else None,
            }
            cases.append(case)
        elif name in OUTCOMES and open_elements and (parent := open_elements[-1][1]) is not None and name not in parent:
            collected = parent[name] = []
        open_elements.append((name, case, collected))

    def characters(data: str) -> None:
        if open_elements[-1][2] is not None:
            open_elements[-1][2].append(data)

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.CharacterDataHandler = start, characters
    parser.EndElementHandler = lambda name: open_elements.pop()
    try:
        parser.Parse(text or "", True)
    except (expat.ExpatError, UnicodeEncodeError):
        return None
    for case in cases:
        found = next((child for child in OUTCOMES if child in case), None)
        case["outcome"] = OUTCOMES.get(found, "passed")
        case["message"] = "".join(case.get(found, ())) or None
        for child in OUTCOMES:
            case.pop(child, None)
    return cases


def testcases(report: Column) -> Column:
    """Test cases of each report as an array of structs; null where the text is no well-formed XML document."""

    @F.arrow_udf(TESTCASES_DDL)
    def parse(reports: pa.Array) -> pa.Array:
        return pa.array(map(parse_testcases, reports.to_pylist()), pa.list_(TESTCASE))

    return parse(report)

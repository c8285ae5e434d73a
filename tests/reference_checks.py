"""A plain-Python statement of the check rules, used to cross-check the Spark jobs.

Row by row with Python's ``decimal`` module (80 digits, half-up rounding);
slow, but independent of Spark's decimal types.
"""

import re
from decimal import ROUND_HALF_UP, Decimal, getcontext

getcontext().prec = 80

NUMERIC = re.compile(r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$")
SPACE = " \t\n\r\f\x0b"


def parse(text, places=6):
    if text is None:
        return "missing", None
    s = text.strip(SPACE)
    if not NUMERIC.match(s):
        return "bad", None
    v = Decimal(s).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal(10) ** (18 - places):
        return "bad", None
    return "ok", v + 0


def status(op, a, b, places=6, check_op=True):
    o = op.strip(SPACE).lower() if op is not None else None
    if check_op and o not in ("multiply", "divide"):
        return "bad_operation", None, None, o
    sa, va = parse(a, places)
    sb, vb = parse(b, places)
    if "bad" in (sa, sb):
        return "bad_operand", None, None, o
    if "missing" in (sa, sb):
        return "null_input", None, None, o
    if o == "divide" and vb == 0:
        return "zero_divisor", None, None, o
    return "ok", va, vb, o


def result(o, va, vb):
    if o == "multiply":
        return va * vb
    return (va / vb).quantize(Decimal("1e-20"), rounding=ROUND_HALF_UP)


def whole(x):
    return x.quantize(Decimal(1), rounding=ROUND_HALF_UP) + 0


def latest_corrections(updates):
    """call_id -> expected in effect, from (call_id, expected, updated_at) rows."""
    best = {}
    for call_id, expected, updated_at in updates:
        key = (updated_at, expected is not None, expected if expected is not None else 0)
        if call_id not in best or key > best[call_id][0]:
            best[call_id] = (key, expected)
    return {k: v[1] for k, v in best.items()}


def latest_deliveries(calls):
    """One record per call: the delivery with the highest attempt."""
    best = {}
    for c in calls:
        if c["call_id"] not in best or c["attempt"] > best[c["call_id"]]["attempt"]:
            best[c["call_id"]] = c
    return list(best.values())


def _shown(x):
    return "NULL" if x is None else str(x)


def verdicts(calls, updates):
    """call_id -> (run_id, test_id, status, actual, expected, verdict, detail)."""
    latest = latest_corrections(updates)
    out = {}
    for c in latest_deliveries(calls):
        st, va, vb, o = status(c["op"], c["a_raw"], c["b_raw"])
        exp = latest[c["call_id"]] if c["call_id"] in latest else c["expected"]
        act = whole(result(o, va, vb)) if st == "ok" else None
        if st in ("bad_operation", "bad_operand", "zero_divisor"):
            v, det = "errored", st
        elif act == exp:
            v, det = "passed", None
        else:
            v, det = "failed", f"{_shown(act)} <> {_shown(exp)}"
        out[c["call_id"]] = (c["run_id"], c["test_id"], st, act, exp, v, det)
    return out

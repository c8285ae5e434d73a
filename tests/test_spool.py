"""Spooled reports: trailer audit, report folders and the watched-folder stream."""

import re

import pyarrow.parquet as pq

from decimal_analytics.plans import reports
from decimal_analytics.streaming.jobs import stream_spool_cleanup

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def _split(text):
    return LINE.findall(text)


def test_trailer_audit_matches_python(spark, data_root):
    base = data_root / "odd"
    rows = [r for r in pq.read_table(base / "spool_reports.parquet").to_pylist() if r["body"] is not None]
    want = {}
    for r in rows:
        parts = _split(r["body"])
        kept = "".join(parts[:-3]) if len(parts) > 3 else ""
        removed = r["body"][len(kept):]
        want[r["report_id"]] = (len(parts), removed, kept.rstrip("\r\n").endswith("</testsuites>"))
    got = {r.report_id: (r.n_lines, r.removed, r.closed) for r in reports.spool_trailer_audit(spark, str(base)).collect()}
    assert got == want


# Made-up report bodies: CRLF line ends, a missing final newline, an empty
# file, non-ASCII text and short files.
BODIES = {
    1: "<testsuites>\r\n<testcase a/>\r\n</testsuites>\r\nt1\r\nt2\r\nt3\r\n",
    2: "<testsuites>\n<testcase é/>\n</testsuites>\nt1\nt2\nt3",
    3: "",
    4: "one\ntwo\n",
    5: "a\n\n\n\nb\n",
}


def _write_files(folder, bodies):
    folder.mkdir(parents=True, exist_ok=True)
    for report_id, body in bodies.items():
        (folder / f"{report_id}.xml").write_bytes(body.encode("utf-8"))


def _expected(bodies):
    out = {}
    for report_id, body in bodies.items():
        parts = _split(body)
        out[report_id] = (len(parts), "".join(parts[:-3]) if len(parts) > 3 else "")
    return out


def test_folder_load(spark, tmp_path):
    _write_files(tmp_path / "in", BODIES)
    got = {r.report_id: (r.n_lines, r.body) for r in reports.spool_folder_load(spark, str(tmp_path / "in")).collect()}
    assert got == _expected(BODIES)


def test_watched_folder_processes_each_file_once(spark, tmp_path):
    watched, out = tmp_path / "watched", str(tmp_path / "out")
    first = {k: v for k, v in BODIES.items() if k <= 2}
    _write_files(watched, first)
    stream_spool_cleanup(spark, str(watched), out_dir=out)
    _write_files(watched, {k: v for k, v in BODIES.items() if k > 2})
    stream_spool_cleanup(spark, str(watched), out_dir=out)
    result = stream_spool_cleanup(spark, str(watched), out_dir=out)  # a restart with nothing new
    rows = result.collect()
    assert len(rows) == len(BODIES)
    assert {r.report_id: (r.n_lines, r.body) for r in rows} == _expected(BODIES)


def test_spool_cleanup_replaces_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    first = reports.spool_cleanup(spark, sf0001, out).count()
    second = reports.spool_cleanup(spark, sf0001, out).count()
    assert first == second == spark.read.parquet(f"{sf0001}/spool_reports.parquet").count()

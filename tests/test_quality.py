"""Checks on uploads: quarantine reasons, manifests, repeated reads and
resent files.  All files and lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from ledgerlens.operators import quality as Q

RAW = (
    "src_file string, line_no long, landed_at timestamp_ntz, txn_date string, "
    "domain string, location string, value string, txn_count string"
)
T1, T2, T3 = dt.datetime(2022, 1, 2), dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 9)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_quarantine_first_reason_and_one_row_per_line(spark):
    rows = [
        ("f", 2, T1, "bad", "x", None, "n/a", "n/a"),
        ("f", 3, T1, "2022-01-01", "FUEL", "A", "1,000", "5"),
        ("f", 4, T1, "2022-01-01", "FUEL", "A", "10", "n/a"),
        ("f", 5, T1, "2022-01-01", "FUEL", "   ", "10", "5"),
        ("f", 6, T1, "2022-01-01", "MISC", "A", "10", "5"),
        ("f", 6, T1, "2022-01-01", "MISC", "A", "10", "5"),
        ("f", 7, T1, "2022-01-01", " fuel ", "A", "10.5", "5.0"),
    ]
    codes = spark.createDataFrame([("FUEL", "Fuel")], "domain string, title string")
    judged = Q.judge_lines(_raw(spark, rows), codes)
    got = {(r.line_no): r.reason for r in Q.quarantine(judged).collect()}
    assert got == {2: "bad_date", 3: "bad_value", 4: "bad_count", 5: "no_location", 6: "unknown_domain"}
    clean = Q.clean_lines(judged).collect()
    assert [(r.line_no, r.value, r.txn_count) for r in clean] == [(7, 10, 5)]


def test_manifest_check_status(spark):
    uploads = spark.createDataFrame(
        [
            ("a", T1, "Date,Domain,Location,Value,Transaction_count", 2),
            ("b", T1, "location, DATE,domain,transaction_count,value", 3),
            ("c", T1, "Date,Domain,Location,Value,Txn_Count", 1),
            ("d", T1, "Date,Domain,Location,Value,Transaction_count", None),
            ("e", T1, "Date,Domain,Location,Value,Transaction_count", 1),
            ("g", T1, "Date,Date,Location,Value,Transaction_count", 1),
        ],
        "src_file string, landed_at timestamp_ntz, header string, declared_rows long",
    )
    rows = _raw(spark, [
        ("a", 2, T1, None, None, None, None, None),
        ("a", 2, T1, None, None, None, None, None),
        ("b", 2, T1, None, None, None, None, None),
        ("e", 2, T1, None, None, None, None, None),
        ("e", 3, T1, None, None, None, None, None),
    ])
    got = {r.src_file: (r.lines, r.distinct_lines, r.header_ok, r.status) for r in Q.manifest_check(uploads, rows).collect()}
    assert got == {
        "a": (2, 1, True, "short"), "b": (1, 1, True, "short"), "c": (0, 0, False, "bad_header"),
        "d": (0, 0, True, "no_manifest"), "e": (2, 2, True, "long"), "g": (0, 0, False, "bad_header"),
    }


def test_resent_files_exact_copies_only(spark):
    base = [("2022-01-01", "FUEL", "A", "10", "5"), ("2022-01-01", None, "B", "7", None)]
    rows = []
    for name, landed in (("orig", T1), ("copy", T2), ("copy2", T3)):
        rows += [(name, i + 2, landed, *b) for i, b in enumerate(base)]
    rows.append(("copy2", 2, T3, "2022-01-01", "FUEL", "A", "10", "5"))
    # A near copy: the NULL moves to another column, which must not match.
    rows += [("near", 2, T2, "2022-01-01", "FUEL", "A", "10", "5"), ("near", 3, T2, "2022-01-01", "B", None, "7", None)]
    # A file whose lines are a subset of another's is no copy either.
    rows += [("part", 2, T3, "2022-01-01", "FUEL", "A", "10", "5")]
    got = sorted(tuple(r) for r in Q.resent_files(_raw(spark, rows)).collect())
    assert got == [("copy", T2, "orig", T1, 2), ("copy2", T3, "orig", T1, 2)]


def test_duplicate_lines(spark):
    rows = _raw(spark, [("a", 2, T1, None, None, None, None, None)] * 3 + [("b", 2, T1, None, None, None, None, None)])
    assert [tuple(r) for r in Q.duplicate_lines(rows).collect()] == [("a", 2, 3)]


def test_write_ledger_split_writes_both_tables_once(spark, small_dir, scratch_dir):
    import os

    from ledgerlens.plans import quality as plan_quality
    from ledgerlens.plans.reports import typed_ledger

    out = os.path.join(scratch_dir, "split")
    paths = plan_quality.write_ledger_split(spark, small_dir, out)
    quarantined = spark.read.parquet(paths["quarantine"])
    clean = spark.read.parquet(paths["clean_ledger"])
    want_bad = plan_quality.ledger_quarantine(spark, small_dir)
    assert sorted(map(tuple, quarantined.collect()), key=repr) == sorted(map(tuple, want_bad.collect()), key=repr)
    # Every line is either set aside or clean; copies of clean lines stay.
    bad_keys = {(r.src_file, r.line_no) for r in quarantined.collect()}
    typed = typed_ledger(spark, small_dir).collect()
    assert clean.count() == sum(1 for r in typed if (r.src_file, r.line_no) not in bad_keys)


def test_lines_are_counted_in_blocks(spark):
    numbers = [-1, -1, 0, 63, 64, 64, 64, 130, None, None]
    rows = spark.createDataFrame([("a", n) for n in numbers], "src_file string, line_no long")
    uploads = spark.createDataFrame(
        [("a", dt.datetime(2022, 1, 1), "Date", 6)],
        "src_file string, landed_at timestamp_ntz, header string, declared_rows long",
    )
    repeated, checked = Q.duplicate_lines(rows), Q.manifest_check(uploads, rows)
    assert {tuple(r) for r in repeated.collect()} == {("a", -1, 2), ("a", 64, 3), ("a", None, 2)}
    assert [(r.lines, r.distinct_lines) for r in checked.collect()] == [(10, 5)]
    # No task holds a group for each line.
    for found in (repeated, checked):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"keys=\[[^\]]*line_no#\d+L?[,\]]", plan)


def test_possible_copies_are_few_and_miss_none(spark):
    def lines(name, landed, values):
        return [(name, i + 2, landed, "2022-01-01", "FUEL", "A", str(v), "1") for i, v in enumerate(values)]

    first, mended = list(range(50)), [*range(25), 99, *range(26, 50)]
    rows = lines("a", T1, first) + lines("b", T1, range(100, 150)) + lines("c", T1, range(200, 203))
    # One file is sent again with a line changed, and that one once more, partly read twice.
    rows += lines("a2", T2, mended) + lines("a3", T3, mended) + lines("a3", T3, mended[:20])
    raw = _raw(spark, rows)
    found = {r.src_file for r in Q.possible_copies(raw).collect()}
    assert {"a2", "a3"} <= found <= {"a", "a2", "a3"}
    assert [(r.src_file, r.first_file, r.lines) for r in Q.resent_files(raw).collect()] == [("a3", "a2", 50)]

"""Streaming reports equal the batch reports after restarts.

Lines are made up for the test and land in two waves; the query is started
again from its checkpoint after each wave.
"""

from __future__ import annotations

import datetime as dt
import os

from ledgerlens.operators import reports as R
from ledgerlens.operators import quality as Q
from ledgerlens.operators.typing import type_ledger
from ledgerlens.streaming import ledger_stream as S

SCHEMA = S.LINE_SCHEMA


def _wave(day):
    t = dt.datetime(2022, 1, day, 9)
    return [
        (f"f{day}", 2, t, f"2022-01-{day:02d}", "FUEL", "A", "10", "5"),
        (f"f{day}", 3, t, "2021-11-01", "FUEL", "B", "7.5", None),
        (f"f{day}", 4, t, "junk", None, None, "n/a", "3"),
        (f"f{day}", 4, t, "junk", None, None, "n/a", "3"),
    ]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _run_waves(spark, scratch_dir, update):
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    lines = []
    for day in (1, 2):
        wave = _wave(day)
        lines += wave
        spark.createDataFrame(wave, SCHEMA).write.parquet(os.path.join(landing, f"wave_{day}"))
        update(S.read_landing(spark, landing, 1), out, ckpt)
    return spark.createDataFrame(lines, SCHEMA), out


def test_stream_location_totals(spark, scratch_dir):
    lines, out = _run_waves(spark, scratch_dir, S.update_location_totals)
    assert _rows(S.location_totals_result(spark, out)) == _rows(R.location_totals(type_ledger(lines)))


def test_stream_daily_domain_avg_counts_late_lines(spark, scratch_dir):
    lines, out = _run_waves(spark, scratch_dir, S.update_daily_domain_avg)
    assert _rows(S.daily_domain_avg_result(spark, out)) == _rows(R.daily_domain_avg_value(type_ledger(lines)))


def test_stream_quarantine(spark, scratch_dir):
    codes = spark.createDataFrame([("FUEL", "Fuel")], "domain string, title string")
    lines, out = _run_waves(
        spark, scratch_dir, lambda l, o, c: S.update_quarantine(l, codes, o, c)
    )
    want = Q.quarantine(Q.judge_lines(lines, codes))
    assert _rows(S.quarantine_result(spark, out)) == _rows(want)
    assert len(S.clean_ledger_result(spark, out).collect()) == 2


def test_replayed_batch_is_read_once(spark, scratch_dir):
    lines, out = _run_waves(spark, scratch_dir, S.update_domain_priority)
    # A batch written twice, as after a restart in the middle of a batch.
    first = spark.read.parquet(os.path.join(out, "domain_priority", "batch=0"))
    first.drop("attempt").write.parquet(os.path.join(out, "domain_priority", "batch=0", "attempt=zzz"))
    assert _rows(S.domain_priority_result(spark, out)) == _rows(R.domain_priority(type_ledger(lines)))


def _leave_unfinished_attempt(spark, out, name):
    """A part of batch 0 as a stopped run leaves it, with a name that sorts first."""
    batch = os.path.join(out, name, "batch=0")
    part = spark.read.parquet(batch).drop("attempt").limit(0)
    part.write.parquet(os.path.join(batch, "attempt=a0"))


def test_unfinished_attempt_is_ignored(spark, scratch_dir):
    lines, out = _run_waves(spark, scratch_dir, S.update_location_totals)
    _leave_unfinished_attempt(spark, out, "location_totals")
    assert _rows(S.location_totals_result(spark, out)) == _rows(R.location_totals(type_ledger(lines)))


def test_unfinished_quarantine_attempt_is_ignored(spark, scratch_dir):
    codes = spark.createDataFrame([("FUEL", "Fuel")], "domain string, title string")
    lines, out = _run_waves(
        spark, scratch_dir, lambda l, o, c: S.update_quarantine(l, codes, o, c)
    )
    for name in ("quarantine", "clean_ledger"):
        batch = os.path.join(out, name, "batch=0")
        full = spark.read.parquet(batch).drop("attempt")
        full.union(full).write.parquet(os.path.join(batch, "attempt=a0"))
    assert _rows(S.quarantine_result(spark, out)) == _rows(Q.quarantine(Q.judge_lines(lines, codes)))
    assert len(S.clean_ledger_result(spark, out).collect()) == 2


def test_compaction_keeps_results_and_covers_earlier_batches(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    lines = []
    for day in (1, 2, 3):
        wave = _wave(day)
        lines += wave
        spark.createDataFrame(wave, SCHEMA).write.parquet(os.path.join(landing, f"wave_{day}"))
        S.update_location_totals(S.read_landing(spark, landing, 1), out, ckpt)
        if day == 2:
            upto = S.compact(spark, out, "location_totals", ["location"])
            assert upto is not None
            # A second snapshot of the same batch is harmless.
            assert S.compact(spark, out, "location_totals", ["location"]) == upto
    all_lines = spark.createDataFrame(lines, SCHEMA)
    assert _rows(S.location_totals_result(spark, out)) == _rows(R.location_totals(type_ledger(all_lines)))
    newer = S.current_rows(spark, out, "location_totals")
    assert newer.where(newer.batch < upto).count() == 0


def test_each_line_passes_once(spark, scratch_dir):
    def file(name, day, texts):
        landed = dt.datetime(2022, 1, day, 9)
        return [(name, i, landed, "2022-01-01", "FUEL", text, "1", "2") for i, text in enumerate(texts, 2)]

    first = file("a", 1, "xyz") + file("a", 1, "x")  # one line read twice
    waves = [
        first + file("b", 2, "xy"),
        # A resent file, one that differs in a line, and one of the same wave again.
        file("c", 3, "xyz") + file("d", 3, "xyq") + file("e", 4, "xyq"),
        # Made-up trouble: a file read again, and the rest of another.
        first + file("b", 2, "xyzw"),
    ]
    landing, out, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ckpt"))
    seen = []
    for number, wave in enumerate(waves):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"wave_{number}"))
        S.pass_lines_once(S.read_landing(spark, landing, 1), out, ckpt)
        now = [(r.src_file, r.line_no, r.location) for r in S.passed_lines_result(spark, out).collect()]
        assert set(seen) <= set(now)
        seen = now
    want = [("a", i, t) for i, t in enumerate("xyz", 2)] + [("d", i, t) for i, t in enumerate("xyq", 2)]
    assert sorted(seen) == sorted(want + [("b", i, t) for i, t in enumerate("xyzw", 2)])


def test_overdue_uploads_are_warned_of_once(spark, scratch_dir):
    def day(number, hour=0):
        return dt.datetime(2022, 1, number, hour)

    slips = [
        ("on_time", 1, 1, day(1).date()), ("late", 1, 2, day(1).date()), ("missing", 1, 3, day(2).date()),
        ("first", 1, 4, day(1).date()), ("again", 1, 4, None), ("undated", 2, 1, None), ("later", 2, 2, day(9).date()),
    ]
    uploads = [
        [("on_time", day(4, 23)), ("again", day(3))],
        [("no slip", day(6))],
        [("late", day(7)), ("first", day(7)), ("undated", day(8))],
    ]
    folders = [os.path.join(scratch_dir, name) for name in ("slips", "uploads")]
    out, ckpt = (os.path.join(scratch_dir, n) for n in ("out", "ckpt"))
    warned = []
    for number, landed in enumerate(uploads):
        part = slips[:4] if number == 0 else slips[4:] if number == 1 else []
        spark.createDataFrame(part, S.SLIP_SCHEMA).write.parquet(f"{folders[0]}/{number}")
        spark.createDataFrame(landed, S.UPLOAD_SCHEMA).write.parquet(f"{folders[1]}/{number}")
        S.update_overdue_uploads(S.read_notices(spark, *folders), out, ckpt)
        warned.append(sorted((r.branch_id, r.seq_no) for r in S.overdue_warnings(spark, out).collect()))
    # Both are warned of before the late one lands.
    assert warned == [[], [(1, 2), (1, 3)], [(1, 2), (1, 3)]]
    assert {(r.branch_id, r.seq_no): (r.landed_at, r.status) for r in S.upload_status(spark, out).collect()} == {
        (1, 1): (day(4, 23), "on_time"), (1, 2): (day(7), "late"), (1, 3): (None, "missing"),
        (1, 4): (day(3), "on_time"), (2, 1): (day(8), "undated"), (2, 2): (None, "missing"),
    }

"""Taking in landed files run after run.  All uploads are made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import reports as R
from ledgerlens.operators.clean_ledger import city_grain
from ledgerlens.plans import intake

HEAD = "Date,Domain,Location,Value,Transaction_count\n"


def _sent(spark, small_dir):
    """A file of the ledger as CSV, to be sent again."""
    rows = spark.read.parquet(f"{small_dir}/ledger_rows.parquet")
    name = rows.orderBy("landed_at", "src_file").first().src_file
    lines = rows.where(rows.src_file == name).dropDuplicates(["line_no"]).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(2, len(lines) + 2))

    def quoted(text):
        return '"' + text.replace('"', '""') + '"' if text else ""

    fields = [[r.txn_date, r.domain, r.location, r.value, r.txn_count] for r in lines]
    return name, len(lines), HEAD + "".join(",".join(map(quoted, row)) + "\n" for row in fields)


def test_files_are_taken_once_and_copies_left_out(spark, small_dir, scratch_dir):
    city = spark.read.parquet(f"{small_dir}/city_directory.parquet").first()
    domain = spark.read.parquet(f"{small_dir}/domain_codes.parquet").first().domain
    sent, sent_lines, sent_text = _sent(spark, small_dir)
    good = f"2022-01-05,{domain.lower()},{city.city},100,7\n"
    one = HEAD + good + "junk,x,y,1,1\n" + good.replace("100", "-30.9")
    files = [
        ("new.csv", 2, one), ("twin.csv", 3, one.replace("\n", "\r\n")), ("empty.csv", 1, HEAD),
        ("empty too.csv", 1, HEAD), ("old.csv", 4, sent_text),
    ]
    later = [("third.csv", 9, one), ("more.csv", 8, HEAD + good)]

    def table(rows):
        rows = [(name, dt.datetime(2030, 1, day), text) for name, day, text in rows]
        return spark.createDataFrame(rows, "src_file string, landed_at timestamp_ntz, content string")

    def record():
        return {r.src_file: tuple(r)[2:8] for r in intake.taken_files(spark, root).collect()}

    root = f"{scratch_dir}/intake"
    assert intake.take_in(spark, small_dir, table(files), root) == 5
    want = {
        "new.csv": (3, None, 1, 2, 70, 14), "twin.csv": (3, "new.csv", 0, 0, 0, 0),
        "empty.csv": (0, None, 0, 0, 0, 0), "empty too.csv": (0, None, 0, 0, 0, 0),
        "old.csv": (sent_lines, sent, 0, 0, 0, 0),
    }
    assert record() == want
    assert intake.take_in(spark, small_dir, table(files), root) == 0
    assert intake.take_in(spark, small_dir, table(files + later), root) == 2
    assert record() == want | {"third.csv": (3, "new.csv", 0, 0, 0, 0), "more.csv": (1, None, 0, 1, 100, 7)}

    # The ledger is published in place, not copied from elsewhere.
    resent = intake.read_taken(spark, root, "resent_files")
    assert "first_file" in resent.columns and resent.where("run > 1").isEmpty()
    clean = intake.read_taken(spark, root, "clean_ledger")
    assert clean.where("src_file IN ('new.csv', 'more.csv') AND city_id IS NOT NULL").count() == 3
    assert clean.select("src_file", "line_no").distinct().count() == clean.count()
    assert intake.read_taken(spark, root, "quarantine").where("src_file = 'new.csv'").count() == 1
    whole = R.reports_from_grain(city_grain(clean))
    for name in R.REPORT_ORDER:
        assert intake.current_report(spark, root, name).collect() == whole[name].collect()

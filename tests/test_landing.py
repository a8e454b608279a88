"""Whole CSV files of a landing folder.  The uploads are made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources.landing import landed_lines, read_landing_folder

AT = dt.datetime(2022, 1, 1, 9)


def _lines(spark, content):
    files = spark.createDataFrame(
        [("a.csv", AT, content)], "src_file string, landed_at timestamp_ntz, content string"
    )
    got = [tuple(row) for row in landed_lines(files).collect()]
    assert all(row[0] == "a.csv" and row[2] == AT for row in got)
    return [(row[1], *row[3:]) for row in got]


def test_quotes_line_breaks_and_commas(spark):
    content = (
        '\ufeffDate,Domain,Location,Value,Transaction_count\r\n'
        'd1,"A,B","two\r\nlines","1 ""x""",2\r\n'
        '\r\n'
        'd2, B ,5" pipe,,""\n'
        '"d3'
    )
    assert _lines(spark, content) == [
        (2, "d1", "A,B", "two\r\nlines", '1 "x"', "2"),
        (3, "d2", " B ", '5" pipe', None, None),
        (4, '"d3', None, None, None, None),
    ]


def test_columns_are_bound_by_name(spark):
    content = " VALUE ,Branch,date\n5,7,d1,extra\n6\nvalue,branch,date\n"
    assert _lines(spark, content) == [
        (2, "d1", None, None, "5", None),
        (3, None, None, None, "6", None),
        (4, "date", None, None, "value", None),
    ]


def test_files_without_lines(spark):
    for content in (None, "", "\n\n", "Date,Domain"):
        assert _lines(spark, content) == []


def test_folder_keeps_names_and_texts(spark, tmp_path):
    wanted = [("50% a+b.csv", "x,y\r\n1,2\n"), ("7", "z\n")]
    files = spark.createDataFrame(
        [(name, text.removesuffix("\n")) for name, text in wanted], "src_file string, content string"
    )
    folder = str(tmp_path / "landing")
    files.write.partitionBy("src_file").text(folder)
    assert sorted(map(tuple, read_landing_folder(spark, folder).collect())) == wanted

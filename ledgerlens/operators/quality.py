"""Checks on what the branches uploaded: unusable lines, incomplete or
mislabelled files, lines read twice, files sent twice and late lines.

All checks are aggregates keyed by file or by line; none gathers a file's
lines in one place.  Files sent twice are found by an order-independent
fingerprint of their content, and each candidate is then confirmed line by
line against the first copy only, so no group is expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import (
    clean_label,
    lenient_int,
    parse_ledger_date,
    present_text,
)
from ledgerlens.session import stored
from ledgerlens.sources.ledger import RAW_TEXT_COLUMNS

# Reasons a line is set aside, in the order they are checked.
REASONS = ["bad_date", "bad_value", "bad_count", "no_location", "unknown_domain"]

# Column names a well-formed upload header carries, each exactly once.
EXPECTED_HEADER = ["date", "domain", "location", "transaction_count", "value"]


def judge_lines(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Every raw line with its typed values and the first reason it cannot
    be used (NULL for a valid line).

    The code list is joined as a small dimension; Spark plans it as a
    broadcast when its size estimate is under the broadcast threshold.
    """
    known = codes.select(F.col("domain").alias("_code")).distinct()
    d = parse_ledger_date("txn_date")
    typed = raw.select(
        "src_file",
        "line_no",
        "landed_at",
        *RAW_TEXT_COLUMNS,
        d.alias("_date"),
        lenient_int("value").alias("_value"),
        lenient_int("txn_count").alias("_count"),
        clean_label("domain").alias("_clean_domain"),
    )
    joined = typed.join(known, typed["_clean_domain"] == known["_code"], "left")
    reason = (
        F.when(F.col("_date").isNull(), "bad_date")
        .when(F.col("_value").isNull(), "bad_value")
        .when(F.col("_count").isNull(), "bad_count")
        .when(~present_text("location"), "no_location")
        .when(F.col("_code").isNull(), "unknown_domain")
    )
    return joined.withColumn("reason", reason).drop("_code", "_clean_domain")


def quarantine(judged: DataFrame) -> DataFrame:
    """One row per distinct bad (file, line), with its reason and raw
    texts; a line read twice gives one row."""
    bad = judged.where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["src_file", "line_no"]).select(
        "src_file", "line_no", "reason", *RAW_TEXT_COLUMNS
    )


# The raw text that each reason judges.
JUDGED_TEXT = dict(zip(REASONS, ["txn_date", "value", "txn_count", "location", "domain"]))


def bad_text_layouts(judged: DataFrame) -> DataFrame:
    """The layouts of the texts that made lines unusable, with how many lines each
    costs and when it last arrived.

    A layout is the text with every number replaced by one 9.  A line read twice
    counts once.
    """
    text = F.coalesce(*[F.when(F.col("reason") == reason, F.col(name)) for reason, name in JUDGED_TEXT.items()])
    bad = (
        judged.where(F.col("reason").isNotNull())
        .select("src_file", "line_no", "landed_at", "reason", text.alias("text"))
        .dropDuplicates(["src_file", "line_no"])
    )
    found = bad.groupBy("reason", F.regexp_replace("text", "[0-9]+", "9").alias("layout")).agg(
        F.count("*").alias("lines"),
        F.count_distinct("src_file").alias("files"),
        F.min("text").alias("example"),
        F.max("landed_at").alias("last_landed_at"),
    )
    # Written once: it is read for the totals as well.
    layouts = stored(found, "bad-text-layouts")
    every = layouts.groupBy("reason").agg(F.sum("lines").alias("every"))
    return layouts.join(every, "reason").select(
        "reason", "layout", "lines", (F.col("lines") / F.col("every")).alias("share"), "files", "example", "last_landed_at"
    )


def clean_lines(judged: DataFrame) -> DataFrame:
    """The valid lines, typed as the typed ledger."""
    good = judged.where(F.col("reason").isNull())
    return good.select(
        "src_file",
        "line_no",
        "landed_at",
        F.col("_date").alias("txn_date"),
        F.year("_date").alias("year"),
        F.month("_date").alias("month"),
        "domain",
        "location",
        F.col("_value").alias("value"),
        F.col("_count").alias("txn_count"),
    )


# Line numbers are counted in blocks of 2^6, the bits of one bigint: a group for each
# block takes far less memory than one for each line.
_BLOCK_BITS = 6


def _line_block() -> Column:
    return F.shiftright("line_no", _BLOCK_BITS)


def _line_place() -> Column:
    """The place of a line in its block, from 0."""
    return F.col("line_no").bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")


def _line_bit() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), _line_place())


def header_ok(header: Column) -> Column:
    """True when the header names date, domain, location, value and
    transaction_count, each once, in any order and case."""
    names = F.transform(F.split(header, ","), lambda x: F.lower(F.trim(x)))
    expected = F.array(*[F.lit(n) for n in EXPECTED_HEADER])
    return F.coalesce(F.array_sort(names) == expected, F.lit(False))


def manifest_check(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Each uploaded file against its manifest and the expected header."""
    blocks = rows.groupBy("src_file", _line_block().alias("_block")).agg(
        F.count(F.lit(1)).alias("_lines"), F.bit_or(_line_bit()).alias("_present")
    )
    per_file = blocks.groupBy("src_file").agg(
        F.sum("_lines").alias("lines"),
        F.sum(F.bit_count("_present")).alias("distinct_lines"),
    )
    joined = uploads.join(per_file, "src_file", "left").fillna(
        0, subset=["lines", "distinct_lines"]
    )
    ok = header_ok(F.col("header"))
    declared = F.col("declared_rows")
    distinct = F.col("distinct_lines")
    status = (
        F.when(~ok, "bad_header")
        .when(declared.isNull(), "no_manifest")
        .when(distinct < declared, "short")
        .when(distinct > declared, "long")
        .otherwise("ok")
    )
    return joined.select(
        "src_file",
        "landed_at",
        "declared_rows",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        ok.alias("header_ok"),
        status.alias("status"),
    )


def duplicate_lines(rows: DataFrame) -> DataFrame:
    """(file, line) pairs read more than once, with how often."""
    # Lines without a number are counted at the first place of their own block.
    place = F.coalesce(_line_place(), F.lit(0))
    counts = [F.count_if(place == i) for i in range(1 << _BLOCK_BITS)]
    blocks = rows.groupBy("src_file", _line_block().alias("_block")).agg(F.array(*counts).alias("_counts"))
    return (
        blocks.select("src_file", "_block", F.posexplode("_counts").alias("_place", "occurrences"))
        .where(F.col("occurrences") > 1)
        .select("src_file", (F.shiftleft("_block", _BLOCK_BITS) + F.col("_place")).alias("line_no"), "occurrences")
    )


_CONTENT = ["line_no", *RAW_TEXT_COLUMNS]


def _line_hash(seed_cols: list[Column]) -> Column:
    parts: list[Column] = []
    for c in _CONTENT:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*seed_cols, *parts)


def file_contents(rows: DataFrame) -> DataFrame:
    """One row per file that stands for its content, the set of its different
    lines: their number and the sums of two hashes of each.  ``lines`` counts its
    line numbers.

    Hashes are moved once, by blocks of lines, and each block is summed where it
    lies."""
    hashed = rows.select(
        "src_file",
        "landed_at",
        "line_no",
        _line_block().alias("_block"),
        _line_hash([F.lit("a")]).alias("_h1"),
        _line_hash([F.lit("b")]).alias("_h2"),
    )
    blocks = hashed.repartition("src_file", "_block").distinct().groupBy("src_file", "_block").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("_n"),
        F.bit_or(_line_bit()).alias("_present"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"),
    )
    return blocks.groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("_n").alias("distinct_lines"),
        F.coalesce(F.sum(F.bit_count("_present")), F.lit(0)).alias("lines"),
        F.sum("_s1").alias("first_sum"),
        F.sum("_s2").alias("second_sum"),
    )


def possible_copies(rows: DataFrame) -> DataFrame:
    """``src_file`` of every file that may hold the same lines as another; written as
    a table.

    Files with the same lines have the same smallest and largest hash of a line,
    however often a line was read.  So each task sends one row for each file, and no
    lines are moved.
    """
    hashed = rows.select("src_file", _line_hash([F.lit("a")]).alias("_hash"))
    # One row per file, written once: it is joined with itself below.
    ends = stored(
        hashed.groupBy("src_file").agg(F.min("_hash").alias("_least"), F.max("_hash").alias("_most")), "hash-ranges"
    )
    shared = ends.groupBy("_least", "_most").agg(F.count(F.lit(1)).alias("_files")).where(F.col("_files") > 1)
    return stored(ends.join(shared, ["_least", "_most"], "left_semi").select("src_file"), "possible-copies")


def resent_files(rows: DataFrame) -> DataFrame:
    """Files whose distinct lines repeat an earlier-landed file exactly.

    A file's content is the set of its distinct (line_no, raw texts) rows.
    Only files that may have a copy are looked into (see
    :func:`possible_copies`).  Each of their rows is reduced to two
    independent 64-bit hashes before anything moves, and files are grouped
    by a fingerprint made of the number of
    distinct rows and the two hash sums; the first file of a group is the
    earliest landed (then the smaller name).  Each later file is then
    confirmed against its first file by a null-safe join of the actual rows
    of those two files only, so a fingerprint collision cannot report a
    false copy and no group is expanded into pairs.
    """
    rows = rows.join(possible_copies(rows), "src_file", "left_semi")
    # One row per file, written once: it is joined with itself below.
    files = stored(
        file_contents(rows).withColumnsRenamed(
            {"distinct_lines": "_n", "first_sum": "_s1", "second_sum": "_s2"}
        ),
        "file-contents",
    )
    firsts = files.groupBy("_n", "_s1", "_s2").agg(
        F.min(F.struct("landed_at", "src_file")).alias("_first"),
        F.count(F.lit(1)).alias("_copies"),
    ).where(F.col("_copies") > 1)
    # One row per candidate copy, written once: both the confirmation and
    # the result read it.
    cand = stored(
        files.join(firsts, ["_n", "_s1", "_s2"])
        .where(F.col("src_file") != F.col("_first.src_file"))
        .select(
            "src_file",
            "landed_at",
            F.col("_first.src_file").alias("first_file"),
            F.col("_first.landed_at").alias("first_landed_at"),
            "lines",
            "_n",
        ),
        "candidate-copies",
    )
    # The rows of the files involved (candidates and their first files),
    # read once and written to the checkpoint folder for both sides.
    involved = cand.select("src_file").union(
        cand.select(F.col("first_file").alias("src_file"))
    ).distinct()
    content = stored(
        rows.select("src_file", *_CONTENT).join(involved, "src_file", "left_semi").distinct(),
        "candidate-lines",
    )
    mine = content.join(cand.select("src_file", "first_file"), "src_file")
    theirs = content.select(
        F.col("src_file").alias("_of"), *[F.col(c).alias(f"_t_{c}") for c in _CONTENT]
    )
    cond = [mine["first_file"] == theirs["_of"]] + [
        mine[c].eqNullSafe(theirs[f"_t_{c}"]) for c in _CONTENT
    ]
    matched = mine.join(theirs, cond).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("_matched")
    )
    confirmed = cand.join(matched, "src_file").where(F.col("_matched") == F.col("_n"))
    return confirmed.select("src_file", "landed_at", "first_file", "first_landed_at", "lines")


def late_lines(typed: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per file: how far its lines' business dates lag behind landing.

    Lines without a date have a NULL lag, which the aggregates skip; files
    without any dated line give no row.
    """
    lag = F.datediff(F.to_date(F.col("landed_at")), F.col("txn_date"))
    per = typed.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count("txn_date").alias("dated_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag > threshold_days).alias("lines_over_7_days"),
    )
    return per.where(F.col("dated_lines") > 0)


def late_share_by_day(typed: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per business day: its lines, how many landed more than
    ``threshold_days`` after the day, that share, and the largest lag.

    The date test is a count inside the aggregate, so the date is parsed
    once per line.
    """
    lag = F.datediff(F.to_date(F.col("landed_at")), F.col("txn_date"))
    per = typed.groupBy("txn_date").agg(
        F.count("txn_date").alias("lines"),
        F.count_if(lag > threshold_days).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
    return per.where(F.col("lines") > 0).withColumn(
        "late_share", F.col("late_lines") / F.col("lines").cast("double")
    )

"""Readers for the ledger tables and for raw uploaded CSV files.

The ledger arrives as text: every data line of every uploaded file is one
row of ``ledger_rows``, bound to its columns by header name and kept exactly
as read.  ``ledger_uploads`` has one row per file, ``city_directory`` and
``domain_codes`` are the master lists the cleaning jobs match against.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import stored

LEDGER_ROWS = "ledger_rows"
LEDGER_UPLOADS = "ledger_uploads"
CITY_DIRECTORY = "city_directory"
DOMAIN_CODES = "domain_codes"

# Raw text columns of a ledger line, in the order they are described.
RAW_TEXT_COLUMNS = ["txn_date", "domain", "location", "value", "txn_count"]

# Header names a branch may write for each column, compared after trimming
# and lower-casing.
HEADER_NAMES = {
    "date": "txn_date",
    "domain": "domain",
    "location": "location",
    "value": "value",
    "transaction_count": "txn_count",
    "txn_count": "txn_count",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every upload, as text."""
    return read_table(spark, data_dir, LEDGER_ROWS)


def ledger_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per uploaded file: landing time, header and manifest."""
    return read_table(spark, data_dir, LEDGER_UPLOADS)


def city_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory of cities with their states and aliases."""
    return read_table(spark, data_dir, CITY_DIRECTORY)


def domain_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of known category codes."""
    return read_table(spark, data_dir, DOMAIN_CODES)


def csv_scan(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Every data line of uploaded CSV files, whatever their headers.

    A file's header is its first line that isn't blank.  Lines are bound by its
    names: ``Date``, ``Domain``, ``Location``, ``Value`` and
    ``Transaction_count`` or ``Txn_Count``, in any order and case.  Other
    columns are left out, and a column that a header lacks or names otherwise
    is NULL; of columns with the same name the first counts.  A later line that
    repeats the header is data like any other.  Blank lines are not.

    Texts are kept exactly: surrounding spaces stay.  An empty field is NULL
    unless ``null_value`` names the text that marks NULL, in which case empty
    fields are empty texts.  ``src_file`` is the upload's name: that of the
    ``src_file=<name>`` folder the file sits in, or else the file's own.

    The files are read once, when this is called, into a table under the
    checkpoint folder.  Fields must not hold line breaks; for those that do, see
    :mod:`ledgerlens.sources.landing`.
    """
    lines = stored(
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            # Ascending in each file, also where several tasks read it.
            F.struct(
                F.col("_metadata.file_block_start").alias("start"),
                F.monotonically_increasing_id().alias("line"),
            ).alias("place"),
        )
        .where(F.trim("value") != ""),
        "upload-lines",
    )
    headers = _headers(lines)
    width = headers.agg(F.max("width")).first()[0] or 1
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if null_value is not None:
        options["nullValue"] = null_value
    # A column of its own, so that a line is parsed once and not for each of its cells.
    parsed = lines.withColumn("row", F.from_csv("value", ", ".join(f"_c{i} string" for i in range(width)), options))
    bound = (
        parsed.join(headers, parsed["path"] == headers["of_path"])
        .where(F.col("place") != F.col("first"))
        .withColumn("cells", F.array(*[F.col(f"row._c{i}") for i in range(width)]))
    )
    return bound.select(
        "src_file",
        *[F.get("cells", F.col(f"at_{column}")).alias(column) for column in RAW_TEXT_COLUMNS],
    )


def _headers(lines: DataFrame) -> DataFrame:
    """One row for each file: its name, the place of its header line, a bound on the number
    of its columns, and the place of each ledger column among them (-1 if it has
    none)."""
    # Places are compared as plain numbers, part by part of each file, so that no lines are sorted.
    starts = lines.groupBy(F.col("path").alias("of_path"), "place.start").agg(F.min("place.line").alias("line"))
    first = starts.groupBy("of_path").agg(F.min(F.struct("start", "line")).alias("first"))
    found = stored(
        lines.join(stored(first, "first-lines"), (F.col("path") == F.col("of_path")) & (F.col("place") == F.col("first")))
        .select(
            "of_path",
            "first",
            F.regexp_replace("value", "^\ufeff", "").alias("value"),
            F.size(F.split("value", ",")).alias("width"),
        ),
        "upload-headers",
    )
    width = found.agg(F.max("width")).first()[0] or 1
    cells = F.from_csv("value", ", ".join(f"_c{i} string" for i in range(width)), {"escape": '"'})
    named = found.withColumn("names", F.array(*[cells[f"_c{i}"] for i in range(width)])).withColumn(
        "names", F.transform("names", lambda name: F.lower(F.trim(F.coalesce(name, F.lit("")))))
    )
    places = []
    for column in RAW_TEXT_COLUMNS:
        known = [name for name, target in HEADER_NAMES.items() if target == column]
        is_column = F.transform("names", lambda name: name.isin(known))
        places.append((F.array_position(is_column, True) - 1).cast("int").alias(f"at_{column}"))
    folder = F.regexp_extract("of_path", r"/src_file=([^/]+)/[^/]*$", 1)
    name = F.when(folder != "", folder).otherwise(F.element_at(F.split("of_path", "/"), -1))
    # A plus sign stands for itself in a path.
    src_file = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("src_file")
    return stored(named.select("of_path", src_file, "first", "width", *places), "upload-columns")

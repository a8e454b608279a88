"""Profiles of a table: shape, schema, descriptive statistics, correlation.

Each profile is a single aggregate over the table, so Spark reads it once
with partial aggregation in every task; per-column results are turned into
rows only after the aggregate, on one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions.parsing import lenient_double


class ProfilePart:
    """Aggregates of one profile and how to turn their one-row result into
    the profile's rows.

    ``inputs`` are derived columns the aggregates read; they are computed
    once per row in a projection below the aggregate, so an expensive parse
    is not repeated in every aggregate that uses it.  Parts can be combined
    into a single ``agg`` so several profiles share one read of the table;
    column names carry the part's prefix.
    """

    def __init__(self, aggs: list[Column], rows, inputs: dict[str, Column] | None = None):
        self.aggs = aggs
        self.rows = rows
        self.inputs = inputs or {}

    def on(self, df: DataFrame) -> DataFrame:
        return self.rows(with_inputs(df, [self]).agg(*self.aggs))


def with_inputs(df: DataFrame, parts: Sequence[ProfilePart]) -> DataFrame:
    """``df`` with the derived input columns of all ``parts``."""
    inputs = {k: v for p in parts for k, v in p.inputs.items()}
    return df.withColumns(inputs) if inputs else df


def shape_part(df: DataFrame, prefix: str = "shape_") -> ProfilePart:
    """Row and column count of ``df``."""
    n_cols = len(df.columns)
    return ProfilePart(
        [F.count(F.lit(1)).alias(f"{prefix}rows")],
        lambda stats: stats.select(
            F.col(f"{prefix}rows").alias("row_count"),
            F.lit(n_cols).cast("int").alias("column_count"),
        ),
    )


def schema_part(df: DataFrame, prefix: str = "schema_") -> ProfilePart:
    """Position, name, type, nullability and non-NULL count of every column of ``df``."""
    fields = df.schema.fields
    aggs = [F.count(F.col(f"`{f.name}`")).alias(f"{prefix}{i}") for i, f in enumerate(fields)]

    def rows(stats: DataFrame) -> DataFrame:
        structs = F.array(
            *[
                F.struct(
                    F.lit(i + 1).cast("int").alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(bool(f.nullable)).alias("nullable"),
                    F.col(f"{prefix}{i}").alias("non_null"),
                )
                for i, f in enumerate(fields)
            ]
        )
        return stats.select(F.inline(structs))

    return ProfilePart(aggs, rows)


def _describe_part(cols: Sequence[str], prefix: str, value, as_text: bool) -> ProfilePart:
    aggs: list[Column] = []
    inputs: dict[str, Column] = {}
    for i, c in enumerate(cols):
        inputs[f"{prefix}x{i}"] = value(c)
        num = F.col(f"{prefix}x{i}")
        aggs += [
            F.count(F.col(c)).alias(f"{prefix}n{i}"),
            F.avg(num).alias(f"{prefix}m{i}"),
            F.stddev_samp(num).alias(f"{prefix}s{i}"),
            F.min(F.col(c)).alias(f"{prefix}lo{i}"),
            F.max(F.col(c)).alias(f"{prefix}hi{i}"),
        ]

    def bound(name: str) -> Column:
        return F.col(name).cast("string") if as_text else F.col(name)

    def rows(stats: DataFrame) -> DataFrame:
        structs = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{prefix}n{i}").alias("count"),
                    F.col(f"{prefix}m{i}").alias("mean"),
                    F.col(f"{prefix}s{i}").alias("stddev"),
                    bound(f"{prefix}lo{i}").alias("min"),
                    bound(f"{prefix}hi{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
        return stats.select(F.inline(structs))

    return ProfilePart(aggs, rows, inputs)


def describe_text_part(cols: Sequence[str], prefix: str = "text_") -> ProfilePart:
    """Statistics of text columns: see :func:`describe_text_columns`."""
    return _describe_part(cols, prefix, lenient_double, as_text=True)


def describe_part(cols: Sequence[str], prefix: str = "num_") -> ProfilePart:
    """Statistics of numeric columns: see :func:`describe_columns`."""
    return _describe_part(cols, prefix, F.col, as_text=False)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows (NULLs and repeats included) and of
    columns."""
    return shape_part(df).on(df)


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark's simple type name,
    declared nullability and the number of non-NULL values."""
    return schema_part(df).on(df)


def describe_text_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Descriptive statistics of text columns, before any typing.

    ``count`` is the number of non-NULL texts, junk included.  ``mean`` and
    ``stddev`` (sample) cover the texts that read as decimal numbers.
    ``min`` and ``max`` compare the texts themselves in code point order,
    so ``'10'`` sorts before ``'9'``.  By default all text columns.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return describe_text_part(cols).on(df)


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of numeric
    columns (by default all of them), one row per column; min and max keep
    the column's type, so the columns must share one type."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return describe_part(cols).on(df)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate over pairs where both are
    non-NULL; NULL, never NaN or an error, when a column is constant or
    there are fewer than two pairs.

    The co-moments are Spark's numerically stable ``regr_*`` aggregates.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_part(x: Column, y: Column, nulls: str = "zero", prefix: str = "corr_") -> ProfilePart:
    """Pearson correlation of two columns as a profile part; see
    :func:`correlation`."""
    if nulls == "zero":
        inputs = {
            f"{prefix}x": F.coalesce(x, F.lit(0)).cast("double"),
            f"{prefix}y": F.coalesce(y, F.lit(0)).cast("double"),
        }
        xs, ys = F.col(f"{prefix}x"), F.col(f"{prefix}y")
        aggs = [F.count(F.lit(1)).alias(f"{prefix}n"), pearson(xs, ys).alias(f"{prefix}r")]
        label = "rows"
    elif nulls == "skip":
        inputs = {f"{prefix}x": x.cast("double"), f"{prefix}y": y.cast("double")}
        xs, ys = F.col(f"{prefix}x"), F.col(f"{prefix}y")
        both = xs.isNotNull() & ys.isNotNull()
        aggs = [F.count_if(both).alias(f"{prefix}n"), pearson(xs, ys).alias(f"{prefix}r")]
        label = "pairs"
    else:
        raise ValueError(f"nulls must be 'zero' or 'skip', not {nulls!r}")
    return ProfilePart(
        aggs,
        lambda stats: stats.select(
            F.col(f"{prefix}n").alias(label), F.col(f"{prefix}r").alias("correlation")
        ),
        inputs,
    )


def correlation(df: DataFrame, x: str, y: str, nulls: str = "zero") -> DataFrame:
    """Pearson correlation of two columns as one row.

    With ``nulls="zero"`` every row counts and a NULL counts as 0; the
    result has ``rows`` and ``correlation``.  With ``nulls="skip"`` only
    rows where both are present count; the result has ``pairs`` and
    ``correlation``.
    """
    return correlation_part(F.col(x), F.col(y), nulls).on(df)


def correlation_by(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Per group: the number of complete pairs and their correlation."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    both = xs.isNotNull() & ys.isNotNull()
    return df.groupBy(by).agg(
        F.count_if(both).alias("pairs"), pearson(xs, ys).alias("correlation")
    )

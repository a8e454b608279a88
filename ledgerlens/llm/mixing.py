"""Mixing sources of documents to target weights.

Each source gets a share of the mix in words.  A source whose share is larger
than itself is taken whole as often as it fits (complete epochs); the rest of
its share is a weighted sample without replacement by the method of Efraimidis
and Spirakis: a document with weight w draws u ** (1 / w), and the highest
draws are taken until their words fill the budget.  A document with more words
than the budget has left is passed over, and later ones that fit are taken.
Draws come from hashes of the documents, so a rerun takes the same ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored

# Times a source may be repeated in the mix.
MAX_EPOCHS = 3
# Steps of the draws that words are summed in; only a step in which a document
# is too large for its source's budget is sorted document by document.
STEPS = 10_000


def words_in(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def quality_weight(text: Column) -> Column:
    """From 0.05 to 1: the share of letters and blanks among the characters."""
    other = F.length(F.regexp_replace(text, r"[\p{L} ]+", ""))
    return F.greatest(F.lit(0.05), 1 - F.coalesce(F.try_divide(other, F.length(text)), F.lit(1.0)))


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Each document as ``record`` with its ``source``, ``size`` in words and
    ``place``, which orders a source's documents for sampling."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) + 0.5) / 2**53
    return docs.select(
        F.struct("*").alias("record"),
        docs["source"].alias("source"),
        words_in(docs["text"]).alias("size"),
        F.struct(
            (1 - F.pow(draw, 1 / quality_weight(docs["text"]))).alias("draw"),
            docs["doc_id"].cast("bigint").alias("id"),
        ).alias("place"),
    )


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source`` and ``weight`` 1, 2, ... ``cycle``, repeating, in code point
    order of the sources, NULL last.  One row for each source."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    return sources.select("source").distinct().select(
        "source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight")
    )


def targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: all words shared by weight,
    no source above ``MAX_EPOCHS`` times its size.  What a full source leaves
    over goes to the others by weight until none is above."""
    sources = stored(
        sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "source_size", "weight", (F.col("source_size") * MAX_EPOCHS).alias("most")),
        "source-sizes",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        full = F.col("weight") * rate >= F.col("most")
        held, open_weight = sources.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
        ).first()
        if not open_weight or (total - held) / open_weight <= rate:
            break
        rate = (total - held) / open_weight
    target = F.least(F.col("most").cast("double"), F.col("weight") * rate)
    return sources.select("source", "source_size", target.alias("target"))


def _place(draw: float) -> Column:
    """A place before all documents (draw below 0) or behind them (above 1)."""
    return F.struct(F.lit(draw).alias("draw"), F.lit(None).cast("bigint").alias("id"))


def _next_run(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """How far each source's documents can be taken in order of ``place``.

    ``budgets`` has a source (``of``), the words it still needs (``gap``), the
    place ``after`` which to go on and the ``least`` size to take.  Documents
    larger than the gap are passed over.  Added are ``before``, the place of the
    first other one that no longer fits, and the words ``left`` at that place.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    step = F.floor(F.col("place.draw") * STEPS)
    fitting = documents.join(budgets, same).where(
        F.col("size").between(F.col("least"), F.col("gap")) & (F.col("place") > F.col("after"))
    )
    upto, fits = F.col("upto"), F.col("upto") <= F.col("gap")
    ends = (
        fitting.groupBy("of", "gap", step.alias("step"))
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(Window.partitionBy("of").orderBy("step")))
        .groupBy(F.col("of").alias("end_of"))
        .agg(
            F.coalesce(F.max(F.when(fits, upto)), F.lit(0)).alias("whole"),
            F.min(F.when(~fits, F.col("step"))).alias("end"),
        )
    )
    ends = stored(ends, "mix-steps")
    in_step = Window.partitionBy("of").orderBy("place")
    last_steps = (
        fitting.join(ends, F.col("of").eqNullSafe(F.col("end_of")) & (step == F.col("end")))
        .withColumn("upto", F.col("whole") + F.sum("size").over(in_step))
        .groupBy(F.col("of").alias("step_of"))
        .agg(F.max(F.when(fits, upto)).alias("used"), F.min(F.when(~fits, F.col("place"))).alias("before"))
    )
    found = (
        budgets.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left")
        .join(last_steps, F.col("of").eqNullSafe(F.col("step_of")), "left")
        .select(
            *budgets.columns,
            F.coalesce("before", _place(2.0)).alias("before"),
            (F.col("gap") - F.coalesce("used", "whole", F.lit(0))).alias("left"),
        )
    )
    return stored(found, "mix-run")


def plan_mix(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """One row for each source: its ``target``, its complete ``epochs``, and the
    ``runs`` of documents and the ``filler`` that are taken once more.

    ``documents`` has ``source``, ``size`` and ``place``.  A run ends at a
    document that no longer fits; the next one goes on behind it.  When none is
    left that fits, the one left whose size comes nearest to the gap is the
    ``filler``, if the total is nearer to the target with it.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = stored(
        targets(sizes, weights)
        .withColumnRenamed("source", "of")
        .withColumn(
            "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
        ),
        "source-shares",
    )
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    # Documents without words fill no gap: only the first run takes them.
    budgets = shares.where("source_size > 0").select(
        "of", rest.alias("gap"), _place(-1.0).alias("after"), F.lit(0).alias("least")
    )
    found = [_next_run(documents, budgets)]
    while True:
        budgets = found[-1].where("before.draw <= 1 AND left >= 1").select(
            "of", F.col("left").alias("gap"), F.col("before").alias("after"), F.lit(1).alias("least")
        )
        if budgets.isEmpty():
            break
        found.append(_next_run(documents, budgets))
    runs = (
        reduce(DataFrame.unionAll, found)
        .groupBy(F.col("of").alias("run_of"))
        .agg(
            F.collect_list(F.struct("after", "before", "least", "gap")).alias("runs"),
            F.min("left").alias("left"),
        )
    )
    plan = stored(
        shares.join(runs, F.col("of").eqNullSafe(F.col("run_of")), "left").drop("run_of"), "mix-budgets"
    )
    off = F.abs(F.col("size") - F.col("left"))
    filler = (
        documents.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .where((off < F.col("left")) & ~_sampled())
        .groupBy(F.col("of").alias("filler_of"), "left", "place")
        .agg(F.sum("size").alias("size"))
        .where(off < F.col("left"))
        .groupBy("filler_of")
        .agg(F.min(F.struct(off.alias("off"), "place"))["place"].alias("filler"))
    )
    filled = plan.join(filler, F.col("of").eqNullSafe(F.col("filler_of")), "left")
    return stored(filled.drop("filler_of", "left"), "mix-plan")


def _sampled() -> Column:
    """Whether a document lies in one of its source's runs and fits there."""
    place, size = F.col("place"), F.col("size")
    inside = F.exists(
        "runs",
        lambda run: (place > run["after"])
        & (place < run["before"])
        & size.between(run["least"], run["gap"]),
    )
    return F.coalesce(inside, F.lit(False))


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents with their source's plan and ``copies``: how often the mix
    takes each."""
    once_more = _sampled() | F.coalesce(F.col("place") == F.col("filler"), F.lit(False))
    return documents.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", F.col("epochs") + once_more.cast("int")
    )


def mix_documents(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """The mix: each document, all columns, as many times as it is taken.

    Documents without words count as size 0 and follow their source's epochs
    and sample like any other.  Rows equal in id and text are taken together.
    """
    all_docs = measured(docs)
    sizes = stored(all_docs.select("source", "size", "place"), "document-sizes")
    plan = plan_mix(sizes, cyclic_weights(sizes, cycle))
    return with_copies(all_docs, plan).select(
        "record", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("copy"), "copies"
    ).where("copies > 0").select("record.*")

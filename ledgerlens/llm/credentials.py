"""Secrets in documents, with the parts of one credential linked.

Three kinds of span are secrets by their form alone.  Two more, addresses of
services and long mixed keys, also stand in harmless text.  They are reported
only where another part of a credential is within reach: a key needs an
access identifier or an address nearby, an address needs a secret, a key or an
access identifier.  The parts of all documents meet in one join on the
document and the stretch of text they lie in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored

# Secrets by form: pattern, and the fewest characters its last group needs.
BASE_PATTERNS = {
    "assign": (
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Parts that count only beside others: pattern, fewest characters, and the
# kinds of which one must be near.
WEAK_PATTERNS = {
    "key": (
        r"((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])"
        r"(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,})",
        20,
        ("access", "endpoint"),
    ),
    "endpoint": (
        r"((?:https?|jdbc:[a-z]{1,12}|postgres|mysql|mongodb|redis|amqp|s3)://[^\x00-\x20\"'<>]+)",
        8,
        ("assign", "access", "hex", "key"),
    ),
}
KINDS = [*BASE_PATTERNS, *WEAK_PATTERNS]
# Characters that may lie between two parts of one credential.
REACH = 200


def _pieces(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and without overlap, as lengths in
    code points: of the gap before each, of the match and of its last group.

    The text between the matches comes from splitting by the same pattern.
    """
    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (0, 1)]
    gaps = F.slice(F.split(text, pattern), 1, F.size(found[0]))
    lengths = F.transform(
        F.arrays_zip(gaps.alias("gap"), found[0].alias("match"), found[1].alias("group")),
        lambda piece, number: F.struct(
            F.lit(kind).alias("kind"),
            number.alias("number"),
            F.length(piece["gap"]).alias("gap"),
            F.length(piece["match"]).alias("match"),
            F.length(piece["group"]).alias("size"),
        ),
    )
    nothing = F.array().cast("array<struct<kind:string,number:int,gap:int,match:int,size:int>>")
    return F.when(text.rlike(pattern), lengths).otherwise(nothing)


def find_credentials(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: an array of ``kind``,
    ``start`` and ``end`` (code points, end exclusive) in order of start, then
    of kind as listed in ``KINDS``.

    A NULL text counts as empty.  Rows equal in id and text get equal spans.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    patterns = {**BASE_PATTERNS, **WEAK_PATTERNS}
    found = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text).alias("text_id"),
            F.concat(*[_pieces(text, kind, patterns[kind][0]) for kind in KINDS]).alias("pieces"),
        ),
        "credential-pieces",
    )
    # Gaps and matches add up to places.
    so_far = Window.partitionBy("doc_id", "text_id", "piece.kind").orderBy("piece.number")
    least = F.lit(0)
    for kind in KINDS:
        least = F.when(F.col("piece.kind") == kind, patterns[kind][1]).otherwise(least)
    parts = stored(
        found.where(F.size("pieces") > 0)
        .dropDuplicates(["doc_id", "text_id"])
        .select("doc_id", "text_id", F.explode("pieces").alias("piece"))
        .withColumn("end", F.sum(F.col("piece.gap") + F.col("piece.match")).over(so_far).cast("int"))
        .where(F.col("piece.size") >= least)
        .select("doc_id", "text_id", "piece.kind", (F.col("end") - F.col("piece.match")).alias("start"), "end"),
        "credential-parts",
    )
    weak = parts.where(F.col("kind").isin(*WEAK_PATTERNS)).withColumn(
        "stretch",
        F.explode(
            F.sequence(
                F.floor((F.col("start") - REACH) / REACH), F.floor((F.col("end") + REACH) / REACH)
            )
        ),
    )
    others = parts.select(
        F.col("doc_id").alias("other_doc"),
        F.col("text_id").alias("other_text"),
        F.col("kind").alias("other_kind"),
        F.col("start").alias("other_start"),
        F.col("end").alias("other_end"),
        F.explode(
            F.sequence(F.floor(F.col("start") / REACH), F.floor(F.col("end") / REACH))
        ).alias("other_stretch"),
    )
    completes = F.lit(False)
    for kind, (_, _, needs) in WEAK_PATTERNS.items():
        completes |= (F.col("kind") == kind) & F.col("other_kind").isin(*needs)
    linked = weak.join(
        others,
        F.col("doc_id").eqNullSafe(F.col("other_doc"))
        & (F.col("text_id") == F.col("other_text"))
        & (F.col("stretch") == F.col("other_stretch"))
        & completes
        & (F.col("other_start") <= F.col("end") + REACH)
        & (F.col("other_end") >= F.col("start") - REACH),
        "left_semi",
    )
    base = parts.where(F.col("kind").isin(*BASE_PATTERNS))
    rank = F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind"))
    spans = (
        base.union(linked.select(*parts.columns).distinct())
        .groupBy(F.col("doc_id").alias("id"), F.col("text_id").alias("of"))
        .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    )
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    written = F.transform(
        "spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return found.join(
        spans, found["doc_id"].eqNullSafe(spans["id"]) & (found["text_id"] == spans["of"]), "left"
    ).select("doc_id", F.coalesce(written, nothing).alias("spans"))

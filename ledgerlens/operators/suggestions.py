"""Suggested directory cities for city texts that name none, or several.

A text may hold a city's name anywhere, misspelt.  Every run of its words is
compared with the names of as many words by edit distance, but only where both
share a pair of letters among the few that a close name can't all lack: an edit
changes two pairs at most, so of any 2d + 1 pairs of a name, one survives d edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import matching_form
from ledgerlens.operators.labels import directory_forms

# A word is a run of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# One edit is allowed for each of so many characters of a city's name.
CHARACTERS_PER_EDIT = 5


def _words(form: Column) -> Column:
    return F.regexp_extract_all(form, F.lit(WORD), F.lit(0))


def _keys(text: Column, edits: Column) -> Column:
    """What a text shares with any other at most ``edits`` apart: itself, or one of
    its first pairs of letters.

    Pairs are taken in falling order of code points, which puts the rarer letters
    of most alphabets first.
    """
    places = F.sequence(F.lit(1), F.char_length(text) - 1)
    pairs = F.transform(places, lambda at: F.substring(text, at, F.lit(2)))
    first = F.slice(F.sort_array(pairs, asc=False), F.lit(1), 2 * edits + 1)
    return F.when((edits > 0) & (F.char_length(text) > 1), first).otherwise(F.array().cast("array<string>"))


def city_suggestions(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """The closest cities for each row of ``texts`` (different, with ``location``).

    A name of k words is compared with every k words in a row of the text, both in
    the matching form; one edit is allowed for every five characters of the name.
    A city is as far as its closest name or alias.  Returns the columns of
    ``texts`` with ``city_id``, ``city`` and ``distance`` of every city at the
    smallest distance, or NULLs where none is close enough.
    """
    names = (
        directory_forms(directory)
        .withColumn("name", F.array_join(_words(F.col("_form")), " "))
        .where("name != ''")
        .select("city_id", "city", "name", F.size(_words(F.col("name"))).alias("words"))
        .distinct()
        .withColumn("edits", F.floor(F.char_length("name") / CHARACTERS_PER_EDIT).cast("int"))
    )
    # A name without allowed edits is found as a whole.
    whole = F.when(F.col("edits") == 0, F.array("name")).otherwise(F.array().cast("array<string>"))
    index = names.withColumn("key", F.explode(F.array_distinct(F.concat(whole, _keys(F.col("name"), F.col("edits"))))))
    longest = names.agg(F.coalesce(F.max("words"), F.lit(0))).scalar()

    words = texts.select("location", _words(matching_form(F.col("location"))).alias("all"))
    counts = F.sequence(F.lit(1), F.least(F.size("all"), longest))
    runs = (
        words.where((F.size("all") > 0) & (longest > 0))
        .select("location", "all", F.explode(counts).alias("count"))
        .select(
            "location",
            "count",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.size("all") - F.col("count") + 1),
                    lambda start: F.array_join(F.slice("all", start, F.col("count")), " "),
                )
            ).alias("run"),
        )
        .distinct()
    )
    # A name with d edits allowed has at most five quarters of the run's characters.
    most = F.floor(F.char_length("run") / (CHARACTERS_PER_EDIT - 1)).cast("int")
    keyed = runs.withColumn(
        "own_key", F.explode(F.array_distinct(F.concat(F.array("run"), _keys(F.col("run"), most))))
    )
    distance = F.levenshtein("run", "name")
    close = (
        keyed.join(index, (F.col("own_key") == F.col("key")) & (F.col("count") == F.col("words")))
        .where(F.abs(F.char_length("run") - F.char_length("name")) <= F.col("edits"))
        .withColumn("distance", distance)
        .where("distance <= edits")
        .groupBy("location", "city_id", "city")
        .agg(F.min("distance").alias("distance"))
    )
    # At most one row for each city of the directory comes together here.
    nearest = F.min("distance").over(Window.partitionBy("location"))
    best = close.withColumn("nearest", nearest).where("distance = nearest").drop("nearest")
    return texts.join(best, "location", "left")

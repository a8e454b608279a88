"""Operators that place or judge whole documents."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, quality, queries, sharding, toxicity
from ledgerlens.llm.components import connected_components


def test_components_of_a_chain_and_a_star(spark, nothing):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "x bigint, y bigint"))
    assert dict(map(tuple, found.collect())) == {
        **dict.fromkeys(range(1, 21), 0), **dict.fromkeys(range(101, 140), 100)
    }
    assert connected_components(nothing.select("doc_id", "n_chars")).count() == 0


def test_shards_hold_every_document_once(documents, nothing):
    placed = sharding.shuffle_into_shards(documents, 3, bucket_bytes=500)
    rows = placed.collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(map(tuple, placed.select(columns).collect())) == Counter(
        map(tuple, documents.select(columns).collect())
    )
    again = sharding.shuffle_into_shards(documents, 3, bucket_bytes=500)
    assert Counter(again.collect()) == Counter(rows)
    assert sharding.shuffle_into_shards(nothing, 3).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(2000).select(
        sharding.shard_of(F.col("id"), 5).alias("a"), sharding.shard_of(F.col("id"), 6).alias("b")
    )
    rows = ids.collect()
    assert all(a == b or b == 5 for a, b in rows)
    assert 230 < sum(b == 5 for _, b in rows) < 440


def test_mix_meets_targets(small_dir, spark):
    rows = queries.source_mix(spark, small_dir).collect()
    taken, goal = Counter(), {}
    for row in rows:
        assert row.taken in (row.size * k for k in range(4))
        taken[row.target, row.source_size] += row.taken
        goal[row.target, row.source_size] = row.target
    assert abs(sum(taken.values()) / sum(row.size for row in rows) - 1) < 0.05
    assert Counter(queries.source_mix(spark, small_dir).collect()) == Counter(rows)


def test_full_sources_leave_words_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0)], "source string, weight double")
    found = {r.source: r.target for r in mixing.targets(sizes, weights).collect()}
    assert found["a"] == 30
    assert np.isclose(found["b"], 1480 / 3) and np.isclose(found[None], 2960 / 3)


def test_mix_passes_over_documents_too_large_for_the_budget(spark):
    # Sizes in order of draw; "rest" takes what is over 1,000 words for each source.
    sizes = {
        "a": [300, 5000, 400, 350, 250, 40, 30, 2000],
        "b": [5000, 4000, 90, 3000, 900, 7, 3, 8],
        "c": [700, 5000, 500, 450, 310],
        None: [0, 5000, 600, 0, 600, 600],
        "rest": [50_000],
    }
    total = sum(map(sum, sizes.values()))
    docs = spark.createDataFrame(
        [(of, size, ((i + 0.5) / 10, i)) for of, found in sizes.items() for i, size in enumerate(found)],
        "source string, size long, place struct<draw:double,id:long>",
    )
    weights = spark.createDataFrame(
        [(of, 1000.0 if of != "rest" else total - 4000.0) for of in sizes], "source string, weight double"
    )
    taken = defaultdict(list)
    for row in mixing.with_copies(docs, mixing.plan_mix(docs, weights)).orderBy("place").collect():
        if row.copies:
            taken[row.source].append(row.place.id)
    assert taken == {"a": [0, 2, 4, 5], "b": [2, 4, 5, 6], "c": [0, 4], None: [0, 2, 3, 4], "rest": [0]}


def test_mix_of_odd_documents(documents, nothing):
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert set(mixed.collect()) <= set(documents.collect())
    assert mixing.mix_documents(nothing).count() == 0


def test_held_out_scores(medium_dir, spark):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    for query, label, least in (
        (queries.toxicity_scores, "toxic", 0.94),
        (queries.quality_scores, "quality", 0.94),
    ):
        rows = [r for r in query(spark, medium_dir).collect() if r.held_out and r.doc_id in labels]
        right = [r.predicted == labels[r.doc_id][label] for r in rows]
        assert len(right) > 50 and np.mean(right) > least


def test_factorization_machine_learns_a_pair():
    # Two made-up terms that count only together.
    rng = np.random.RandomState(0)
    x = rng.randint(0, 2, (4000, 2)).astype(bool)
    ends = np.concatenate(([0], np.cumsum(x.sum(axis=1))))
    known = np.array([toxicity.crc32(b"lot"), toxicity.crc32(b"you")])
    order = np.argsort(known)
    at = np.concatenate([np.flatnonzero(row[order]) for row in x])
    model = toxicity.fit(np.sort(known), at, ends, x.all(axis=1))
    assert model.score(b"you lot") > 0.9
    assert max(model.score(b"you"), model.score(b"lot"), model.score(b"")) < 0.1


def test_classifiers_on_odd_documents(documents, nothing, spark):
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (7, None)], "doc_id bigint, label int")
    clashing = documents.withColumns({"id": F.lit("x"), "label": F.lit("y"), "terms": F.lit(0)})
    for docs in (documents, nothing, clashing):
        model = toxicity.train(docs, labels, F.lit(True))
        scores = toxicity.score_documents(docs, model.score).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
        assert toxicity.drop_toxic(docs, lambda text: float(b"q" in text)).columns == docs.columns
        scores = quality.score_quality(docs, labels, F.lit(True)).collect()
        assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)

"""Groups of similar documents against a comparison of every two shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm import jaccard


def _sets(texts, words):
    found = {}
    for doc_id, text in texts:
        own = (text or "").encode().lower().split()
        runs = [tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))] if own else []
        found[doc_id] = set(runs)
    return found


def _expected(texts, words, percent):
    sets = _sets(texts, words)
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {doc_id: low if of == high else of for doc_id, of in group.items()}
    return {(doc_id, len(found), group[doc_id]) for doc_id, found in sets.items()}


def _edited(draw, text, edits):
    words = text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize("pairs_per_row", [0, 1])
def test_families_of_near_copies(spark, monkeypatch, pairs_per_row):
    monkeypatch.setattr(jaccard, "PAIRS_PER_ROW", pairs_per_row)
    draw = random.Random(1)
    texts = []
    for family in range(4):
        base = " ".join(f"w{draw.randrange(500)}" for _ in range(60 + 20 * family))
        texts += [_edited(draw, base, draw.randrange(5)) for _ in range(25)]
        # Chains: each text is close to the next, but not to the one after it.
        for _ in range(8):
            base = _edited(draw, base, 1 + family % 2)
            texts.append(base)
    texts += texts[:5] + [" ".join(f"w{draw.randrange(500)}" for _ in range(70)) for _ in range(20)]
    texts = list(enumerate(texts))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = set(map(tuple, jaccard.similar_groups(docs, 3, 85).collect()))
    want = _expected(texts, 3, 85)
    assert found == want
    assert 10 < len({group for _, _, group in want}) < 150


def test_short_and_odd_texts(spark, documents, nothing):
    texts = [(9, "a b"), (3, "A  b\n"), (4, "b a"), (5, "a"), (6, ""), (7, None), (8, " \t"), (2, "x y z"), (1, "X Y z")]
    texts += [(20, "é É"), (21, "é é"), (22, "é é")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert set(map(tuple, jaccard.similar_groups(docs, 4, 85).collect())) == _expected(texts, 4, 85)
    rows = [(r.doc_id, r.component_id) for r in jaccard.similar_groups(documents, 4, 85).collect()]
    assert Counter(doc_id for doc_id, _ in rows) == Counter(r.doc_id for r in documents.collect())
    assert {(1, 1), (2, 1), (3, 1), (None, None)} <= set(rows)
    assert jaccard.similar_groups(nothing, 4, 85).count() == 0


def test_rows_with_one_id_are_one_document(spark):
    one, two = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "pq")
    docs = spark.createDataFrame([(5, one), (5, two), (4, one), (7, two), (8, "other")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, 4, 85).collect()} == {4: 4, 5: 4, 7: 4, 8: 8}


def test_shingles_of_a_block_are_those_of_each_text():
    texts = [b"", b"  ", b"one", b"One two\tthree four five", b"five one two three four", b" one two three four"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    found = [set(own.tolist()) for own in jaccard.shingle_sets(data, ends, 4)]
    assert [len(own) for own in found] == [0, 0, 1, 2, 2, 1]
    assert found[4] & found[3] == found[5]

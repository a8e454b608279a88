"""Operators that read each text: against plain versions on the same rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from ledgerlens.llm import credentials, decontamination, fingerprints, lattice, repeats, simhash


def _texts(documents):
    return [(row.doc_id, row.text or "") for row in documents.collect()]


def test_fingerprints_of_neighbours(documents, nothing):
    found = {(r.doc_id, r.edited_sha256): r for r in fingerprints.edit_likeness(documents, 3).collect()}
    rows = sorted(_texts(documents), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert len({row[:2] for row in found}) <= len(rows)
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = (text[: len(text) - half] + after[:half]).encode()
        row = found[doc_id, hashlib.sha256(edited).hexdigest()]
        assert row.n_chars == len(text)
        codes = fingerprints.digest(text.encode())
        assert row.fingerprint == fingerprints.to_hex(codes)
        assert (fingerprints.from_hex(row.fingerprint) == codes).all()
        assert row.near_edited == fingerprints.likeness(codes, fingerprints.digest(edited))
        assert 0 <= row.near_next <= 1
    assert fingerprints.edit_likeness(nothing, 3).count() == 0
    assert fingerprints.fingerprint_documents(documents).count() == len(rows)


def test_simhash_bits():
    text = b"One two  THREE\tfour five five five five five"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), seed=42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.simhash(simhash.shingle_hashes(text, 4)) == expected
    assert simhash.simhash(simhash.shingle_hashes(b" \n", 4)) == 0
    assert len(simhash.shingle_hashes(b"too short", 4)) == 1


@pytest.mark.parametrize("place_size", [5, 20_000])
def test_simhash_groups_lose_no_link(spark, monkeypatch, place_size):
    monkeypatch.setattr(simhash, "PLACE_SIZE", place_size)
    rng = np.random.RandomState(3)
    bits = rng.randint(0, 2**63, 30, dtype=np.int64).tolist()
    while len(bits) < 200:
        near = bits[rng.randint(len(bits))]
        for place in rng.choice(63, rng.randint(1, 7), replace=False).tolist():
            near ^= 1 << place
        bits.append(near)
    bits += [0, 0, -1]
    group = list(range(len(bits)))
    for i, a in enumerate(bits):
        for j in range(i):
            if ((a ^ bits[j]) & (2**64 - 1)).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    prints = spark.createDataFrame(list(enumerate(bits)), "doc_id bigint, simhash bigint")
    found = dict(map(tuple, simhash.simhash_groups(prints, 4).collect()))
    assert [found[b] for b in bits] == group


def test_one_document_of_each_group_stays(documents, nothing):
    kept = simhash.keep_one_of_each_group(documents, 4, 4)
    assert kept.columns == documents.columns
    ids = [row.doc_id for row in kept.collect()]
    assert ids.count(9) == 1 and None in ids
    assert 1 in ids and 2 not in ids
    assert {4, 5} & set(ids) == {4}
    assert simhash.keep_one_of_each_group(nothing, 4, 4).count() == 0


@pytest.mark.parametrize("sorted_bytes", [100, 1_500_000])
def test_repeated_passages(documents, nothing, monkeypatch, sorted_bytes):
    monkeypatch.setattr(repeats, "SORTED_BYTES", sorted_bytes)
    texts = [text.encode() for _, text in _texts(documents)]
    for length in (60, 400):
        seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        expected = Counter()
        for (doc_id, _), text in zip(_texts(documents), texts):
            gone = np.zeros(len(text), bool)
            for i in range(len(text) - length + 1):
                if seen[text[i : i + length]] > 1:
                    gone[i : i + length] = True
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            expected[doc_id, len(text), len(repeats.runs_of(gone)), kept] += 1
        found = repeats.remove_repeats(documents, length).collect()
        assert Counter((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in found) == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_anchors_of_any_size_stand_for_many_strings():
    text = np.random.default_rng(5).integers(0, 256, 20_000, dtype=np.uint8)
    for run, most in ((67, 200), (317, 800), (400, 20_000)):
        _, place, first, last = repeats.anchors(text, np.array([0, len(text)]), 400, run)
        assert len(first) < most
        # Every string has one anchor, which lies inside it.
        assert first[0] == 0 and last[-1] == len(text) - 400
        assert (first[1:] == last[:-1] + 1).all()
        assert (place >= last).all() and (place + run <= first + 400).all()


def test_lattice_sums_all_spellings():
    pieces = ["▁".encode(), b"a", b"b", b"ab", "▁a".encode()]
    shares = np.array([0.3, 0.2, 0.1, 0.15, 0.25])
    model = lattice.Lattice(pieces, np.log(shares))
    spelled = [0.3 * 0.2 * 0.1 + 0.3 * 0.15 + 0.25 * 0.1, 0.3 * 0.1]
    assert np.allclose(np.exp(model.log_probabilities([b"ab", b"b"])), spelled)
    used = model.expected_pieces([b"ab"]) * spelled[0]
    assert np.allclose(used, [0.051, 0.006, 0.031, 0.045, 0.025])


def test_document_probabilities(documents, nothing):
    pieces = ["▁".encode(), *[bytes([i]) for i in range(256)]]
    learns = documents["doc_id"] != 3
    texts = [(i, t.encode().lower().split()) for i, t in _texts(documents)]
    counts = Counter(w for i, words in texts if i and i != 3 for w in [*words, None])
    total = counts.total()
    rows = lattice.score_documents(documents, learns, pieces).collect()
    assert len(rows) == len(texts)
    expected = Counter(
        (i, len(w) + 1, sum(counts[x] > 0 for x in [*w, None]),
         round(sum(np.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in [*w, None]), 6))
        for i, w in texts
    )
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.train_tokens == total and -np.inf < r.score < 0 for r in rows)
    assert lattice.score_documents(nothing, nothing["doc_id"] > 0, pieces).count() == 0


def test_benchmark_items_in_documents(spark, documents, nothing):
    words = [f"item{i}" for i in range(60)]
    items = [(1, " ".join(words)), (2, "three short words"), (3, None), (4, "..."), (5, " ".join(words[:30]))]
    edited = [*words[:58], "other", "end"]
    docs = [
        (1, "before it " + " ".join(words).upper() + ", after it"),
        (2, "x " + " ".join(edited) + " y"),
        (3, "a b three, short WORDS c"),
        (4, " ".join(words[40:])),
        (None, None),
    ]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1), (1, 5), (2, 1), (2, 5), (3, 2)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {4, None}
    assert decontamination.drop_leaks(documents, benchmark).collect() == documents.collect()
    assert decontamination.find_leaks(nothing, benchmark.limit(0)).count() == 0


def test_secrets_by_form_equal_a_plain_search(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    # Made-up hex strings, so many that their places must not be found one from another.
    many = " ".join(f"{i:032x}" + "é" * (i % 3) for i in range(3000))
    docs = docs.union(spark.createDataFrame([(-1, many)], "doc_id bigint, text string"))
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in credentials.find_credentials(docs).collect():
        want = []
        for rank, (kind, (pattern, least)) in enumerate(credentials.BASE_PATTERNS.items()):
            found = re.finditer(pattern, texts[row.doc_id])
            want += [(m.start(), rank, kind, m.end()) for m in found if len(m.group(1)) >= least]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in credentials.BASE_PATTERNS] == [
            (kind, start, end) for start, _, kind, end in sorted(want)
        ]


def test_credentials(spark, documents, nothing):
    # Invented secrets, in no service's real form beyond the prefix.
    key = "AKIA" + "Q" * 12
    mixed = "aB3" * 10
    rows = [
        (1, f"é password: 'hunter22hunter' {key} {'0a' * 16}"),
        (2, f"{mixed} alone, and {'far ' * 60} https://example.org/x alone"),
        (3, f"{key} uses {mixed} at https://example.org/x"),
        (4, "token=short secret = token=abcdefgh"),
        (5, None),
        (5, None),
    ]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = credentials.find_credentials(table).collect()
    assert len(found) == 6
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    text = rows[0][1]
    assert spans[1] == [
        ("assign", 2, text.index("' AKIA")),
        ("access", text.index(key), text.index(key) + 16),
        ("hex", text.index("0a"), len(text)),
    ]
    assert spans[2] == []
    assert [kind for kind, _, _ in spans[3]] == ["access", "key", "endpoint"]
    assert spans[4] == [("assign", 12, 35)] and re.match("secret", rows[3][1][12:])
    assert spans[5] == []
    # A made-up key and address complete each other.
    pair = spark.createDataFrame([(1, f"{mixed} https://example.org/x")], "doc_id bigint, text string")
    assert [s.kind for s in credentials.find_credentials(pair).first().spans] == ["key", "endpoint"]
    assert credentials.find_credentials(nothing).count() == 0
    assert credentials.find_credentials(documents).count() == documents.count()

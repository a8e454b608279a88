"""Token alignment against whole texts tokenized and linked one token at a time."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import alignment


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


@cache
def _tokenizers(files):
    first = Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_proto=files[1]), alignment.byte_level_tokens(first.get_vocab())


def _tokens(text, files):
    """(id, bytes) of both tokenizers' tokens of a whole text."""
    first, second, spelled = _tokenizers(files)
    a = [(i, spelled[i]) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    return a, b


def _expected(texts, files):
    documents, held = [], Counter()
    for text in texts:
        a, b = _tokens(text, files) if text else ([], [])
        whole = (" " + text).encode() if text else b""
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            documents.append(None)
            continue
        groups, links, ends = [], Counter(), [0, 0]
        own = ([], [])
        a, b = a[::-1], b[::-1]
        while a or b:
            side = 0 if a and (ends[0] <= ends[1] or not b) else 1
            i, spelled = (a, b)[side].pop()
            own[side].append(i)
            ends[side] += len(spelled)
            if ends[0] == ends[1]:
                groups.append(own)
                links.update((x, y) for x in own[0] for y in own[1])
                own = ([], [])
        held.update(links.keys())
        documents.append((groups, links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    rows = []
    for found in documents:
        if found is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        groups, links = found
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links.total(),
            sum(n for pair, n in links.items() if held[pair] == highest[pair[0]]),
            sum(n * held[pair] for pair, n in links.items()), hashlib.sha256(written.encode()).hexdigest(),
        ))
    return rows


ODD = [
    "The strengths of hyphen-ated words, don't they?", " leading", "trailing ", "two  spaces\tand\n\nlines \n x",
    "naïve café 東京タワー と 𝕏 🎉🎉", "▁ underline ▁x", "<|endoftext|> and </s> <s> <0x41>", "a b   ć d ́e",
    "\x00 \x1c \x85 end", "q" * 500, "1234567 89 0x00ff", "   ", None, "", "same text", "same text", "'s 't s' 'll",
]


def test_odd_texts(spark, files):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_documents(docs, *files).collect()}
    assert [found[i] for i in range(len(ODD))] == _expected(ODD, files)


def test_given_documents(spark, files, small_dir, monkeypatch):
    monkeypatch.setattr(alignment, "COUNTED_BYTES", 50_000)
    monkeypatch.setattr(alignment, "REMEMBERED", 5_000)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.collect()
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_documents(docs.repartition(3), *files).collect()}
    assert [found[row.doc_id] for row in rows] == _expected([row.text for row in rows], files)


def test_alignment_of_odd_tables(documents, nothing, files):
    assert alignment.align_documents(documents, *files).count() == documents.count()
    assert alignment.align_documents(nothing, *files).count() == 0

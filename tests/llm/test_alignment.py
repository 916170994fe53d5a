"""Aligned tokens against both tokenizers' ids of whole texts and a search for overlapping byte ranges."""

from __future__ import annotations

from collections import Counter
import os
from pathlib import Path
import random

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from facturo.llm import alignment
from facturo.session import checkpoint_root

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: odd spacing, byte fallback, special strings as text, and the mark that sentencepiece has for a space.
ODD = [None, "", " ", "  ", "a", "a ", " a  b ", "\n", "a\n b\r\n\r\n  c \n", "x\u00a0  y\u3000 z\u2003 \x1c q", "naïve café 😀😀 中文字 ﬁ é", "<s> </s><|endoftext|> <0x0A> <unk>",
       "mark ▁ inside", "it's we'll  DON'T", "x" * 3000, "tab\t\ttab", "\x00\x01 \x7f", "क्षत्रिय กำลัง עברית"]


def spans(pieces):
    ends, at = [], 0
    for number, raw in pieces:
        ends.append((number, at, at + len(raw)))
        at += len(raw)
    return ends


def expected(texts):
    left, right = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    left.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    rows = []
    for text in texts:
        encoded = left.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode())
             for i in (right.encode(text) if text else []) for p in [right.id_to_piece(i)]]
        if any(b"".join(raw for _, raw in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        rows.append((spans(a), spans(b)))
    links = [[(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] for a, b in rows]
    counts = Counter(link for own in links for link in own)
    highest = {}
    for (_, y), count in counts.items():
        highest[y] = max(count, highest.get(y, 0))
    for (a, b), own in zip(rows, links, strict=True):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, _, e in side if s < e <= end) for side in (a, b)] for s, end in zip([0, *cuts], cuts, strict=False)]
        yield (len(a), len(b), len(cuts), len(own), ";".join("|".join(g) for g in groups),
               sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own))


def test_links_and_counts(documents, monkeypatch):
    draw = random.Random(2)
    texts = ODD + ["".join(draw.choices("abcdeéè'.,  \n12中", k=draw.randrange(90))) for _ in range(250)] + ["same text again"] * 3
    rows = [*enumerate(texts[:-1]), (5, texts[-1])]
    want = [(doc_id, *found) for (doc_id, _), found in zip(rows, expected(texts), strict=True)]
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", 500)
    monkeypatch.setattr(alignment, "KEPT_UNITS", 50)
    got = alignment.align_tokens(documents(rows).withColumnRenamed("source", "block"), BYTES, PIECES)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_documents(documents):
    assert alignment.align_tokens(documents([]), BYTES, PIECES).collect() == []
    assert [tuple(r) for r in alignment.align_tokens(documents([(None, None)]), BYTES, PIECES).collect()] == [(None, 0, 0, 0, 0, "", 0, 0)]


def test_large_blocks_are_stored_one_by_one(spark, documents):
    known = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("alignment-*"))
    texts = ["stone river " * 180_000] * 3
    rows = alignment.align_tokens(documents(list(enumerate(texts))).coalesce(1), BYTES, PIECES).select("doc_id", "n_a").collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2] and len({r.n_a for r in rows}) == 1
    (folder,) = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("alignment-*")) - known
    stored = [pq.ParquetFile(f).metadata for f in folder.rglob("*.parquet")]
    assert sum(m.num_rows for m in stored) == sum(m.num_row_groups for m in stored) == 3

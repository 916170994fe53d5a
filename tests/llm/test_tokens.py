"""Token files against the tokenizer's own ids of whole texts, and batches against exhaustive search."""

from __future__ import annotations

from itertools import combinations
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from facturo.llm import packing, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: odd spacing, marks that could join across spaces, and the tokenizer's own special strings.
ODD = [None, "", "  \n", "It's A  test,\tisn't it?! 3.14", "e ́á ΣΟΦΟΣ Σ xΣ.", "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b",
       "你好　世界 \U0001f600\U0001f600", "x" * 5000, "word " * 3000, "İstanbul ß ﬁn", "a b\u0085c\x1cd"]


def test_files_hold_the_tokenizers_ids(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 40)
    draw = random.Random(3)
    letters = "abcABCé'.,! \n\t́Σ 019"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randrange(120))) for _ in range(300)]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    tokens.write_tokens(documents([*rows, (None, "no id")]), f"{scratch}/corpus", TOKENIZER, end_id=2)
    own, start = Tokenizer.from_file(TOKENIZER), 0
    got = {r.doc_id: r for r in tokens.read_tokens(spark, f"{scratch}/corpus").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in tokens.token_checksums(spark, f"{scratch}/corpus").collect()}
    assert len(got) == len(rows)
    for doc_id, text in sorted(rows):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].ids, got[doc_id].start, got[doc_id].n_tokens) == (ids, start, len(ids)), repr(text)
        assert sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_an_empty_table_gives_an_empty_corpus(spark, documents, scratch):
    tokens.write_tokens(documents([]), f"{scratch}/corpus", TOKENIZER, end_id=2)
    assert tokens.read_tokens(spark, f"{scratch}/corpus").count() == 0
    assert packing.pack_batches(tokens.token_counts(documents([]), TOKENIZER)).count() == 0


def test_bounds_pad_the_least():
    draw = random.Random(4)
    for _ in range(20):
        length = np.array(sorted(draw.sample(range(1, 60), 8)))
        count = np.array([draw.randrange(1, 9) for _ in length])

        def padding(bounds):
            return sum(int(n) * (min(b for b in bounds if b >= x) - int(x)) for x, n in zip(length, count, strict=True))
        got = packing.best_bounds(length, count, length * count, 3)
        assert padding(got) == min(padding([*c, length[-1]]) for c in combinations(length[:-1].tolist(), 2))


def test_batches_keep_every_row_and_the_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_CELL", 50)
    draw = random.Random(5)
    rows = [(i // 2, draw.choice([0, 3, 3, 17, draw.randrange(400), 5000])) for i in range(700)] + [(None, 4), (5, None)]
    got = packing.pack_batches(spark.createDataFrame(rows, "doc_id long, n_tokens long"), 4, 1000).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens) for r in got) == sorted((i is None, i or 0, n or 0) for i, n in rows)
    batches = {}
    for r in got:
        assert r.n_tokens <= r.padded_tokens
        batches.setdefault((r.bucket, r.padded_tokens, r.batch), []).append(r.slot)
    for (bucket, padded, batch), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) == 1 or len(slots) * padded <= 1000
        last = max(b for k, _, b in batches if k == bucket)
        assert batch == last or len(slots) == max(1, 1000 // max(padded, 1))

"""Sampled segmentations: round trips, valid pieces, and frequencies of sampling without replacement."""

from __future__ import annotations

from collections import Counter
import os
from pathlib import Path

import numpy as np
import pytest

from facturo.llm import subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The quick brown fox", "  two  spaces ", "line\nbreak\tand tab", "Ünïcödé 你好 \U0001f600 ᪿ", "x" * 3000, "a b " * 900, "un", None, "", " "]


def test_segmentations_differ_decode_to_the_text_and_repeat(documents):
    rows = list(enumerate(TEXTS))
    frame = subwords.sample_segmentations(documents([*rows, rows[0], (None, "no id")]), MODEL, k=3)
    found = {}
    for r in frame.collect():
        found.setdefault(r.doc_id, []).append((r.sample, tuple(r.ids), r.log_prob, r.log_inclusion))
    assert found[0][:3] == found[0][3:]
    assert [f[1:3] for f in found[7]] == [f[1:3] for f in found[8]] == [((), 0.0)]
    for doc_id, text in rows:
        ids = {f[1] for f in found[doc_id]}
        assert len(ids) == (1 if not text else len(found[doc_id]) if doc_id else 3)
        assert all(f[2] <= 1e-6 and f[3] <= 1e-9 for f in found[doc_id])
    for r in subwords.decode_pieces(frame.where("doc_id is not null"), MODEL).collect():
        assert r.text == (TEXTS[r.doc_id] or "")
    assert subwords.sample_segmentations(documents([]), MODEL).count() == 0


def test_paths_are_drawn_without_replacement():
    chance = np.array([[0.6, 0.3, 0.1], [0.5, 0.5, 0.0], [1.0, 0.0, 0.0]])
    path = {(a, b, 0): chance[0, a] * chance[1, b] for a in range(3) for b in range(2)}
    with np.errstate(divide="ignore"):
        shares = np.log(chance)
    draw, times = np.random.default_rng(1), 20_000
    seen, weight = Counter(), Counter()
    for _ in range(times):
        found = [(tuple(p.tolist()), inclusion) for p, _, inclusion in subwords.sample_paths(shares, 2, draw)]
        seen[tuple(p for p, _ in found)] += 1
        for p, inclusion in found:
            weight[p] += path[p] / np.exp(inclusion)
    for one, p in path.items():
        for two, q in path.items():
            assert seen[one, two] / times == pytest.approx(p * q / (1 - p) if one != two else 0, abs=0.01)
        # Dividing by the chance of inclusion makes the weights unbiased.
        assert weight[one] / times == pytest.approx(p, abs=0.02)
    everything = subwords.sample_paths(shares, 50, draw)
    assert {tuple(p.tolist()) for p, _, _ in everything} == set(path) and len(everything) == len(path)
    assert all(i == pytest.approx(0) for _, _, i in everything)


def test_every_segmentation_can_be_drawn():
    lattice = subwords.Lattice(Path(MODEL).read_bytes())
    word = " inform"

    def ways(at):
        if at == len(word):
            return [((), 0.0)]
        return [((lattice.known[word[at:end]][0], *ids), lattice.known[word[at:end]][1] + log)
                for end in range(at + 1, len(word) + 1) if word[at:end] in lattice.known for ids, log in ways(end)]
    expected = dict(ways(0))
    total = np.logaddexp.reduce(list(expected.values()))
    row, drawn = lattice.index([word])[0], {}
    listed = [tuple(lattice.pieces[a:a + n].tolist()) for a, n in zip(lattice.first[row], lattice.size[row])]
    draw = np.random.default_rng(3)

    def other(_, choice):
        drawn[choice], log, rest = lattice.draw_other(word, [*listed, *drawn.values()], draw)
        return log, rest
    found = subwords.sample_paths(lattice.shares[[row]], 10_000, draw, other)
    got = {(listed[p[0]] if p[0] < subwords.CHOICES else drawn[p[0]]): log for p, log, _ in found}
    assert len(expected) > subwords.CHOICES and len(found) == len(expected) and got.keys() == expected.keys()
    assert all(log == pytest.approx(expected[ids] - total, abs=1e-6) for ids, log in got.items())

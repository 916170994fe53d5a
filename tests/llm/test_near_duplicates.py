"""The near-duplicate join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from facturo.llm import near_duplicates as nd


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t, *_ in rows}
    links = {i: {j for j, b in sets.items() if j != i and a and b and 100 * len(a & b) >= percent * len(a | b)} for i, a in sets.items()}
    out = {}
    for i in sorted(sets):
        stack, part = [i], {i}
        while stack:
            for j in links[stack.pop()] - part:
                part.add(j)
                stack.append(j)
        out[i] = (len(sets[i]), len(links[i]), min(part))
    return out


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], [f"new{rng.random()}"], [words[at], "more"]])
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for size in (1, 3, 5, 9, 12, 20, 40, 80, 150, 300):
        for _ in range(6):
            base = rng.choices(vocabulary, k=size)
            if rng.random() < 0.4:
                base += passage
            texts += [" ".join(edited(rng, base, rng.randrange(1 + size // 25 + 1))) for _ in range(5)]
    texts += [texts[7], texts[7].upper(), None, "", " \t\n", "é", "É", "x " * 3000]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


def result(frame):
    return {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in frame.collect()}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_all_links_are_found(documents, rows, width, percent):
    assert result(nd.near_duplicates(documents(rows), width, percent)) == brute_force(rows, width, percent)


def test_widespread_shingles_and_small_blocks_lose_nothing(documents, rows, monkeypatch):
    monkeypatch.setattr(nd, "WIDESPREAD", 2)
    monkeypatch.setattr(nd, "DOCUMENTS_PER_PART", 3)
    monkeypatch.setattr(nd, "FEW", 2)
    assert result(nd.near_duplicates(documents(rows), 4, 85)) == brute_force(rows, 4, 85)


def test_empty_table_repeated_rows_and_clashing_columns(documents):
    assert nd.near_duplicates(documents([]), 4, 85).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    frame = documents([(1, text), (1, text), (2, text + " more"), (None, text)]).selectExpr("*", "1 as hub", "2 as component_id", "3 as part")
    assert result(nd.near_duplicates(frame, 4, 85)) == {1: (27, 1, 1), 2: (28, 1, 1)}


@pytest.mark.parametrize("few", [1, 16])
def test_long_texts_with_unequal_numbers_of_cells(documents, monkeypatch, few):
    monkeypatch.setattr(nd, "FEW", few)
    rng = random.Random(3)
    texts = []
    for size in (520, 2046, 4100):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        texts += [" ".join(base + [f"end{i}" for i in range(more)]) for more in (0, 9, 30, size // 5, size // 3)]
    rows = list(enumerate(texts))
    assert result(nd.near_duplicates(documents(rows), 5, 80)) == brute_force(rows, 5, 80)

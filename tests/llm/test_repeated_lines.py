"""Deleted passages against a plain search for the earliest place of every window."""

from __future__ import annotations

import random
import re

from facturo.llm.repeated_lines import repeated_passages, without_passages


def plain_search(rows, words):
    """The places of all windows that stand earlier, joined where they touch."""
    first, gone = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        found = list(re.finditer(r"\S+", text or ""))
        starts = [m.start() for m in found] + [len(text or "")]
        own = gone[i] = []
        for a in range(len(found) - words + 1):
            window = tuple(m[0].lower() for m in found[a:a + words])
            if window in first:
                if own and own[-1][1] >= starts[a]:
                    own[-1] = (own[-1][0], starts[a + words])
                else:
                    own.append((starts[a], starts[a + words]))
            first.add(window)
    return gone


def test_every_later_run_goes(documents):
    draw = random.Random(8)
    pool = [" ".join(draw.choices("abcdefgh", k=draw.choice([0, 1, 2, 4, 9]))) for _ in range(25)]
    rows = [(3 * i, "\n".join(draw.choice([str.upper, str])(x) for x in draw.choices(pool, k=draw.randrange(1, 12)))) for i in range(150)]
    rows += [(500 + i, "\n".join(pool[:14] + [f"own {i}"])) for i in range(40)] + [(900, None), (901, ""), (902, "\n\n"), (903, "a b\n" * 400)]
    shuffled = draw.sample(rows, len(rows))
    for words in (8, 5, 1):
        got = repeated_passages(documents([*shuffled, rows[60], (None, rows[5][1])]), words=words)
        assert {r.doc_id: [tuple(p) for p in r.repeated] for r in got.collect()} == plain_search(rows, words)


def test_passages_that_begin_and_end_inside_lines(documents):
    passage = [f"wörd{i}" for i in range(50)]
    frame = documents([(1, f"é one {' '.join(passage)} two"), (2, f"\U0001f600 three {chr(10).join(passage)} four\nfive"), (3, f"six {' '.join(passage)}\nseven"),
                       (4, f"eight {' '.join(passage[1:])} nine")])
    joined = frame.join(repeated_passages(frame), "doc_id")
    got = {r[0]: r[1] for r in joined.select("doc_id", without_passages(joined.text, joined.repeated)).collect()}
    assert got == {1: f"é one {' '.join(passage)} two", 2: "\U0001f600 three four\nfive", 3: "six \nseven", 4: f"eight {' '.join(passage[1:])} nine"}


def test_text_without_the_lines(documents):
    passage = " ".join(f"w{i}" for i in range(60))
    frame = documents([(1, f"first\n{passage}\n"), (2, f"second\n{passage}\n\nend"), (3, None)])
    joined = frame.join(repeated_passages(frame), "doc_id")
    got = {r[0]: r[1] for r in joined.select("doc_id", without_passages(joined.text, joined.repeated)).collect()}
    assert got == {1: f"first\n{passage}\n", 2: "second\nend", 3: None}
    assert repeated_passages(documents([])).count() == 0

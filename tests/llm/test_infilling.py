"""Rearranged texts against whole-text string operations."""

from __future__ import annotations

import hashlib
import random
import re

from facturo.llm import infilling

# Made up for the test: no final line break, only line breaks, long lines, marks inside texts, characters of several bytes.
ODD = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "é\n😀😀\r\n\x85x\n", "holds <S> itself\nso\nit stays", "x" * 500 + "\n" + "é" * 300, "<P", "\n".join(map(str, range(400)))]


def expected(doc_id, text, seed, percent=100, spm_percent=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    hexes = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(hexes[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return doc_id, n, "plain", None, None, text
    if h4 % 100 < spm_percent:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_restored_texts(documents):
    draw = random.Random(5)
    rows = [(k, text) for k, text in enumerate(ODD * 4)]
    rows += [(1000 + k, "".join(draw.choices("ab é\n", k=draw.randrange(300)))) for k in range(150)]
    rows += [(7, "a\nb\nc"), (7, "a\nb\nc"), (7, "another text\nwith this id\n"), (None, "no id\nat all\n"), (None, "no id\nat all\n")]
    whole = documents(rows).withColumnRenamed("source", "position")
    pieces = infilling.fill_in_middle(whole, seed=3, percent=80)
    got = sorted((tuple(r) for r in infilling.digest_texts(infilling.restore_order(pieces)).collect()), key=repr)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for doc_id, text in rows:
        *about, output = expected(doc_id, text, 3, 80)
        want.append((*about, digest(output), digest(text or "")))
    assert got == sorted(want, key=repr)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}


def test_small_pieces_join_to_the_output(documents):
    text = "".join(f"line {k} é\n" for k in range(9000)) + "x" * 200_000
    rows = infilling.fill_in_middle(documents([(k, text) for k in range(6)]), seed=7).collect()
    assert max(len(r.piece) for r in rows) <= infilling.PIECE_BYTES + 3
    for k in range(6):
        own = [bytes(r.piece) for r in rows if r.doc_id == k]
        assert len(own) > 4 and b"".join(own).decode() == expected(k, text, 7)[5]


def test_no_documents(documents):
    assert infilling.digest_texts(infilling.restore_order(infilling.fill_in_middle(documents([]), seed=7))).collect() == []

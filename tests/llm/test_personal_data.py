"""Pattern findings against Python's regular expressions, and disclosing terms on a small corpus.

All addresses, numbers and names here are made up for the test.
"""

from __future__ import annotations

from pathlib import Path
import random
import re

from facturo.llm import personal_data as pd_
from facturo.session import checkpoint_root

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_findings_equal_the_plain_patterns(documents):
    draw = random.Random(9)
    parts = ["a.b@c.de", "x@y", "@", ".", "-", " ", "+1 (555) 010-2345", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "256.1.1.1",
             "1.2.3.4.5", "007.0.0.010", "é", "\U0001f600", "+", "99", "_", "%", "\n", "(", "+49 30 1234567", "5500005555555559", "e"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 9))) for _ in range(600)]
    texts += [None, "", "1" * 30000, "a" * 50000, "a." * 20000 + "@", "1 " * 20000, "a@b.c" * 300, "+1" + "(" * 9000]
    got = pd_.find_personal_data(documents(list(enumerate(texts)))).collect()
    assert len(got) == len(texts)
    for row in got:
        assert [(s.kind, s.start, s.end) for s in row.findings if s.kind != "term"] == expected(texts[row.doc_id]), texts[row.doc_id]


def test_terms_that_give_a_value_away(documents):
    fill = ["grey", "tall", "warm", "late", "soft", "cold"]
    rows = [(i, f"{w} note by Amalric at amal@mail.example on {w} days") for i, w in enumerate(fill)]
    rows += [(10 + i, f"{w} note by Maria at other{i}@mail.example") for i, w in enumerate(fill)]
    rows += [(30 + i, "Copy of Zelda to zel@mail.example") for i in range(9)] + [(50, "Maria went home")]
    frame = pd_.find_personal_data(documents(rows))
    clean = {r[0]: r[1] for r in frame.select("doc_id", pd_.sanitised(frame.text, frame.findings)).collect()}
    assert clean[0] == "grey note by <TERM> at <EMAIL> on grey days"
    assert clean[10] == "grey note by Maria at <EMAIL>"
    assert clean[30] == "Copy of Zelda to <EMAIL>"
    assert clean[50] == "Maria went home"


def test_terms_beside_rare_values_go_everywhere(documents):
    rows = [(i, f"someone wrote to fill{i}@mail.example and also{i}@mail.example") for i in range(4000)]
    rows += [(5000, "Ask Ottokar at +49 30 1234567, not Berta"), (5001, "Today Ludmilla has 10.0.0.1"), (5002, "Today Ludmilla left 10.0.0.1"),
             (5003, "Ludmilla went home with Ludmillas dog, Today"), (None, "so did Ludmilla"), (5004, "Ludmilla@mail.example"), *((6000 + i, f"{i} Berta and Today") for i in range(20))]
    frame = pd_.find_personal_data(documents(rows)).where("doc_id is null or doc_id between 5000 and 5999")
    clean = {r[0]: r[1] for r in frame.select("doc_id", pd_.sanitised(frame.text, frame.findings)).collect()}
    assert clean == {5000: "<TERM> <TERM> at <PHONE>, not Berta", 5001: "Today <TERM> has <IP>", 5002: "Today <TERM> left <IP>",
                     5003: "<TERM> went home with Ludmillas dog, Today", None: "so did <TERM>", 5004: "<EMAIL>"}


def test_overlapping_findings_become_one(documents):
    frame = pd_.find_personal_data(documents([(1, "call +4111 1111 1111 1 or 4111111111111111"), (2, None)]))
    got = {r[0]: r[1] for r in frame.select("doc_id", pd_.sanitised(frame.text, frame.findings)).collect()}
    assert got == {1: "call <PHONE> or <CARD>", 2: ""}
    assert pd_.find_personal_data(documents([])).count() == 0


def test_a_text_full_of_findings_ends_soon(documents):
    n = 100_000
    text = " ".join(f"Ann u{i}@mail.example" for i in range(n))
    frame = pd_.find_personal_data(documents([(1, text), (2, "nothing")])).where("doc_id = 1")
    row = frame.select("findings", pd_.sanitised(frame.text, frame.findings).alias("clean")).first()
    assert [(s.start, s.end) for s in row.findings if s.kind == "email"] == [m.span() for m in re.finditer(PATTERNS["email"], text)]
    assert row.clean.count("<EMAIL>") == n and "@" not in row.clean


def test_the_search_keeps_no_copy_of_the_texts(spark, documents):
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for _ in range(50)]
    before = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("personal-data-*"))
    frame = pd_.find_personal_data(documents([*enumerate(texts), (50, "Write to someone@mail.example")]))
    assert {r.doc_id: len(r.findings) for r in frame.collect()} == dict.fromkeys(range(50), 0) | {50: 1}
    (folder,) = set(Path(checkpoint_root(spark).removeprefix("file:")).glob("personal-data-*")) - before
    assert sum(f.stat().st_size for f in folder.rglob("*.parquet")) < sum(map(len, texts)) / 10


def test_only_findings_are_moved_if_the_texts_are_not_used(documents):
    found = pd_.find_personal_data(documents([(1, "Write to someone@mail.example"), (2, "nothing")])).select("doc_id", "findings")
    node = found._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    assert "text#" not in node.children().apply(0).output().toString()
    assert {r.doc_id: len(r.findings) for r in found.collect()} == {1: 1, 2: 0}

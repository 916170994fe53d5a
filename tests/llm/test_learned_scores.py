"""Languages and quality learnt from part of a small corpus and judged on the rest; all texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import pytest

from facturo.llm import queries

WORDS = {"en": "the of and to in is that it was for on are with as his they be at one have this from".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
         "es": "de la que el en y a los se del las un por con no una su para es al lo como".split()}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def corpus(spark, documents, tmp_path_factory):
    """Writes a folder of documents and labels; good texts have sentences, bad ones shout signs."""
    draw = random.Random(4)
    rows, good = [], {}
    for doc_id in range(400):
        lang, good[doc_id] = draw.choice(sorted(WORDS)), int(draw.random() < 0.5)
        words = draw.choices(WORDS[lang], k=draw.randrange(30, 200))
        text = ". ".join(" ".join(words[k:k + 9]).capitalize() for k in range(0, len(words), 9)) + "."
        rows.append((doc_id, text if good[doc_id] else " ".join(w.upper() + "!!! $$$ ###" for w in words), lang))
    rows += [(400, None, "en"), (401, "", "de"), (402, "12 34 ?", "es"), (403, "The house is on the river. " * 20_000, None)]

    def write(relabel: bool) -> str:
        folder = str(tmp_path_factory.mktemp("corpus"))
        changed = [(i, t, "xx" if relabel and held_out(i) else lang) for i, t, lang in rows]
        documents(changed).write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1 - g if relabel and held_out(i) else g, 0) for i, g in good.items()]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder
    return rows, good, write(False), write(True)


def test_languages(spark, corpus):
    rows, _, folder, relabelled = corpus
    got = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    again = {r.doc_id: r for r in queries.document_languages(spark, relabelled).collect()}
    assert len(got) == len(rows) and all(r.held_out == held_out(i) and 0 <= r.score <= 1 for i, r in got.items())
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {400, 401, 402} and got[403].lang_pred == "en"
    unseen = [got[i].lang_pred == lang for i, _, lang in rows[:400] if held_out(i)]
    assert sum(unseen) >= 0.95 * len(unseen) > 50
    # Labels of held-out documents change nothing.
    assert all(again[i].lang_pred == r.lang_pred and again[i].score == pytest.approx(r.score) for i, r in got.items())


def test_quality(spark, corpus):
    rows, good, folder, relabelled = corpus
    got = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    again = {r.doc_id: r for r in queries.document_quality(spark, relabelled).collect()}
    assert len(got) == len(rows) and all(r.held_out == held_out(i) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for i, r in got.items())
    unseen = [got[i].predicted == good[i] for i in good if held_out(i)]
    assert sum(unseen) >= 0.95 * len(unseen) > 50
    assert all(again[i].score == pytest.approx(r.score) for i, r in got.items())

"""Language identification with a blended-spectrum string kernel.

A text is described by which byte n-grams of several lengths it contains (each one
counts once, however often it occurs).  The kernel of two texts is the number of n-grams
they share over the geometric mean of their numbers.  A few labelled texts serve as
Nystroem landmarks, and a one-versus-rest kernel ridge regression on the kernel values
to the landmarks gives one score per language.  The kernel is linear in the presence
vectors, so landmarks and weights fold into one matrix, and whole batches of texts are
scored by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.llm.words import mix64, text_slices

UNKNOWN = "und"
LONGEST_GRAM = 4
#: Hash space of the n-grams.
GRAM_BITS = 15
#: Texts whose n-gram buckets are held at a time.
ROWS_AT_ONCE = 256
#: The model learns from at most about this many texts for each language and in all.
TEXTS_PER_LANGUAGE = 500
TEXTS_IN_ALL = 8_000
#: Landmark texts for each language, and at most about this many in all.
LANDMARKS_PER_LANGUAGE, LANDMARKS_IN_ALL = 48, 800
RIDGE = 1e-3

# Letters fold to lower case; everything else in ASCII counts as one kind of gap.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each n-gram bucket and a column for each of ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray


def gram_presence(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, presence of every n-gram bucket in each row) for consecutive slices of a string column."""
    slices = ((start + first, offsets, data) for start in range(0, len(column), ROWS_AT_ONCE)
              for first, offsets, data in text_slices(column[start:start + ROWS_AT_ONCE]))
    for first, offsets, data in slices:
        found = np.zeros((len(offsets) - 1, 1 << GRAM_BITS), bool)
        folded = _FOLD[data]
        grams = np.zeros(len(data), np.uint64)
        spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
        for length in range(1, LONGEST_GRAM + 1):
            grams = grams[:len(data) - length + 1] * np.uint64(257) + folded[length - 1:] + np.uint64(1)
            bucket = (mix64(grams) >> np.uint64(64 - GRAM_BITS)).astype(np.int32)
            for row, (start, end) in enumerate(spans):
                if end - start >= length:
                    found[row, bucket[start:end - length + 1]] = True
        yield first, found


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns doc_id, text and lang of labelled documents.

    doc_id only picks the texts: of each language about TEXTS_PER_LANGUAGE, spread by a
    hash over all its rows.  Rows without text or lang are left out; without any row the
    model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count()
    languages = counts.count()
    if not languages:
        return LanguageModel((), np.zeros((1 << GRAM_BITS, 0), np.float32))
    wanted = min(TEXTS_PER_LANGUAGE, max(1, TEXTS_IN_ALL // languages))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.join(counts, "lang").where(share <= F.lit(float(wanted)) / F.col("count")).select("text", "lang")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(row).tobytes() for _, found in gram_presence(batch.column(0)) for row in found]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], ["grams", "lang"])

    rows = sorted((r.lang, bytes(r.grams)) for r in chosen.mapInArrow(packed, "grams binary, lang string").toLocalIterator())
    names = sorted({lang for lang, _ in rows})
    packed = np.frombuffer(b"".join(g for _, g in rows), np.uint8).reshape(len(rows), -1)

    def presence(chosen: slice | np.ndarray) -> np.ndarray:
        present = np.unpackbits(packed[chosen], axis=1).astype(np.float32)
        return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))

    own = np.array([names.index(lang) for lang, _ in rows])
    target = np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    each = min(LANDMARKS_PER_LANGUAGE, max(1, LANDMARKS_IN_ALL // len(names)))
    marks = np.concatenate([np.random.default_rng(k).permutation(np.flatnonzero(own == k))[:each] for k in range(len(names))])
    landmarks = presence(marks)
    # Only a few texts are unpacked at a time.
    near = np.concatenate([presence(slice(k, k + ROWS_AT_ONCE)) @ landmarks.T for k in range(0, len(rows), ROWS_AT_ONCE)]).astype(np.float64)
    # Each language weighs the same, however many texts it has.
    weight = 1 / np.bincount(own)[own][:, None]
    left = near.T @ (near * weight) + RIDGE * (near[marks] + np.eye(len(marks)))
    solved = np.linalg.solve(left, near.T @ (target * weight))
    return LanguageModel(tuple(names), landmarks.T @ solved.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``documents``, from its whole text.

    lang_pred is one of the model's languages, and score runs from 0 to 1.  Texts that
    are null or hold no letter get ``und`` and score 0, and so does every text if the
    model knows no language.  A text that shares no n-gram with any landmark gets the
    score 0.5 at most.  Repeated rows give repeated results; other columns are ignored.
    """
    broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, found in gram_presence(batch.column(1)) if known.languages else ():
                scores = found.astype(np.float32) @ known.weights / np.sqrt(np.maximum(found.sum(1), 1))[:, None]
                best[first:first + len(found)] = scores.argmax(1)
                score[first:first + len(found)] = np.clip((1 + scores.max(1)) / 2, 0, 1)
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(known.languages)
            names = np.array([*known.languages, UNKNOWN], object)[np.where(letters, best, len(known.languages))]
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))],
                                  ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(predict, "doc_id long, lang_pred string, score double")

"""Document quality scores from text statistics.

Random Fourier features approximate a Gaussian kernel over standardised statistics of a
text.  Every labelled document adds to the normal equations of a ridge regression, which
are summed by partition and then over partitions; isotonic regression over a histogram
of the fitted values turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.llm.words import text_slices, word_hashes

FEATURES = 160
RIDGE = 1e-4
CALIBRATION_BINS = 500

# Kinds of bytes: lower case, upper case, digit, space, line break, full stop or comma, other ASCII, the rest.
_KIND = np.full(256, 7)
_KIND[:128] = 6
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[32, 9]], _KIND[[10, 13]], _KIND[[44, 46]] = 0, 1, 2, 3, 4, 5
STATISTICS = ("lower", "upper", "digits", "spaces", "breaks", "stops", "symbols", "others", "size", "word_size",
              "distinct_words", "repeated_words", "commonest_byte_symbol")


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random frequencies, ridge weights, and calibrated values at rising fitted values."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    fitted: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos(np.clip((statistics - self.centre) / self.scale, -6, 6) @ self.frequencies + self.phases)
        return np.hstack((waves * np.sqrt(2 / FEATURES), np.ones((len(waves), 1))))

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)


def _statistics(column: pa.Array) -> np.ndarray:
    found = np.zeros((len(column), len(STATISTICS)))
    with np.errstate(over="ignore"):
        for first, offsets, data in text_slices(column):
            rows, size = len(offsets) - 1, np.diff(offsets)
            row = np.repeat(np.arange(rows), size)
            kinds = np.bincount(row * 8 + _KIND[data], minlength=rows * 8).reshape(rows, 8)
            words, _, before = word_hashes(offsets, data)
            own = found[first:first + rows]
            own[:, :8] = kinds / np.maximum(size, 1)[:, None]
            own[:, 8] = np.log1p(size)
            symbols = np.bincount(row * 128 + data % 128, (_KIND[data] == 6), minlength=rows * 128).reshape(rows, 128)
            own[:, 12] = symbols.max(1) / np.maximum(size, 1)
            for k, (start, end) in enumerate(zip(before[:-1].tolist(), before[1:].tolist(), strict=True)):
                if end > start:
                    own[k, 9] = np.log((size[k] - kinds[k, 3] - kinds[k, 4]) / (end - start))
                    own[k, 10] = len(np.unique(words[start:end])) / (end - start)
                    own[k, 11] = np.count_nonzero(words[start + 1:end] == words[start:end - 1]) / (end - start)
    return found


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the array ``statistics`` (see STATISTICS) of every row's whole text; null counts as empty."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _statistics(batch.column(1))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
            yield pa.record_batch([batch.column(0), flat], ["doc_id", "statistics"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``value`` in weighted least squares."""
    blocks: list[list[float]] = []
    for v, w in zip(value.tolist(), weight.tolist(), strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Learn from every row of ``labelled``: the array ``statistics`` and ``label``, 0 or 1.

    Rows with a null label are left out.  Without any row, every score is 0.5; with a
    single kind of label, every score is that label.
    """
    labelled = labelled.where("label is not null and statistics is not null").select("statistics", F.col("label").cast("double").alias("label"))
    n = len(STATISTICS)
    moments = labelled.agg(*(f(F.col("statistics")[k]) for k in range(n) for f in (F.avg, F.stddev_pop))).first()
    centre = np.array([m or 0.0 for m in moments[0::2]])
    scale = np.array([m if m and m > 1e-9 else 1.0 for m in moments[1::2]])
    draw = np.random.default_rng(7)
    frequencies = draw.normal(0, 1 / np.sqrt(n), (n, FEATURES)) * draw.choice([0.5, 1, 2], FEATURES)
    blank = QualityModel(centre, scale, frequencies, draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    size = FEATURES + 1
    upper = np.triu_indices(size)

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            z = blank.features(_matrix(batch.column(0)))
            left += z.T @ z
            right += z.T @ batch.column(1).to_numpy()
        if right.any() or left.any():
            sums = np.concatenate((left[upper], right))
            yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "part"])

    total = labelled.mapInArrow(equations, "at long, part double").groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").collect()
    if not total:
        return blank
    sums = np.array([r.part for r in total])
    left = np.zeros((size, size))
    left[upper] = sums[:len(upper[0])]
    left = left + np.triu(left, 1).T
    weights = np.linalg.solve(left + RIDGE * left[-1, -1] * np.eye(size) / size, sums[len(upper[0]):])
    model = QualityModel(centre, scale, frequencies, blank.phases, weights, blank.fitted, blank.calibrated)

    def bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.round(model.raw(_matrix(batch.column(0))) * CALIBRATION_BINS).astype(np.int64)
            yield pa.record_batch([pa.array(place), batch.column(1)], ["place", "label"])

    held = (labelled.mapInArrow(bins, "place long, label double").groupBy("place")
            .agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("place").collect())
    steps = isotonic(np.array([r["mean"] for r in held]), np.array([r["n"] for r in held], float))
    return QualityModel(centre, scale, frequencies, blank.phases, weights, np.array([r["place"] for r in held]) / CALIBRATION_BINS, steps)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row that has ``statistics``, empty texts included."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_matrix(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(np.clip(np.interp(raw, model.fitted, model.calibrated), 0, 1))], ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")

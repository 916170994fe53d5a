"""Exact best matches by integer inner product, by distributed histogram selection.

Every vector is scored against every query.  For each query a histogram of all scores
shows which bin holds the k-th best one; the next pass splits only that bin, until the
k-th score is known exactly.  A last pass keeps what scores above it, and of the rows
that tie with it the smallest ids that are still needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.llm.vectors import Best, blocks, query_sets, ranked, usable

BINS = 2_048
#: Queries scored at a time against a block.
QUERY_ROWS = 128


def _scores(queries: np.ndarray, block: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products; in floating point where every sum fits its 53 bits."""
    return (queries @ block.T).astype(np.int64) if exact else queries.astype(np.int64) @ block.T.astype(np.int64)


def best_scores(vectors: DataFrame, id_column: str, vector_column: str, queries: Column, k: int, scale: int = 1024) -> DataFrame:
    """For each row that fulfils ``queries`` (a condition on ``id``) the ``k`` rows with the highest scores.

    The score is the inner product of floor(scale * component), an integer.  Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.  A row is
    never its own match, and all others count if there are fewer than ``k``.  Vectors that
    are null or hold a null or non-finite component take no part; shorter vectors count as
    ending in zeros; a repeated id is asked once.  Scores must fit 64 bits.
    """
    good = usable(vectors, id_column, vector_column).withColumn("vector", F.transform("vector", lambda x: F.floor(x * float(scale)).cast("double")))
    width, longest = good.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    context = vectors.sparkSession.sparkContext
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for ids, matrix in query_sets(good, queries, width) if width else ():
        reach = np.ceil(np.linalg.norm(matrix, axis=1) * np.sqrt(longest)).astype(np.int64) + 1
        exact = int(reach.max()) < 1 << 53
        # The k-th score lies in the ``span`` integers from ``low`` on, and ``above`` scores lie beyond them.
        low, span, above = -reach, 1 + 2 * reach, np.zeros(len(ids), np.int64)
        while span.max() > 1:
            step = 1 + (span - 1) // BINS
            sent = context.broadcast((ids, matrix, low, span, step, k - above))

            def histogram(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
                ids, matrix, low, span, step, needed = sent.value
                counts = np.zeros((len(ids), BINS), np.int64)
                for own, block in blocks(batches, width):
                    for start in range(0, len(ids), QUERY_ROWS):
                        part = slice(start, start + QUERY_ROWS)
                        place = _scores(matrix[part], block, exact) - low[part, None]
                        query, match = np.nonzero((place >= 0) & (place < span[part, None]) & (own != ids[part, None]))
                        place = place[query, match] // step[part][query]
                        rows = len(ids[part])
                        counts[part] += np.bincount(query * BINS + place, minlength=rows * BINS).reshape(rows, BINS)
                # Bins below a task's own k-th score can't hold the k-th of all.
                higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                query, place = np.nonzero((counts > 0) & (higher < needed[:, None]))
                yield pa.record_batch([pa.array(query), pa.array(place), pa.array(counts[query, place]), pa.array(needed[query])],
                                      ["query", "place", "n", "needed"])

            down = Window.partitionBy("query").orderBy(F.desc("place"))
            held = (good.mapInArrow(histogram, "query long, place long, n long, needed long")
                    .groupBy("query", "place", "needed").agg(F.sum("n").alias("n"))
                    .withColumn("higher", F.sum("n").over(down) - F.col("n")).where("higher < needed")
                    .groupBy("query").agg(F.min("place").alias("place"), F.max("higher").alias("higher")).toArrow())
            query, place, higher = (held.column(c).to_numpy() for c in range(3))
            low[query] += place * step[query]
            above[query] += higher
            span = step
        sent = context.broadcast((ids, matrix, low))

        def matches(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, matrix, kth = sent.value
            best = Best(len(ids), k, np.int64)
            for own, block in blocks(batches, width):
                for start in range(0, len(ids), QUERY_ROWS):
                    scores = _scores(matrix[start:start + QUERY_ROWS], block, exact)
                    kept = (scores >= kth[start:start + QUERY_ROWS, None]) & (own != ids[start:start + QUERY_ROWS, None])
                    for query in np.flatnonzero(kept.any(1)).tolist():
                        best.add(start + query, scores[query, kept[query]], own[kept[query]])
            yield from best.batches(ids)

        found = found.union(good.mapInArrow(matches, "query_id long, vec_id long, score long"))
    return ranked(found, k)

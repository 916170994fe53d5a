"""Approximate nearest neighbours by inner product with a permutation index.

A few hundred vectors serve as pivots.  Every vector is represented by its nearest
pivots in order, and posted in the inverted file of each of them with its place.  Near
vectors see the pivots in a similar order, so a query first ranks vectors by the footrule
distance of the two orders (summed from the inverted files of the query's pivots), and
then compares itself with the best-ranked share exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.vectors import Best, blocks, dense, query_sets, ranked, usable

PIVOTS = 256
#: Nearest pivots that represent a vector.
PREFIX = 64
#: The pivots are drawn from about this many vectors.
PIVOT_SAMPLE = 4_096
#: Of each block of vectors, this share (and at least so many) is compared exactly.
COMPARED_SHARE = 0.25
COMPARED_LEAST = 400


def choose_pivots(vectors: DataFrame, width: int) -> np.ndarray:
    """Distinct directions of a hash sample of (id, vector) rows, as unit vectors; fewer if there aren't enough."""
    total = vectors.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= F.lit(1_000_003 * min(1.0, PIVOT_SAMPLE / max(total, 1)))
    found = np.concatenate([np.zeros((0, width)), *(dense(b.column(1), width) for b in vectors.where(share).toArrow().to_batches())])
    found = np.unique(np.round(found / np.linalg.norm(found, axis=1, keepdims=True), 6), axis=0)
    return found[np.random.default_rng(11).permutation(len(found))[:PIVOTS]]


def places(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot and vector, how early the pivot comes in the vector's order: PREFIX for the nearest, 0 beyond the prefix."""
    near = matrix @ pivots.T
    prefix = min(PREFIX, len(pivots))
    order = np.argsort(-near, axis=1, kind="stable")[:, :prefix]
    early = np.zeros(near.shape, np.uint8)
    np.put_along_axis(early, order, np.arange(PREFIX, PREFIX - prefix, -1, dtype=np.uint8)[None, :], axis=1)
    return np.ascontiguousarray(early.T)


def nearest(vectors: DataFrame, id_column: str, vector_column: str, queries: Column, k: int) -> DataFrame:
    """For each row that fulfils ``queries`` (a condition on ``id``) about the ``k`` rows of largest inner product.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in double
    precision; equal scores go by vec_id.  A row is never its own match.  Vectors that are
    null, zero, or hold a null or non-finite component take no part; shorter vectors count
    as ending in zeros; a repeated id is asked once.  With few rows all are compared.
    """
    good = usable(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    width = good.agg(F.max(F.size("vector"))).first()[0] or 0
    context = vectors.sparkSession.sparkContext
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    if not width:
        return ranked(found, k)
    pivots = choose_pivots(good, width)
    for ids, matrix in query_sets(good, queries, width):
        sent = context.broadcast((ids, matrix, pivots))

        def search(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, matrix, pivots = sent.value
            asked, best = places(matrix, pivots).T, Best(len(ids), k, np.float64)
            for own, block in blocks(batches, width):
                posted = places(block, pivots)
                compared = max(COMPARED_LEAST, int(COMPARED_SHARE * len(own)))
                for query, early in enumerate(asked):
                    near = np.flatnonzero(early)
                    # The footrule distance is a constant less twice this sum.
                    agreed = np.minimum(posted[near], early[near, None]).sum(0, dtype=np.uint16)
                    # All that tie with the last one compared are compared too, so copies of a vector stay together.
                    cut = len(own) - compared
                    some = np.flatnonzero(agreed >= np.partition(agreed, cut)[cut]) if cut > 0 else np.arange(len(own))
                    some = some[own[some] != ids[query]]
                    best.add(query, (block[some] * matrix[query]).sum(1), own[some])
            yield from best.batches(ids)

        found = found.union(good.mapInArrow(search, "query_id long, vec_id long, score double"))
    return ranked(found, k)

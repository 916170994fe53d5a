"""What the vector searches share: usable rows, dense blocks, bounded sets of queries and the best matches of a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and their components that are sent to every task at a time; more queries take further passes.
QUERY_ROWS = 4_096
QUERY_COMPONENTS = 2_000_000
#: Vectors that are held as one dense block.
BLOCK_ROWS = 8_192


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector of the rows whose vector and id aren't null and whose components are all finite numbers."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite))


def dense(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of consecutive blocks of a stream of (id, vector) batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            held.append(batch.slice(start, BLOCK_ROWS))
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield np.concatenate([b.column(0).to_numpy() for b in held]), np.concatenate([dense(b.column(1), width) for b in held])
                held = []
    if held:
        yield np.concatenate([b.column(0).to_numpy() for b in held]), np.concatenate([dense(b.column(1), width) for b in held])


def query_sets(vectors: DataFrame, chosen: Column, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of the chosen rows, in sets of bounded size, each id once."""
    queries = vectors.where(chosen)
    count = queries.count()
    sets = 1 + max(count // QUERY_ROWS, count * width // QUERY_COMPONENTS)
    for k in range(sets):
        table = queries.where(F.pmod(F.xxhash64("id"), F.lit(sets)) == k).toArrow().combine_chunks()
        if table.num_rows:
            ids, first = np.unique(table.column(0).to_numpy(), return_index=True)
            vector = table.column(1)
            yield ids, dense(vector.chunk(0) if isinstance(vector, pa.ChunkedArray) else vector, width)[first]


class Best:
    """The ``k`` best (score, then smallest id) matches seen so far for each of a set of queries."""

    def __init__(self, queries: int, k: int, kind: type) -> None:
        self.score = np.zeros((queries, k), kind)
        self.match = np.zeros((queries, k), np.int64)
        self.held = np.zeros(queries, np.int64)

    def add(self, query: int, score: np.ndarray, match: np.ndarray) -> None:
        n, k = self.held[query], self.score.shape[1]
        if len(score) > k:
            least = np.partition(score, len(score) - k)[len(score) - k]
            if n == k:
                least = max(least, self.score[query, -1])
            keep = score >= least
            score, match = score[keep], match[keep]
        score, match = np.append(self.score[query, :n], score), np.append(self.match[query, :n], match)
        order = np.lexsort((match, -score))[:k]
        self.held[query] = len(order)
        self.score[query, :len(order)], self.match[query, :len(order)] = score[order], match[order]

    def batches(self, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(ids), 1024):
            own = slice(start, start + 1024)
            full = np.arange(self.score.shape[1]) < self.held[own, None]
            yield pa.record_batch([pa.array(np.repeat(ids[own], self.held[own])), pa.array(self.match[own][full]), pa.array(self.score[own][full])],
                                  ["query_id", "vec_id", "score"])


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best of all tasks' matches; equal scores go by vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Batches of documents of similar length, with the least possible padding.

Documents are put into length buckets; all documents of a bucket are padded to its
longest one.  Dynamic programming over the histogram of all lengths finds the bucket
bounds with the least padding in total.  Inside a bucket, batches are filled up to a
token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.session import run_folder

BUCKETS = 16
TOKENS_PER_BATCH = 65_536
#: Lengths below this may each be a bucket bound; above it, this many bounds for each doubling.
FINE_LENGTHS = 256
#: Rows numbered by one task.
ROWS_PER_CELL = 100_000


def best_bounds(length: np.ndarray, count: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Rising upper bounds, each one of ``length``, that pad the least.

    ``length`` rises; entry k stands for ``count`` documents no longer than length[k]
    (and longer than length[k - 1]) with ``tokens`` tokens in all.
    """
    counts, total = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(tokens))
    n, buckets = len(length), min(buckets, len(length))
    least, chosen = np.full(n + 1, np.inf), []
    least[0] = 0
    for _ in range(buckets):
        now, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for end in range(1, n + 1):
            padding = least[:end] + length[end - 1] * (counts[end] - counts[:end]).astype(float) - (total[end] - total[:end])
            start[end] = int(padding.argmin())
            now[end] = padding[start[end]]
        chosen.append(start)
        least = now
    bounds, end = [], n
    for start in reversed(chosen):
        bounds.append(int(length[end - 1]))
        end = int(start[end])
    return bounds[::-1]


def pack_batches(lengths: DataFrame, buckets: int = BUCKETS, tokens_per_batch: int = TOKENS_PER_BATCH) -> DataFrame:
    """Give each row of ``lengths`` (doc_id, n_tokens) its batch.

    Returns doc_id, n_tokens, bucket (from 0, short to long), padded_tokens (the length
    that its bucket pads to), batch (from 0 within the bucket) and slot (from 0 within the
    batch).  A batch never holds more than ``tokens_per_batch`` tokens with padding,
    except that a document longer than that gets a batch of its own.  A null length counts
    as 0; repeated rows are packed each; an empty table gives an empty result.
    """
    spark = lengths.sparkSession
    folder = run_folder(spark, "packing")
    lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).write.parquet(f"{folder}/lengths")
    lengths = spark.read.parquet(f"{folder}/lengths")
    step = F.when(F.col("n_tokens") <= FINE_LENGTHS, F.col("n_tokens")).otherwise(F.ceil(F.log2(F.col("n_tokens")) * FINE_LENGTHS))
    found = (lengths.groupBy(step.alias("step")).agg(F.max("n_tokens").alias("length"), F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"))
             .orderBy("length").collect())
    bounds = best_bounds(*(np.array([r[k] for r in found], np.int64) for k in ("length", "n", "tokens")), buckets) if found else [0]
    bucket = F.lit(len(bounds) - 1)
    for k in range(len(bounds) - 2, -1, -1):
        bucket = F.when(F.col("n_tokens") <= bounds[k], k).otherwise(bucket)
    padded = F.element_at(F.array(*(F.lit(b).cast("long") for b in bounds)), F.col("bucket") + 1)
    cells = 1 + sum(r["n"] for r in found) // ROWS_PER_CELL
    placed = (lengths.withColumn("bucket", bucket).withColumn("padded_tokens", padded)
              .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells))))
    before = Window.partitionBy("bucket").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = (placed.groupBy("bucket", "cell").agg(F.count("*").alias("n"))
             .select("bucket", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    place = F.row_number().over(Window.partitionBy("bucket", "cell").orderBy("doc_id", "n_tokens")) - 1 + F.col("base")
    room = F.greatest(F.lit(1), F.floor(F.lit(tokens_per_batch) / F.greatest("padded_tokens", F.lit(1))))
    return (placed.join(bases, ["bucket", "cell"]).withColumn("place", place)
            .select("doc_id", "n_tokens", "bucket", "padded_tokens", F.floor(F.col("place") / room).alias("batch"),
                    (F.col("place") % room).cast("int").alias("slot")))

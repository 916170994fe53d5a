"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of ``edges`` (columns a, b) with the smallest node it is connected to.

    Every round links each node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until nothing changes; the number of rounds grows with the
    logarithm of the longest path.  Each round is written to the session's shared
    checkpoint folder, so lost executors cost only the current round.  Null ends and
    loops are dropped; an empty graph gives an empty table.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(frame: DataFrame, larger: bool) -> DataFrame:
        ends = frame.union(frame.select("b", "a")) if larger else frame
        least = ends.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = ends.join(least, "a")
        moved = joined.where("b > a").select("b", "m") if larger else joined.select("b", "m").union(least.select("a", "m"))
        return moved.toDF("a", "b").where("a <> b").distinct()

    now = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .where("a <> b").distinct(), "0")
    mark, turn = None, 0
    while True:
        turn += 1
        now = kept(star(star(now, larger=True), larger=False), str(turn))
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return now.toDF("node", "component").union(now.select("b", "b").distinct())

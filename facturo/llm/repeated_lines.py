"""Removal of passages that repeat across documents, wherever they begin and end.

Every run of ``words`` words is a window, and the half-as-long run with the least hash in it
is the window's anchor.  Equal windows have equal anchors, wherever their lines break.
Neighbouring windows mostly share their anchor and form a stretch.  Stretches whose anchor
stands nowhere else are unique.  Of equal stretches all but the first are repeated as a
whole.  Only where different stretches share an anchor, at the edges of a passage, single
windows are compared.  So a word is deleted exactly if a window around it stands earlier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.words import mix64, text_slices, word_hashes
from facturo.session import run_folder

#: A repeated run is deleted if it has this many words.
WORDS = 50

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_PLACES = "array<struct<start:int,end:int>>"


def _powers(n: int, of: np.uint64) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n, of, np.uint64))))


class _Words:
    """The words of a slice of texts: hashes of their runs, and their places in characters."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray) -> None:
        found, at, self.before = word_hashes(offsets, data)
        self.sums = np.append(np.uint64(0), np.cumsum(found * _powers(len(found), _STEP)[:-1]))
        self.back = _powers(len(found), _BACK)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.before))
        self.start = characters[at] - characters[offsets[self.row]]
        # A run ends where the next word starts, or with the text.
        self.end = np.append(self.start[1:], 0)
        last = self.before[1:][np.diff(self.before) > 0] - 1
        self.end[last] = (characters[offsets[1:]] - characters[offsets[:-1]])[self.row[last]]

    def runs(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the runs of words from ``first`` up to ``end``."""
        return mix64((self.sums[end] - self.sums[first]) * self.back[first] + (end - first).astype(np.uint64))

    def stretches(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, first word and end of every stretch of windows."""
        size = max(1, words // 2)
        first = np.arange(max(0, len(self.row) - size + 1))
        least, place, width, wanted = self.runs(first, first + size), first, 1, words - size + 1
        while width < wanted and len(least):
            # The leftmost of equal hashes is the anchor.
            step = min(width, wanted - width)
            lower = least[step:] < least[:-step]
            least, place = np.where(lower, least[step:], least[:-step]), np.where(lower, place[step:], place[:-step])
            width += step
        inside = np.flatnonzero(self.row[:len(least)] == self.row[words - 1:])
        place = place[inside]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        return least[inside[new]], inside[new], inside[np.append(new[1:], len(inside))[:len(new)] - 1] + words


def _batch(doc_ids: pa.Array, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32)) for c in columns.values()]
    return pa.record_batch([doc_ids.take(pa.array(row)), *arrays], ["doc_id", *columns])


def _later(places: DataFrame, *same: str) -> DataFrame:
    """doc_id, start and end of the places that aren't the first with their values of ``same``."""
    first = (places.groupBy(*same).agg(F.min(F.struct("doc_id", "start")).alias("origin"), F.max(F.struct("doc_id", "start")).alias("last"))
             .where("origin <> last").select(*same, "origin"))
    return places.join(first, list(same)).where(F.struct("doc_id", "start") != F.col("origin")).select("doc_id", "start", "end")


def repeated_passages(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id and ``repeated``, the places (start, end) to delete in rising order, of each document.

    Documents come in order of doc_id.  A run of at least ``words`` words that stands in an
    earlier document, or earlier in the same one, is repeated; its first place stays.  Words
    are compared without the case of A-Z, and spacing and line breaks don't count.  Places
    count characters from 0 and reach to the next word.  Rows without doc_id are left out,
    and rows that repeat one are the same document; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                with np.errstate(over="ignore"):
                    own = _Words(offsets, data)
                    anchor, first, end = own.stretches(words)
                    yield _batch(batch.column(0), row + own.row[first], anchor=anchor, stretch=own.runs(first, end), start=own.start[first], end=own.end[end - 1])

    texts.mapInArrow(measure, "doc_id long, anchor long, stretch long, start int, end int").write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    # Stored, so that the join can split an anchor that many places share.
    (stretches.groupBy("anchor").agg(((F.min("doc_id") != F.max("doc_id")) | (F.min("start") != F.max("start"))).alias("again"),
                                     (F.min("stretch") != F.max("stretch")).alias("differ"))
     .where("again").select("anchor", "differ").write.parquet(f"{folder}/anchors"))
    stretches.join(spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    edges = (shared.where("differ").groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "start", "end")).alias("at"))
             .groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "at.end")).alias("places")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2)
            count, places = np.diff(places.offsets.to_numpy()), places.flatten()
            owner, start, end = np.repeat(np.arange(len(count)), count), places.field("start").to_numpy(), places.field("end").to_numpy()
            for row, offsets, data in text_slices(batch.column(1)):
                with np.errstate(over="ignore"):
                    own = _Words(offsets, data)
                    here = slice(*np.searchsorted(owner, [row, row + len(offsets) - 1]))
                    # Words in order of text and place.
                    order, text = (own.row << 32) + own.start, (owner[here] - row) << 32
                    first = np.searchsorted(order, text + start[here])
                    windows = np.searchsorted(order, text + end[here]) - first - words + 1
                    first = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                    yield _batch(batch.column(0), row + own.row[first], window=own.runs(first, first + words), start=own.start[first], end=own.end[first + words - 1])

    (texts.join(edges, "doc_id").select("doc_id", "text", "places")
     .mapInArrow(compare, "doc_id long, window long, start int, end int").write.parquet(f"{folder}/windows"))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for places in batch.column(1):
                own = places.values
                start, end = own.field("start").to_numpy(), own.field("end").to_numpy()
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > end[:-1])[:len(start)])
                merged.append([{"start": s, "end": e} for s, e in zip(start[new].tolist(), end[np.append(new[1:], len(end))[:len(new)] - 1].tolist(), strict=True)])
            yield pa.record_batch([batch.column(0), pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "repeated"])

    found = _later(shared, "anchor", "stretch").union(_later(spark.read.parquet(f"{folder}/windows"), "window"))
    place = F.struct("start", "end").alias("place")
    every = texts.select("doc_id", F.lit(None).cast("struct<start:int,end:int>").alias("place"))
    return (found.select("doc_id", place).union(every).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
            .mapInArrow(merge, f"doc_id long, repeated {_PLACES}"))


def without_passages(text: Column, places: Column) -> Column:
    """``text`` without the ``places``; the line break after a passage stays if the passage didn't begin its line."""
    def kept(before: Column, after: Column) -> Column:
        gone = F.substring(text, before["start"] + 1, before["end"] - before["start"])
        space = F.substring(gone, F.length(F.rtrim(gone, F.lit(" \t\n\x0b\f\r"))) + 1, F.length(gone))
        inside = (before["start"] > 0) & (F.substring(text, before["start"], F.lit(1)) != "\n")
        return F.concat(F.when(inside & F.contains(space, F.lit("\n")), "\n").otherwise(""),
                        F.substring(text, before["end"] + 1, after["start"] - before["end"]))

    edge = F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end")))
    following = F.concat(F.slice(places, 2, F.greatest(F.lit(0), F.size(places) - 1)), edge)
    pieces = F.concat(F.array(F.substring(text, F.lit(1), places[0]["start"])), F.zip_with(places, following, kept))
    return F.when(F.size(places) > 0, F.array_join(pieces, "")).otherwise(text)

"""Texts rearranged for fill-in-the-middle training.

A text is cut between its lines into a prefix, a middle and a suffix, and written with a
mark before each part: ``<P>prefix<S>suffix<M>middle`` (psm) or
``<S>suffix<P>prefix<M>middle`` (spm).  Some texts stay ``plain``.  The text's id alone
decides how, so every run gives the same result.

Texts travel as pieces of bounded size that know their place in the output: a shuffle by
document and a sort by place put the output together, and readers take one piece at a time.
No task joins a whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The parts in the order of the source text, and the mark before each.
MARKS = {"prefix": b"<P>", "middle": b"<M>", "suffix": b"<S>"}
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: A piece holds whole lines of up to this many bytes, or a stretch of a longer line.
PIECE_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22

# text_check and copy tell apart rows that share a doc_id.
_ROW = ["doc_id", "text_check", "copy"]
_PIECES = (f"{', '.join(f'{name} long' for name in _ROW)}, position long, form string, n long, prefix_chars long, middle_chars long, piece binary")
_TYPES = [pa.int64()] * 4 + [pa.string()] + [pa.int64()] * 3 + [pa.binary()]
_PART_PLACES = 1 << 40
_CLOSING = len(MARKS) * _PART_PLACES


def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of pieces, each of bounded size."""
    names, kept, size = [column.split()[0] for column in _PIECES.split(", ")], [], 0
    for row in rows:
        kept.append(row)
        size += len(row[-1]) + 100
        if size > _BATCH_BYTES:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), _TYPES, strict=True)], names)
            kept, size = [], 0
    if kept:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), _TYPES, strict=True)], names)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def cut_text(text: bytes, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> tuple[str, int, list[tuple[bytes, int, int]], np.ndarray]:
    """The form of a text, its number of lines, (mark, start, end) of its parts in output order, and where its lines end."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or plain % 100 >= percent or any(mark in text for mark in MARKS.values()):
        return "plain", len(ends), [(b"", 0, len(text))], ends
    start, end = (int(ends[k - 1]) if k else 0 for k in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
    places = {"prefix": (0, start), "middle": (start, end), "suffix": (end, len(text))}
    form = "spm" if order % 100 < spm_percent else "psm"
    return form, len(ends), [(MARKS[part], *places[part]) for part in ORDERS[form]], ends


def _cut_places(start: int, end: int, line_ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the pieces of one part; an empty part has one empty piece."""
    while True:
        last = min(start + PIECE_BYTES, end)
        if last < end and (line := int(np.searchsorted(line_ends, last, side="right"))) and line_ends[line - 1] > start:
            last = int(line_ends[line - 1])
        yield start, last
        if last == end:
            return
        start = last


def fill_in_middle(documents: DataFrame, seed: int, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """The rearranged texts of all rows of ``documents`` (doc_id, text), as pieces in output order.

    Each partition holds whole documents, sorted by row and position: joining the pieces of
    a row gives its output.  ``percent`` of the texts are rearranged, and of these
    ``spm_percent`` start with the suffix.  Texts that are null or empty, or that hold a mark
    already, stay plain.  ``n`` counts lines; ``prefix_chars`` and ``middle_chars`` are null
    for plain texts.  Repeated ids and rows stay apart; other columns are ignored.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            copy = TaskContext.get().partitionId() << 40
            for batch in batches:
                for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    text, copy = value.as_py() or b"", copy + 1
                    form, n, parts, line_ends = cut_text(text, doc_id, seed, percent, spm_percent)
                    characters = {mark: len(text[start:end].decode()) for mark, start, end in parts if mark in (b"<P>", b"<M>")}
                    row, about = (doc_id, zlib.crc32(text), copy), (form, n, characters.get(b"<P>"), characters.get(b"<M>"))
                    position = 0
                    for mark, start, end in parts:
                        for a, b in _cut_places(start, end, line_ends):
                            yield *row, position, *about, mark + text[a:b]
                            position, mark = position + 1, b""

        return _batches(pieces())

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(cut, _PIECES).repartition("doc_id", "text_check").sortWithinPartitions(*_ROW, "position"))


def restore_order(pieces: DataFrame) -> DataFrame:
    """The source texts, as pieces in source order, from what ``fill_in_middle`` gave: only its pieces and forms are read.

    A closing row follows the pieces of each row; it holds the SHA-256 of the output they came from.
    """
    parts = {mark: place * _PART_PLACES for place, mark in enumerate(MARKS.values())}

    def reorder(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def moved() -> Iterator[tuple]:
            row, about, digest, place = None, (), None, 0
            for *own, _, form, n, prefix_chars, middle_chars, piece in _rows(batches):
                if own != row:
                    if row:
                        yield *row, _CLOSING, *about, digest.digest()
                    row, about, digest, place = own, (form, n, prefix_chars, middle_chars), hashlib.sha256(), 0
                digest.update(piece)
                if form != "plain" and piece[:3] in parts:
                    place, piece = parts[piece[:3]], piece[3:]
                yield *row, place, *about, piece
                place += 1
            if row:
                yield *row, _CLOSING, *about, digest.digest()

        return _batches(moved())

    return pieces.mapInArrow(reorder, _PIECES).sortWithinPartitions(*_ROW, "position")


def digest_texts(restored: DataFrame) -> DataFrame:
    """One row for each document row: doc_id, n, form, the two lengths, and the SHA-256 of its output and of its restored text."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        text = hashlib.sha256()
        for batch in batches:
            found = []
            for doc_id, _, _, position, form, n, prefix_chars, middle_chars, piece in _rows([batch]):
                if position < _CLOSING:
                    text.update(piece)
                else:
                    found.append((doc_id, n, form, prefix_chars, middle_chars, piece.hex(), text.hexdigest()))
                    text = hashlib.sha256()
            if found:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    return restored.mapInArrow(digest, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")

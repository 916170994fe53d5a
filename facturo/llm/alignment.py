"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

The left tokenizer is a byte-level BPE of the tokenizers library, the right one a
sentencepiece model; both read a space and then the text.  The spans that the libraries
report are coarse cuts: they count characters, so a token that ends inside a character of
several bytes has no cut of its own.  The decoded bytes of the tokens place those.

Neither tokenizer joins characters across the start of a word, so a text is aligned as a
row of units (what follows one space up to the next), and each task aligns a distinct unit
once.  New units are encoded together, as one text.  Texts are handled in blocks of bounded size.  A block keeps the units
of its documents and its distinct token pairs; these are counted over the corpus, and each
block gets back the counts of its own pairs only.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
import os
from pathlib import Path
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from facturo.session import run_folder

#: Texts are handled together until a block holds this many characters; a longer text forms a block of its own.
BLOCK_CHARACTERS = 1 << 21
#: A block is one large row.  By default a writer buffers 100 of them, and a reader takes up all rows of a row group at once.
ONE_BY_ONE = {"parquet.block.row.count.limit": 1}
#: Distinct units that a Python worker keeps for later texts; it starts afresh beyond them.
KEPT_UNITS = 300_000
#: New units that are encoded as one text, and such texts in one call.
UNITS_AT_ONCE, TEXTS_AT_ONCE = 500, 8

# Where spaces follow white space, a unit starts only at a space after something else, and the last character never is a unit.
_UNIT_STARTS = re.compile(r"(?<=\S)(?= (?!\Z))")
_DOCUMENT = {name: pa.int64() for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")} | {"groups": pa.string()}
_BLOCK = _DOCUMENT | dict.fromkeys(("document_ends", "units", "unit_ends", "unit_pairs"), pa.int32()) | dict.fromkeys(("pairs", "pair_counts"), pa.int64())
_SQL_NAMES = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it can be printed, else one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printed))
    return {chr(b): b for b in printed} | {chr(256 + place): b for place, b in enumerate(others)}


def units_of(text: str) -> list[str]:
    """The units of a text, each without the space before it."""
    units = text.split(" ")
    return [unit[1:] for unit in _UNIT_STARTS.split(f" {text}")] if "" in units else units


class _Numbers(dict):
    """Numbers units from 1 on, as they are asked for."""

    def __missing__(self, unit: str) -> int:
        number = self[unit] = len(self) + 1
        return number


class Aligner:
    """Aligns units and keeps what it found; ``sizes``, ``groups`` and ``links`` go by the units' numbers.

    A unit that the decoded tokens don't give back has no tokens.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        self.left = Tokenizer.from_str(byte_tokenizer)
        self.left.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        left = [bytes(alphabet.get(c, 63) for c in self.left.id_to_token(number)) for number in range(self.left.get_vocab_size())]
        self.right = SentencePieceProcessor(model_proto=piece_model)
        pieces = map(self.right.id_to_piece, range(self.right.get_piece_size()))
        right = [bytes([int(piece[3:5], 16)]) if self.right.is_byte(number) else piece.replace("▁", " ").encode() for number, piece in enumerate(pieces)]
        self.bytes = left, right
        self.widths = tuple(np.array([len(token) for token in side]) for side in self.bytes)
        self.written = [f"{mark}{number}" for mark in ("", ",", ";", "|") for number in range(max(map(len, self.bytes)))]
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.groups = [""]
        self.sizes, self.links, self.link_ends = array("i", [0, 0, 0]), array("q"), array("q", [0])

    def learn(self) -> None:
        """Align the units that have numbers only."""
        new = list(islice(self.numbers, len(self.groups) - 1, None))
        texts, own = [], []
        for unit in new:
            # After a unit that ends with a space, the next one could be cut otherwise.
            if not own or len(own) == UNITS_AT_ONCE or own[-1][-1:] == " ":
                texts.append(own := [])
            own.append(unit)
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            self._encode(texts[first:first + TEXTS_AT_ONCE])

    def _encode(self, texts: list[list[str]]) -> None:
        joined = [" ".join(units) for units in texts]
        left = self.left.encode_batch([f" {text}" for text in joined], add_special_tokens=False)
        for units, text, a in zip(texts, joined, left, strict=True):
            raw, coarse = f" {text}".encode(), text.isascii()
            # The model puts the first space there itself.
            b = self.right.encode(text, return_type="offset_mapping") if coarse else {"ids": self.right.encode(text)}
            ids = a.ids, b["ids"]
            if all(b"".join(map(known.__getitem__, own)) == raw for known, own in zip(self.bytes, ids, strict=True)):
                cuts = (self._coarse_cuts(a.offsets, 0), self._coarse_cuts(b["offsets"], 1)) if coarse else map(self._byte_cuts, self.widths, ids)
                self._align(np.array([len(unit.encode()) + 1 for unit in units]), *map(np.array, ids), *cuts)
            elif len(units) > 1:
                self._encode([[unit] for unit in units])
            else:
                self.groups.append("")
                self.sizes.extend((0, 0, 0))
                self.link_ends.append(len(self.links))

    @staticmethod
    def _coarse_cuts(spans: list[tuple[int, int]], added: int) -> np.ndarray:
        """The byte after each token, from its span, in a text whose characters have one byte each."""
        return np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans))[1::2] + added

    @staticmethod
    def _byte_cuts(widths: np.ndarray, ids: list[int]) -> np.ndarray:
        """The byte after each token, from the decoded bytes: a token may end inside a character."""
        return np.cumsum(widths[ids])

    def _align(self, lengths: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> None:
        unit_ends = np.cumsum(lengths)
        # Between two neighbouring cuts of either side lies one token of each.
        ends = np.sort(np.concatenate((a_ends, b_ends)))
        repeated = np.diff(ends, prepend=-1) == 0
        cuts, both = ends[~repeated], ends[repeated]
        links = a_ids[np.searchsorted(a_ends, cuts)] << 32 | b_ids[np.searchsorted(b_ends, cuts)]
        self.link_ends.extend((len(self.links) + np.searchsorted(cuts, unit_ends, side="right")).tolist())
        self.links.frombytes(links.tobytes())
        a_last, b_last, last = (np.searchsorted(places, unit_ends, side="right") for places in (a_ends, b_ends, both))
        self.sizes.frombytes(np.diff(np.stack((a_last, b_last, last), 1), axis=0, prepend=0).astype(np.int32).tobytes())
        # Write the ids group by group, each behind its mark: 1 within a side, 2 before a further group, 3 between the sides.
        a_group, b_group = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        a_marks = np.where(np.diff(a_group, prepend=-1) > 0, 2, 1)
        a_marks[np.append(0, a_last[:-1])] = 0
        b_marks = np.where(np.diff(b_group, prepend=-1) > 0, 3, 1)
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        codes = np.concatenate((a_ids, b_ids)) + np.concatenate((a_marks, b_marks)) * (len(self.written) // 4)
        written, ends = list(map(self.written.__getitem__, codes[order].tolist())), (a_last + b_last).tolist()
        self.groups.extend("".join(written[start:end]) for start, end in zip([0, *ends], ends, strict=False))

    def units(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's units; a text that is empty, or that a tokenizer doesn't give back, has none."""
        if len(self.numbers) > KEPT_UNITS:
            self.forget()
        found = []
        for text in texts:
            own = units_of(text) if text else []
            found.append(np.fromiter(map(self.numbers.__getitem__, own), np.int32, len(own)))
        self.learn()
        known = np.frombuffer(self.sizes, np.int32)[::3] > 0
        return [own if known[own].all() else own[:0] for own in found]


_ALIGNERS: dict[int, Aligner] = {}


def _worker_aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """This Python worker's aligner, kept from task to task."""
    key = hash((byte_tokenizer, piece_model))
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
        _ALIGNERS[key] = Aligner(byte_tokenizer, piece_model)
    return _ALIGNERS[key]


def _ranges(ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all items of the chosen runs, where run k ends before ``ends[k]``, and the length of each run."""
    starts, lengths = ends[chosen - 1], ends[chosen] - ends[chosen - 1]
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum()), lengths


def _block(aligner: Aligner, texts: list[str], shown: Callable[[str], str]) -> dict:
    """The columns of one block, but for doc_id."""
    found = aligner.units(texts)
    sizes = np.frombuffer(aligner.sizes, np.int32).reshape(-1, 3)
    links, link_ends = np.frombuffer(aligner.links, np.int64), np.frombuffer(aligner.link_ends, np.int64)
    a, b, both = np.array([sizes[own].sum(0, dtype=np.int64) for own in found]).T
    groups = [shown(";".join(map(aligner.groups.__getitem__, own.tolist()))) if len(own) else "" for own in found]
    distinct, units, uses = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    places, lengths = _ranges(link_ends, distinct)
    pairs, unit_pairs = np.unique(links[places], return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, unit_pairs, np.repeat(uses, lengths))
    return {"n_a": a, "n_b": b, "n_groups": both, "n_links": a + b - both, "groups": groups,
            "document_ends": np.cumsum([len(own) for own in found]), "units": units, "unit_ends": np.cumsum(lengths),
            "unit_pairs": unit_pairs, "pairs": pairs, "pair_counts": counts}


def _run_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``, where run k ends before ``ends[k]``."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


def _with_counts(block: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of one block with n_best and count_sum, from the corpus-wide counts of the block's pairs."""
    def values(name: str) -> pa.Array:
        return block[name].combine_chunks().flatten()

    order = np.argsort(counted["place"].to_numpy())
    columns = {name: values(name) for name in _DOCUMENT}
    for name, source in (("n_best", "best"), ("count_sum", "total")):
        pair_values = counted[source].to_numpy()[order].astype(np.int64)
        unit_values = _run_sums(pair_values[values("unit_pairs")], values("unit_ends"))
        columns[name] = pa.array(_run_sums(unit_values[values("units")], values("document_ends")))
    return pa.table(columns)


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str, shown: Callable[[str], str] = str) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text), from its whole text.

    ``n_a`` and ``n_b`` count the tokens of the two tokenizers, ``n_groups`` the stretches
    between places where tokens of both end, and ``n_links`` the pairs of tokens that share
    a byte.  A link's count says how many links of the corpus join the same two ids:
    ``count_sum`` adds these counts up, and ``n_best`` counts the links whose count is the
    highest of their right id, ties included.  ``groups`` holds the ids, as in
    ``12,7|40;5|6,9``; a function ``shown`` may shorten it in the tasks.

    Texts that are null or empty, or that the decoded tokens of either side don't give back,
    have zeros and an empty ``groups``, and add nothing to the counts.  Repeated rows count
    and come back once each; other columns are ignored; no rows give no rows.
    ``byte_tokenizer`` and ``piece_model`` are local files.
    """
    spark = documents.sparkSession
    models = spark.sparkContext.broadcast((Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _worker_aligner(*models.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(np.append(0, pc.fill_null(pc.utf8_length(batch.column(1)), 0)))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BLOCK_CHARACTERS, side="right")) - 1)
                texts = [text or "" for text in batch.column(1)[first:last].to_pylist()]
                block = {"doc_id": batch.column(0)[first:last]} | _block(aligner, texts, shown)
                lists = [pa.ListArray.from_arrays([0, len(block[name])], pa.array(block[name]).cast(kind)) for name, kind in _BLOCK.items()]
                yield pa.record_batch([pa.array([number]), *lists], ["block", *_BLOCK])
                first, number = last, number + 1

    schema = ", ".join(["block long", *(f"{name} array<{_SQL_NAMES[kind]}>" for name, kind in _BLOCK.items())])
    path = f"{run_folder(spark, 'alignment')}/blocks"
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema).write.options(**ONE_BY_ONE).parquet(path)
    blocks = spark.read.parquet(path)
    totals = (blocks.select(F.inline(F.arrays_zip("pairs", "pair_counts"))).groupBy("pairs").agg(F.sum("pair_counts").alias("total"))
              .withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF)))))
    counted = blocks.select(F.col("block").alias("owner"), F.posexplode("pairs").alias("place", "pairs")).join(totals, "pairs").drop("pairs")
    return (blocks.drop("pairs", "pair_counts").groupBy("block").cogroup(counted.groupBy("owner"))
            .applyInArrow(_with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"))

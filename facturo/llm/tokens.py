"""Token ids of whole corpora in flat binary files.

A corpus is written as shards in ascending order of doc_id.  Each shard has three flat
little-endian files: ``.ids`` (token ids, 16 or 32 bits unsigned, by vocabulary size),
``.ends`` (for each document the position after its last id, 64 bits) and ``.docs``
(doc_id, 64 bits).  A small ``shards`` table counts documents and ids; running sums over
it give the place of every shard, and so of every document, in the whole corpus.  Files
in a mounted folder are memory-mapped when they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
import re
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from facturo.llm.words import text_slices, word_hashes

#: Distinct words whose ids a Python worker keeps for later texts; it starts afresh beyond them.
KEPT_WORDS = 1_000_000
_DOCUMENTS_PER_BATCH = 4096


def _uri(folder: str) -> str:
    """A folder as a URI with an authority part, which may be empty; Hadoop also writes ``file:/folder``."""
    return re.sub("^file:/+", "file:///", folder) if re.match("[a-z][a-z0-9+.-]*:/", folder) else Path(folder).absolute().as_uri()


class WordEncoder:
    """Encodes texts word by word, asking the tokenizer for each distinct word once.

    This gives the ids of the whole text for tokenizers that drop white space, never join
    across it, and split letters from punctuation.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # word hashes, sorted
        self.first = np.zeros(0, np.int64)  # where a word's ids start in self.ids
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.known) + len(words) > KEPT_WORDS:
            self._forget()
        groups = [words[k:k + 1000] for k in range(0, len(words), 1000)]
        ids, owner = [self.ids], []
        for start, found in enumerate(self.tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)):
            ids.append(np.array(found.ids, np.uint32))
            owner.append(np.array(found.word_ids, np.int64) + 1000 * start)
        count = np.bincount(np.concatenate(owner), minlength=len(words)).astype(np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        order = np.argsort(known := np.concatenate((self.known, hashes)), kind="stable")
        self.known, self.ids = known[order], np.concatenate(ids)
        self.first, self.count = np.concatenate((self.first, first))[order], np.concatenate((self.count, count))[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """(ids, end of each row's ids) for consecutive slices of a string column; null counts as empty."""
        for _, offsets, data in text_slices(column, 1 << 20):
            raw = data.tobytes()
            with np.errstate(over="ignore"):
                # Case tells special tokens apart from text, and they hold "<|".
                hashes, starts, before = word_hashes(offsets, data, cased=not self.lowers or b"<|" in raw, stops=True)
            distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
            if new.any():
                if len(self.known) + int(new.sum()) > KEPT_WORDS:
                    self._forget()
                    new[:] = True
                limits = np.append(starts, len(data))
                rows = np.append(offsets, len(data))
                begin = starts[example[new]]
                end = np.minimum(limits[example[new] + 1], rows[np.searchsorted(offsets, begin, side="right")])
                self._learn(distinct[new], [raw[a:b].decode().rstrip(" \t\n\v\f\r") for a, b in zip(begin.tolist(), end.tolist(), strict=True)])
                at = np.searchsorted(self.known, distinct)
            count, first = self.count[at][which], self.first[at][which]
            ends = np.append(0, np.cumsum(count))
            ids = self.ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])]
            yield ids, ends[before[1:]]


_ENCODERS: dict[int, WordEncoder] = {}


def worker_encoder(definition: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer definition, kept from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and n_tokens of each row's whole text; null counts as empty.  ``tokenizer`` is a local tokenizer file."""
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        for batch in batches:
            counts = [np.diff(ends, prepend=0) for _, ends in encoder.encode(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text, each followed by ``end_id``, to a new folder that all executors share.

    Null and empty texts give ``end_id`` alone; rows without doc_id are left out; rows that
    repeat a doc_id are written one after the other.  A repeated task replaces its shard's
    files as a whole.  An empty table gives a corpus without shards.
    """
    text = Path(tokenizer).read_text(encoding="utf-8")
    kind = "<u2" if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    definition = documents.sparkSession.sparkContext.broadcast(text)
    uri = _uri(folder)
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = worker_encoder(definition.value), TaskContext.get()
        place, _ = fs.FileSystem.from_uri(uri)
        shard = f"{path}/{task.partitionId():07d}"
        parts = {end: f"{shard}.{end}.{task.taskAttemptId()}" for end in ("ids", "ends", "docs")}
        files = {end: place.open_output_stream(name) for end, name in parts.items()}
        documents_seen = total = 0
        for batch in batches:
            files["docs"].write(batch.column(0).to_numpy().astype("<i8").tobytes())
            documents_seen += batch.num_rows
            for ids, ends in encoder.encode(batch.column(1)):
                files["ids"].write(np.insert(ids, ends, end_id).astype(kind).tobytes())
                files["ends"].write((total + ends + np.arange(1, len(ends) + 1)).astype("<i8").tobytes())
                total += len(ids) + len(ends)
        for end, file in files.items():
            file.close()
            place.move(parts[end], f"{shard}.{end}")
        if documents_seen:
            yield pa.record_batch([pa.array([x]) for x in (task.partitionId(), documents_seen, total, kind)], ["shard", "n_docs", "n_tokens", "kind"])

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "shard long, n_docs long, n_tokens long, kind string").write.parquet(f"{folder}/shards"))


def _read(spark: SparkSession, folder: str, schema: str, value: Callable[[np.ndarray], object], name: str, kind: pa.DataType) -> DataFrame:
    store_uri = _uri(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/shards").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(store_uri)

        def mapped(file: str, of: str) -> np.ndarray:
            local = isinstance(store, fs.LocalFileSystem)
            source = pa.memory_map(file) if local else store.open_input_file(file)
            return np.frombuffer(source.read_buffer() if local else source.read(), of)

        for shard in (row for batch in batches for row in batch.to_pylist()):
            stem = f"{path}/{shard['shard']:07d}"
            ids, ends, docs = mapped(f"{stem}.ids", shard["kind"]), mapped(f"{stem}.ends", "<i8"), mapped(f"{stem}.docs", "<i8")
            starts = np.append(0, ends[:-1])
            for k in range(0, len(docs), _DOCUMENTS_PER_BATCH):
                own = slice(k, k + _DOCUMENTS_PER_BATCH)
                values = [value(ids[a:b]) for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]
                yield pa.record_batch([pa.array(docs[own]), pa.array(starts[own] + shard["base"]), pa.array((ends - starts)[own]), pa.array(values, kind)],
                                      ["doc_id", "start", "n_tokens", name])

    return shards.repartition(max(1, shards.count())).mapInArrow(read, f"doc_id long, start long, n_tokens long, {schema}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids before the document in the whole corpus), n_tokens and ids of a corpus that write_tokens wrote."""
    return _read(spark, folder, "ids array<long>", lambda ids: ids.astype(np.int64), "ids", pa.list_(pa.int64()))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As read_tokens, with the CRC-32 of the ids as unsigned 32-bit little-endian integers instead of the ids."""
    return _read(spark, folder, "ids_crc32 long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32", pa.int64())

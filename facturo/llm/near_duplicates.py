"""Exact Jaccard self-join of documents on word shingles, by partitioning the shingle universe.

Two sets with a Jaccard similarity of at least t differ in few shingles.  The
universe of shingles is therefore hashed into one segment more than the largest
possible difference for documents of a size band: a pair above the threshold must
agree on a whole segment.  Documents are indexed by what they hold in each segment.

Some segments say little: those where a document has no shingle besides
those that many unrelated documents share.  They cost many comparisons, so they aren't
indexed; each segment left out is paid for by indexing one other segment together
with its one-deletion neighbourhood, where a difference of one is still found.  The
choice is driven by costs and never loses a pair (see ``_signatures``).

Where few documents meet under a signature, counts of their shingles by cells of the
universe rule out most pairs that aren't similar.  Larger crowds are gathered around their
smallest document, and members whose counts fit no other member leave.  What is left is
compared exactly, in blocks of bounded size, by products of membership matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.llm.components import connected_components
from facturo.llm.words import mix64, shingle_sets
from facturo.session import run_folder

#: Documents whose shingles tell which ones are widespread; this steers costs only, never which pairs are found.
COST_SAMPLE = 4000
#: A shingle is widespread if this many unrelated documents of the cost sample have it.
WIDESPREAD = 3
#: Signatures that one task sorts at a time.
SIGNATURES_PER_BUCKET = 400_000
#: Shingles and documents of half a block; larger crowds are cut into more blocks.
SHINGLES_PER_PART = 400_000
DOCUMENTS_PER_PART = 1_000
#: Documents under one signature up to which every pair is looked at on its own.
FEW = 16
#: Least number of cells of the universe for which a document's shingles are counted, and shingles per cell of longer documents.
CELLS, PER_CELL = 64, 8
#: Counts that are held against those of one document at a time.
COUNTS = 1 << 20
#: Documents of a crowd up to which all of them are held against each other by their counts; larger crowds go on whole.
CROWD = 20_000
#: Signatures a task gathers before it hands them on.
GATHERED = 2_000_000

_LINE = np.uint64(0x9E3779B97F4A7C15)
_BAND = np.uint64(0xD6E8FEB86659FD93)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of set-size bands: sets of band g can only be similar to sets of bands g-1 to g+1."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(max(bands[-1] + 1, -(-bands[-1] * 100 // percent)))
    return np.array([*bands, bands[-1] * 100 // percent + 1], np.int64)


def _signatures(shingles: np.ndarray, band: int, segments: int, common: np.ndarray) -> np.ndarray:
    """Hashes that two sets which differ in fewer than ``segments`` shingles have one of in common.

    Let both sets leave out segments (those without telling content), and e of these be
    equal in both.  If no indexed segment is equal, at most e - 1 segments differ by
    two or more.  Each set also indexes one-deletion neighbourhoods from the first
    segment on, until it has covered as many of its indexed segments as it left out,
    at least e; so in the part that both cover one segment differs by exactly one.  A
    set that leaves out more than half of its segments covers and indexes them all.
    """
    if segments == 1:
        return np.atleast_1d(mix64(np.atleast_1d(shingles.sum(dtype=np.uint64) + np.uint64(band) * _BAND)))
    spread = mix64(shingles ^ _LINE)
    segment = ((spread >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    telling = np.ones(len(shingles), bool)
    if len(common):
        telling = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
    segment, spread, telling = segment[order], spread[order], telling[order]
    content = np.zeros(segments, np.uint64)
    first = np.flatnonzero(np.diff(segment, prepend=-1))
    content[segment[first]] = np.add.reduceat(spread, first)
    indexed = np.bincount(segment, telling, segments) > 0
    place = np.arange(segments, dtype=np.uint64) * _LINE + np.uint64(band + 1) * _BAND
    left_out = segments - int(indexed.sum())
    if not left_out:
        return mix64(content + place)
    covered = np.cumsum(indexed)
    reach = int(np.searchsorted(covered, left_out)) + 1 if covered[-1] >= left_out else segments
    near = segment < reach
    deletions = content[segment[near]] - spread[near] + place[segment[near]]
    indexed[:reach] = True
    return np.unique(np.concatenate((mix64((content + place)[indexed]), mix64(deletions))))


def _describe(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, cells = [], [], []
        for shingles in shingle_sets(batch.column(1), width):
            sizes.append(len(shingles))
            two = (shingles.sum(dtype=np.uint64), mix64(shingles).sum(dtype=np.uint64))
            digests.append(np.array(two, np.uint64).tobytes())
            bits = (max(CELLS, -(-len(shingles) // PER_CELL)) - 1).bit_length()
            cells.append(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int32))
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(cells, pa.list_(pa.int32()))],
                              ["doc_id", "n_shingles", "digest", "cells"])


def _post(batches: Iterable[pa.RecordBatch], width: int, percent: int, bands: np.ndarray, common: np.ndarray,
          buckets: int) -> Iterator[pa.RecordBatch]:
    """Signatures of each distinct set of a task, packed by bucket: row k of a pack holds signature k and its document."""
    held: list[np.ndarray] = []
    owners: list[int] = []
    seen: set[bytes] = set()

    def packs() -> pa.RecordBatch:
        signatures = np.concatenate(held)
        owner = np.repeat(np.array(owners, np.int64), [len(x) for x in held])
        bucket = (signatures >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        signatures, owner, bucket = signatures[order].astype(np.uint32), owner[order], bucket[order].astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = [*first[1:].tolist(), len(bucket)]
        rows = []
        for a, b in zip(first.tolist(), ends, strict=True):
            documents, index = np.unique(owner[a:b], return_inverse=True)
            rows.append((signatures[a:b].tobytes(), documents.tobytes(), index.astype(np.uint32).tobytes()))
        held.clear()
        owners.clear()
        return pa.record_batch([pa.array(bucket[first]), *(pa.array(x, pa.binary()) for x in zip(*rows, strict=True))],
                               ["bucket", "signatures", "documents", "owner"])

    gathered = 0
    with np.errstate(over="ignore"):
        for batch in batches:
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width), strict=True):
                size = len(shingles)
                if size * (100 - percent) < percent:  # one differing shingle is already too many
                    continue
                digest = shingles[:2].tobytes() + shingles.sum(dtype=np.uint64).tobytes()
                if digest in seen:
                    continue
                if len(seen) < GATHERED:
                    seen.add(digest)
                own = int(np.searchsorted(bands, size, side="right")) - 1
                for band in (own, own - 1):
                    top = int(bands[band + 1]) - 1
                    if band >= 0 and (band == own or size * percent <= 100 * top):
                        held.append(_signatures(shingles, band, top * (100 - percent) // percent + 1, common))
                        owners.append(doc_id)
                        gathered += len(held[-1])
                if gathered >= GATHERED:
                    yield packs()
                    gathered = 0
    if held:
        yield packs()


def _gather(table: pa.Table) -> pa.Table:
    """Of one bucket: pairs of documents that share a signature with few others, and for
    larger ``crowd``s each document with the smallest one."""
    signatures, documents = [], []
    for s, d, o in zip(*(table.column(c).to_pylist() for c in ("signatures", "documents", "owner")), strict=True):
        signatures.append(np.frombuffer(s, np.uint32))
        documents.append(np.frombuffer(d, np.int64)[np.frombuffer(o, np.uint32)])
    signature, document = np.concatenate(signatures), np.concatenate(documents)
    order = np.lexsort((document, signature))
    signature, document = signature[order], document[order]
    new = np.append(True, (signature[1:] != signature[:-1]) | (document[1:] != document[:-1]))
    signature, document = signature[new], document[new]
    first = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
    size = np.diff(np.append(first, len(signature)))
    crowd, hub = np.repeat(size > FEW, size), np.repeat(document[first], size)
    pairs = [np.stack((hub, document, np.ones_like(hub)))[:, crowd & (hub != document)]]
    for step in range(1, min(FEW, len(signature))):
        met = np.flatnonzero((signature[step:] == signature[:-step]) & ~crowd[step:])
        pairs.append(np.stack((document[met], document[met + step], np.zeros_like(met))))
    found = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return pa.table({"hub": found[0], "doc_id": found[1], "crowd": found[2]})


def _merged(cells: str, other: str) -> Column:
    """The counts ``cells``, with neighbours added up where ``other`` has fewer cells."""
    each = (F.size(cells) / F.size(other)).cast("int")
    sums = F.transform(F.sequence(F.lit(0), F.size(other) - 1),
                       lambda i: F.aggregate(F.slice(cells, i * each + 1, each), F.lit(0), lambda s, x: s + x))
    return F.when(F.size(cells) > F.size(other), sums).otherwise(F.col(cells))


def _plausible(table: pa.Table, percent: int) -> pa.Table:
    """The members of a crowd whose counts by cells allow them to be similar to another member."""
    size, own = table.column("n_shingles").to_numpy(), table.column("cells").to_numpy()
    width = max(CELLS, min(min(map(len, own)), 1 << (1 + COUNTS // len(own)).bit_length() - 1))
    cells = np.stack([c.reshape(width, -1).sum(1) for c in own])
    keep = np.full(len(size), len(size) > CROWD)
    rows = max(1, 4_000_000 // (width * len(size)))
    for low in range(0, 0 if keep.any() else len(size), rows):
        apart = np.abs(cells[low:low + rows, None] - cells[None]).sum(2)
        near = apart * (100 + percent) <= (size[low:low + rows, None] + size[None]) * (100 - percent)
        keep[low:low + rows] = near.sum(1) > 1
    return table.select(["hub", "doc_id"]).filter(keep)


def _compare(key: tuple, table: pa.Table, width: int, percent: int) -> pa.Table:
    """Within one block: each document's links to others, and enough links to connect all that are linked.

    A pair that also meets around a smaller hub is counted there.
    """
    hub, one, two = (k.as_py() for k in key)
    table = table.sort_by("doc_id")
    table = table.filter(np.diff(table.column("doc_id").to_numpy(), prepend=-1 - 2**62) != 0)
    ids, part = table.column("doc_id").to_numpy(), table.column("part").to_numpy()
    copies = table.column("copies").to_numpy()
    sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, width)]
    size = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(ids)), size)
    shared = products(row, shingle, len(ids))
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    np.fill_diagonal(linked, False)
    if one != two:
        linked &= part[:, None] != part[None, :]
    hubs = table.column("hubs").to_pylist()
    lower = [(i, h) for i, own in enumerate(hubs) for h in own if h < hub]
    count = linked
    if lower:
        who, which = np.array(lower, np.int64).T
        count = linked & (products(who, np.unique(which, return_inverse=True)[1], len(ids)) == 0)
    tree = spanning(linked)
    return pa.table({"a": np.concatenate((ids, ids[tree[:, 0]])), "b": np.concatenate((ids, ids[tree[:, 1]])),
                     "links": np.concatenate((count @ copies, np.zeros(len(tree), np.int64)))})


def products(row: np.ndarray, column: np.ndarray, rows: int, width: int = 2048) -> np.ndarray:
    """Common columns of every two rows of a sparse 0/1 matrix, by dense products over strips of its columns."""
    total = np.zeros((rows, rows), np.float32)
    often = np.bincount(column)
    keep = often[column] > 1
    row, column = row[keep], np.unique(column[keep], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        strip = np.zeros((rows, width), np.float32)
        strip[row[a:b], column[a:b] - low] = 1
        total += strip @ strip.T
    return total.astype(np.int64)


def spanning(linked: np.ndarray) -> np.ndarray:
    """Links of a symmetric 0/1 matrix that connect everything it connects, one fewer than the members of each part."""
    found, left = [], np.ones(len(linked), bool)
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start], stack = False, [start]
        while stack:
            at = stack.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            found += [(at, x) for x in new.tolist()]
            stack += new.tolist()
    return np.array(found, np.int64).reshape(-1, 2)


def _widespread(documents: DataFrame, total: int, width: int) -> np.ndarray:
    """Shingles that many unrelated documents of a sample have, sorted; copies share their least shingle and count once."""
    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in shingle_sets(batch.column(0), width):
                if len(own):
                    yield pa.record_batch([pa.array(own.view(np.int64)), pa.array(np.full(len(own), own[0]).view(np.int64))], ["shingle", "kind"])

    every = max(1, total // COST_SAMPLE)
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text")
    times = sample.mapInArrow(shingles, "shingle long, kind long").distinct().groupBy("shingle").count()
    return np.sort(np.array([r[0] for r in times.where(F.col("count") >= WIDESPREAD).select("shingle").collect()], np.int64).view(np.uint64))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each document its shingle-set size, similar documents and group.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100.  Returns doc_id, n_shingles, n_links (linked
    documents, equal sets included) and component_id (the smallest doc_id reachable over
    links, itself included).

    * Null, empty and blank texts have no shingles, no links and their own group.
    * Fewer than ``width`` words count as a single shingle.
    * Rows with a null doc_id are left out; rows that repeat a doc_id with the same text
      are one document.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    (documents.mapInArrow(partial(_describe, width=width), "doc_id long, n_shingles long, digest binary, cells array<int>")
     .groupBy("doc_id").agg(F.max(F.struct("n_shingles", "digest", "cells")).alias("set")).select("doc_id", "set.*")
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    total, largest, shingles = sets.agg(F.count("*"), F.max("n_shingles"), F.sum("n_shingles")).first()
    bands = size_bands(percent, largest or 0)
    common = _widespread(documents, total, width)
    buckets = 1 + int((shingles or 0) * 2 * (100 - percent) / percent) // SIGNATURES_PER_BUCKET
    same = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))

    met = (documents.mapInArrow(partial(_post, width=width, percent=percent, bands=bands, common=common, buckets=buckets),
                                "bucket long, signatures binary, documents binary, owner binary")
           .groupBy("bucket").applyInArrow(lambda key, table: _gather(table), "hub long, doc_id long, crowd long")
           .groupBy("hub", "doc_id").agg(F.max("crowd").alias("crowd")))
    met.write.parquet(f"{folder}/pairs")
    met = spark.read.parquet(f"{folder}/pairs")
    named = sets.join(same, "digest").select("doc_id", "first", "copies", "n_shingles", "cells")
    centre = named.select(*(F.col(c).alias(f"hub_{c}") for c in named.columns)).withColumnRenamed("hub_doc_id", "hub")
    # Two sets differ in at least as many shingles as their counts do.
    apart = F.aggregate(F.zip_with(_merged("cells", "hub_cells"), _merged("hub_cells", "cells"), lambda x, y: F.abs(x - y)),
                        F.lit(0), lambda s, x: s + x)
    near = apart * (100 + percent) <= (F.col("n_shingles") + F.col("hub_n_shingles")) * (100 - percent)
    pairs = (met.where("crowd = 0").join(named, "doc_id").join(centre, "hub").where(near)
             .select(F.explode(F.array("first", "hub_first")).alias("doc_id"), F.col("hub_first").alias("hub")))
    crowds = met.where("crowd = 1").select("hub", "doc_id")
    crowds = (crowds.union(crowds.select("hub", "hub")).join(named, "doc_id").select("hub", F.col("first").alias("doc_id"), "n_shingles", "cells")
              .dropDuplicates(["hub", "doc_id"]).groupBy("hub").applyInArrow(lambda key, table: _plausible(table, percent), "hub long, doc_id long"))
    around = pairs.union(crowds.select("doc_id", "hub")).distinct()
    around.join(named.drop("first", "cells"), "doc_id").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")

    parts = F.greatest(F.sum("n_shingles") / SHINGLES_PER_PART, F.count("*") / DOCUMENTS_PER_PART)
    crowd = met.groupBy("hub").agg(F.ceil(parts).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = (met.join(crowd, "hub").groupBy("doc_id", "copies")
               .agg(F.collect_list(F.struct("hub", "parts", part.alias("part"))).alias("around")))
    # The members grow with the corpus, so they are never sent to every task.
    blocks = (members.hint("merge").join(documents, "doc_id")
              .select("doc_id", "copies", "text", F.col("around.hub").alias("hubs"), F.explode("around").alias("at"))
              .select("doc_id", "copies", "text", "hubs", "at.*")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("hub", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
                      "doc_id", "copies", "part", "hubs", "text"))
    (blocks.groupBy("hub", "one", "two")
     .applyInArrow(lambda key, table: _compare(key, table, width, percent), "a long, b long, links long")
     .write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links.where("a <> b").select("a", "b"))
    others = links.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("others"))
    return (sets.join(same, "digest", "left").join(others, "first", "left")
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("others", F.lit(0)) + F.col("copies") - 1).otherwise(F.lit(0)).alias("n_links"),
                    F.coalesce("component", "first", "doc_id").alias("component_id")))

"""Sampled subword segmentations of texts with a SentencePiece vocabulary, and their decoding.

A text is a chain of words, each with the space before it.  A path's probability is the
product of its words' shares.  Of each word the few best segmentations into pieces are
listed, and one more choice stands for all others; where it is drawn, one of them is drawn
backwards from the forward sums of the word's whole lattice, and becomes a choice of its own.  For each text, distinct paths are drawn
without replacement by the Gumbel top-k rule: the path with the highest perturbed
log-probability comes first, then A-star search goes on over regions of the lattice.  A
region holds the paths that leave an emitted path at one given word; a truncated Gumbel
draw gives its highest perturbed value without visiting its paths, and the best region
yields the next path.  The value that the first path left out would have had tells how
likely each path was to be among the emitted ones.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.llm.words import mix64

#: Segmentations of a word that are listed; choice number CHOICES stands for all others.
CHOICES = 6
#: Exponent of a piece's frequency; lower values give more varied segmentations.
SHARPNESS = 1.0
#: Words whose segmentations a Python worker keeps for later texts.
KEPT_WORDS = 800_000
#: Words of at most KEPT_LENGTH characters whose whole lattices are kept too.
KEPT_LATTICES, KEPT_LENGTH = 20_000, 32
TEXTS_PER_BATCH = 1_024

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Segmentations of words.  Pieces weigh as Zipf's law gives for their rank in the vocabulary."""

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(own.vocab_size()) if not (own.is_control(i) or own.is_byte(i) or own.is_unknown(i) or own.is_unused(i))]
        pieces = [own.id_to_piece(i).replace("▁", " ") for i in ids]
        rank = np.argsort(np.argsort([-own.get_score(i) for i in ids], kind="stable"))
        self.byte_ids = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, pieces))
        self.fallback = float(np.float32(-2.0 * SHARPNESS * np.log(len(ids) + 2)))
        hashes = self._hashes(pieces)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(ids, np.int32)[order]
        self.weights = (-SHARPNESS * np.log(rank[order] + 2.0)).astype(np.float32)
        self.known = dict(zip((pieces[i] for i in order.tolist()), zip(self.ids.tolist(), self.weights.tolist(), strict=True), strict=True))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True
        self._forget()

    @staticmethod
    def _hashes(pieces: list[str]) -> np.ndarray:
        sizes, total = np.array([len(p) for p in pieces]), np.zeros(len(pieces), np.uint64)
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            codes = np.frombuffer("".join(pieces[i] for i in same.tolist()).encode("utf-32-le"), np.uint32).reshape(-1, size)
            for place in range(size):
                total[same] = total[same] * _STEP + codes[:, place] + np.uint64(1)
        return mix64(total)

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.lattices: dict[str, tuple[list[list[tuple[int, tuple[int, ...], float]]], list[float]]] = {}
        self.shares = np.zeros((0, CHOICES + 1))  # log-probability of each listed segmentation of a word, and of all others
        self.first = np.zeros((0, CHOICES), np.int64)
        self.size = np.zeros((0, CHOICES), np.int32)
        self.pieces = np.zeros(0, np.int32)

    def index(self, words: list[str]) -> np.ndarray:
        """Rows of the words in the tables, after learning the new ones."""
        found = np.fromiter(map(self.words.get, words, itertools.repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        unknown = [words[i] for i in missing.tolist()]
        new = list(set(unknown))
        if self.words and len(self.words) + len(new) > KEPT_WORDS:
            self._forget()
            return self.index(words)
        by_length: dict[int, list[str]] = {}
        for w in new:
            by_length.setdefault(len(w), []).append(w)
        with np.errstate(over="ignore", invalid="ignore"):
            parts = [self._segment(group, length) for length, group in by_length.items()]
        if parts:
            base, first = len(self.pieces), []
            for _, _, size, pieces in parts:
                ends = np.cumsum(size.ravel())
                first.append((base + ends - size.ravel()).reshape(size.shape))
                base += len(pieces)
            self.words.update(zip((w for group, *_ in parts for w in group), range(len(self.words), len(self.words) + len(new)), strict=True))
            self.shares = np.concatenate([self.shares, *(p[1] for p in parts)])
            self.first, self.size = np.concatenate([self.first, *first]), np.concatenate([self.size, *(p[2] for p in parts)])
            self.pieces = np.concatenate([self.pieces, *(p[3] for p in parts)])
        found[missing] = np.fromiter(map(self.words.__getitem__, unknown), np.int64, len(unknown))
        return found

    def _segment(self, words: list[str], length: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The best segmentations of words of one length: their log-shares, numbers of pieces, and pieces in a row."""
        n, reach = len(words), min(self.longest, length)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, length).T.astype(np.uint64, order="C") + np.uint64(1)
        # By number of characters, place in the word, and word.
        weight = np.full((reach + 1, length, n), -np.inf, np.float32)
        piece = np.full((reach + 1, length, n), -1, np.int32)
        rolling = np.zeros((length, n), np.uint64)
        for size in range(1, reach + 1):
            rolling = rolling[:length - size + 1] * _STEP + codes[size - 1:]
            mixed = mix64(rolling)
            at, row = np.nonzero(self.maybe[mixed >> np.uint64(42)])
            mixed = mixed[at, row]
            place = np.minimum(np.searchsorted(self.hashes, mixed), len(self.hashes) - 1)
            known = self.hashes[place] == mixed
            weight[size, at[known], row[known]] = self.weights[place[known]]
            piece[size, at[known], row[known]] = self.ids[place[known]]
        spelt = piece[1] < 0
        weight[1][spelt], piece[1][spelt] = self.fallback, -1 - codes[spelt].astype(np.int32)
        best = np.full((length + 1, n, CHOICES), -np.inf)
        best[0, :, 0] = 0
        every, count = np.zeros((length + 1, n)), np.ones((length + 1, n), np.int64)
        back = np.zeros((length + 1, n, CHOICES), np.int32)
        for end in range(1, length + 1):
            sizes = range(1, min(reach, end) + 1)
            ways = np.concatenate([best[end - s] + weight[s, end - s, :, None] for s in sizes], axis=1)
            # Earlier ways win ties.
            back[end] = np.argsort(np.arange(ways.shape[1], dtype=np.float32) * 1e-5 - ways, axis=1)[:, :CHOICES]
            best[end] = np.take_along_axis(ways, back[end], axis=1)
            steps = np.stack([weight[s, end - s] for s in sizes])
            before = every[end - len(sizes):end][::-1] + steps
            most = before.max(0)
            every[end] = most + np.log(np.exp(before - most).sum(0))
            count[end] = np.minimum((count[end - len(sizes):end][::-1] * np.isfinite(steps)).sum(0), CHOICES + 1)
        # Walk back from the end; a way's number tells its last piece's size and the rank of what comes before.
        at, rank = np.full((n, CHOICES), length), np.tile(np.arange(CHOICES), (n, 1))
        rows, found = np.arange(n)[:, None], []
        possible = np.isfinite(best[length])
        at[~possible] = 0
        while at.any():
            way = back[at, rows, rank]
            size = np.where(at > 0, way // CHOICES + 1, 0)
            start = at - size
            found.append(np.where(size > 0, piece[size, np.minimum(start, length - 1), rows], 0))
            at, rank = start, np.where(size > 0, way % CHOICES, rank)
        steps = np.stack(found[::-1], axis=2)
        used = steps != 0
        sizes, pieces = used.sum(2).astype(np.int32), steps[used]
        rare = np.flatnonzero(pieces < 0)
        if len(rare):
            # A character without a piece of its own is spelt in bytes.
            kinds, which = np.unique(-2 - pieces[rare], return_inverse=True)
            spelt = [[self.byte_ids[b] for b in chr(k).encode("utf-8", "surrogatepass")] for k in kinds.tolist()]
            width = np.ones(len(pieces), np.int64)
            width[rare] = np.array([len(x) for x in spelt])[which]
            owner = np.repeat(np.arange(n * CHOICES), sizes.ravel())
            sizes = np.bincount(owner, width, n * CHOICES).astype(np.int32).reshape(n, CHOICES)
            start = np.cumsum(width) - width
            pieces = np.repeat(pieces, width)
            for place in range(max(map(len, spelt))):
                long = width[rare] > place
                pieces[start[rare[long]] + place] = np.array([x[place] if place < len(x) else 0 for x in spelt])[which[long]]
        shares = best[length] - every[length][:, None]
        others = np.where(count[length] > CHOICES, np.maximum(1 - np.exp(shares).sum(1), 1e-15), 0)
        with np.errstate(divide="ignore"):
            return words, np.column_stack((shares, np.log(others))), sizes, pieces.astype(np.int32)

    def _lattice(self, word: str) -> tuple[list[list[tuple[int, tuple[int, ...], float]]], list[float]]:
        """The steps (from where, pieces, log-weight) to each place of a word, and the forward sums there; kept for later texts."""
        if word in self.lattices:
            return self.lattices[word]
        edges: list[list[tuple[int, tuple[int, ...], float]]] = [[]]
        every = [0.0]
        for end in range(1, len(word) + 1):
            own = [(at, (found[0],), found[1]) for at in range(max(0, end - self.longest), end) if (found := self.known.get(word[at:end]))]
            if word[end - 1] not in self.known:
                own.append((end - 1, tuple(self.byte_ids[b] for b in word[end - 1].encode("utf-8", "surrogatepass")), self.fallback))
            edges.append(own)
            every.append(log_sum([every[at] + weight for at, _, weight in own]))
        if len(word) <= KEPT_LENGTH:
            if len(self.lattices) >= KEPT_LATTICES:
                self.lattices.clear()
            self.lattices[word] = edges, every
        return edges, every

    def draw_other(self, word: str, listed: list[tuple[int, ...]], draw: np.random.Generator) -> tuple[tuple[int, ...], float, float]:
        """A segmentation that isn't ``listed``, its log-probability, and that of all that are still left then."""
        edges, every = self._lattice(word)

        def leaving(listed: list[tuple[int, ...]]) -> tuple[list[tuple], list[float]]:
            """The steps by which paths from the end leave all listed ones, and the log-probability of going on from each."""
            # A node: place, log-weight and pieces (linked) so far, and the listed paths that end so, with their pieces left.
            nodes, left, logs = [(len(word), 0.0, None, [(path, len(path)) for path in listed])], [], []
            while nodes:
                end, log, behind, same = nodes.pop()
                for at, ids, weight in edges[end]:
                    still = [(path, n - len(ids)) for path, n in same if path[max(0, n - len(ids)):n] == ids]
                    step = (at, log + weight, (ids, behind), still)
                    if still:
                        nodes.append(step)
                    else:
                        left.append(step)
                        logs.append(log + weight + every[at] - every[-1])
            return left, logs

        def pick(logs: list[float]) -> int:
            if len(logs) == 1:
                return 0
            most = max(logs)
            sums = list(itertools.accumulate(math.exp(x - most) for x in logs))
            return min(bisect.bisect_right(sums, draw.random() * sums[-1]), len(logs) - 1)

        left, logs = leaving(listed)
        at, log, behind, _ = left[pick(logs)]
        while at:
            start, ids, weight = edges[at][pick([every[a] + w for a, _, w in edges[at]])]
            at, log, behind = start, log + weight, (ids, behind)
        path: list[int] = []
        while behind:
            path += behind[0]
            behind = behind[1]
        found, log = tuple(path), log - every[-1]
        before = log_sum(logs)
        if log - before < -1e-6:
            return found, log, before + math.log(-math.expm1(log - before))
        # Next to nothing is left, or nothing: a difference would be all rounding.
        return found, log, log_sum(leaving([*listed, found])[1])


def log_sum(logs: list[float]) -> float:
    """The logarithm of a sum of numbers given by their logarithms."""
    most = max(logs, default=-math.inf)
    return most + math.log(sum(math.exp(x - most) for x in logs)) if most > -math.inf else most


def sample_paths(shares: np.ndarray, k: int, draw: np.random.Generator,
                 other: Callable[[int, int], tuple[float, float]] | None = None) -> list[tuple[np.ndarray, float, float]]:
    """Up to ``k`` distinct paths with their log-probability and the log of their chance to be among them.

    ``shares`` has the log-probabilities of the choices of each word in turn.  With ``other``,
    the last one stands for many: ``other(word, choice)`` draws one of them, which gets the
    number ``choice``, and returns its log-probability and that of the rest.
    """
    many = shares.shape[1] - 1
    words = np.arange(len(shares))
    chance = np.exp(shares.astype(np.float64))

    def choose(chance: np.ndarray) -> np.ndarray:
        total = np.cumsum(chance, axis=1)
        return (draw.random(len(chance))[:, None] * total[:, -1:] >= total).sum(1).clip(max=chance.shape[1] - 1)

    def settle(path: np.ndarray) -> np.ndarray:
        """``path`` with one choice of its own wherever it has the one that stands for many."""
        nonlocal shares, chance
        open_ = np.flatnonzero(path == many) if other else ()
        if len(open_):
            new = shares.shape[1]
            shares = np.column_stack((shares, np.full(len(shares), -np.inf)))
            for word in open_.tolist():
                shares[word, new], shares[word, many] = other(word, new)
            chance = np.exp(shares)
            path = np.where(path == many, new, path)
        return path

    # A region: the paths that follow ``path`` up to word i and avoid ``barred`` choices there.
    emitted: list[tuple[np.ndarray, float]] = []
    regions: list[tuple[np.ndarray, np.ndarray, list[int], int]] = []
    path, value, start, barred = settle(choose(chance)), -np.log(draw.exponential()), 0, []
    while True:
        logs = shares[words, path].astype(np.float64)
        before = np.append(0, np.cumsum(logs))
        emitted.append((path, float(before[-1])))
        others = chance.copy()
        others[words, path] = 0
        if len(shares):
            barred = [*barred, int(path[start])]
            others[start, barred] = 0
        others[:start] = 0
        with np.errstate(divide="ignore"):
            mass = before[:-1] + np.log(others.sum(1))
            regions.append((-np.logaddexp(-value, np.log(draw.exponential(size=len(mass))) - mass), path, barred, start))
        best = max(range(len(regions)), key=lambda r: regions[r][0].max(initial=-np.inf))
        values, source, excluded, origin = regions[best]
        value = float(values.max(initial=-np.inf))
        if len(emitted) == k or not np.isfinite(value):
            return [(p, log, log - value if log - value < -30 else float(np.log(-np.expm1(-np.exp(min(log - value, 9.0)))))) for p, log in emitted]
        start = int(values.argmax())
        values[start] = -np.inf
        barred = excluded if start == origin else [int(source[start])]
        rest = chance[start:].copy()
        rest[0, barred] = 0
        path = settle(np.concatenate((source[:start], choose(rest))))


_LATTICES: dict[int, Lattice] = {}


def _worker_lattice(model: bytes) -> Lattice:
    key = hash(model)
    if key not in _LATTICES:
        _LATTICES.clear()
        _LATTICES[key] = Lattice(model)
    return _LATTICES[key]


def sample_segmentations(documents: DataFrame, model: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct segmentations of every row's whole text.

    ``model`` is a local SentencePiece model file.  Returns doc_id, sample (from 0, in the
    order drawn), ids, log_prob and log_inclusion, the log of the chance that the
    segmentation is among those drawn.  The draws depend on doc_id and ``seed`` alone, so repeated rows and repeated
    runs give the same.  A text with fewer segmentations gives all of them, each with
    log_inclusion 0; a null or empty text gives one without ids.  Other columns are ignored.
    """
    proto = documents.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _worker_lattice(proto.value)
        for batch in (b.slice(at, TEXTS_PER_BATCH) for b in batches for at in range(0, b.num_rows, TEXTS_PER_BATCH)):
            words, ends = [], []
            for text in batch.column(1).to_pylist():
                words += (f" {w}" for w in text.split(" ")) if text else ()
                ends.append(len(words))
            rows = lattice.index(words)
            out, sizes, start = [], [], 0
            pieces = []
            for doc_id, key, end in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), ends, strict=True):
                own, texts, start = rows[start:end], words[start:end], end
                drawn: dict[int, dict[int, tuple[int, ...]]] = {}
                draw = np.random.Generator(np.random.PCG64([key & (2**64 - 1), seed]))

                def other(word: int, choice: int, own=own, texts=texts, drawn=drawn, draw=draw) -> tuple[float, float]:
                    row, found = own[word], drawn.setdefault(word, {})
                    listed = [tuple(lattice.pieces[a:a + n].tolist()) for a, n in zip(lattice.first[row], lattice.size[row], strict=True) if n]
                    found[choice], log, rest = lattice.draw_other(texts[word], [*listed, *found.values()], draw)
                    return log, rest

                for number, (path, log, inclusion) in enumerate(sample_paths(lattice.shares[own], k, draw, other)):
                    listed = np.minimum(path, CHOICES - 1)
                    first, size = lattice.first[own, listed], np.where(path < CHOICES, lattice.size[own, listed], 0)
                    stop = np.cumsum(size)
                    total = int(stop[-1]) if len(stop) else 0
                    ids = lattice.pieces[np.repeat(first - stop + size, size) + np.arange(total)]
                    extra = np.flatnonzero(path > CHOICES).tolist()
                    if extra:
                        parts = np.split(ids, stop[extra])
                        ids = np.concatenate([x for part, word in zip(parts, extra) for x in (part, np.array(drawn[word][int(path[word])], np.int32))] + parts[-1:])
                        total = len(ids)
                    pieces.append(ids)
                    sizes.append(total)
                    out.append((doc_id, number, log, inclusion))
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(np.concatenate(pieces)))
            doc_ids, numbers, logs, inclusions = zip(*out, strict=True)
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), ids, pa.array(logs), pa.array(inclusions)],
                                  ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id").alias("key"))
            .mapInArrow(sample, "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double"))


def decode_pieces(segmented: DataFrame, model: str) -> DataFrame:
    """``segmented`` (doc_id, sample, ids) with the ids turned back into ``text``; null ids give null."""
    proto = segmented.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sentencepiece.SentencePieceProcessor(model_proto=proto.value)
        for batch in batches:
            texts = [None if ids is None else own.decode(ids) for ids in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "sample", "text"])

    return segmented.select("doc_id", "sample", "ids").mapInArrow(decode, "doc_id long, sample int, text string")

"""Benchmark passages in documents, found by SimHash and confirmed on weighted shingles.

Windows of about an item's size slide over every document. A window's 64-bit fingerprint has
each bit set that most of its words' hashes have set, so an edited word changes few bits.
Fingerprints are cut into three blocks: two that differ in at most 8 bits differ in at most
2 bits of some block, so looking up each block with up to two flipped bits finds all of
them. Every such candidate is compared word for word: five-word shingles, weighted by how
few items share them, must agree to 0.75 or more.

Edits can change too many bits of such a window in a passage that still agrees to 0.75. They
leave some run of words intact, so short windows are looked up too, for equal fingerprints.

Windows of a document stand on a grid, and an item is entered at every offset of that grid, so
that one of its windows always lines up. The items are a query set: they are sent to the
tasks in passes of a fixed size, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import SHINGLE_WORDS, hashed_shingles, hashed_words, slices, text_buffers, text_shingles
from tallyspark.session import materialize

MIN_SIMILARITY = 0.75
RADIUS = 8
BLOCKS = ((0, 21), (21, 21), (42, 22))
ITEMS_PER_PASS = 1000
#: Window sizes in words; an item uses the largest that fits it at every offset.
WINDOWS = (5, 7, 10, 14, 20, 28, 40, 56, 80, 112, 160)
WORDS_AT_ONCE = 1 << 15


def _stride(window: int) -> int:
    return max(1, window // 5)


def _fingerprints(words: np.ndarray, window: int, starts: np.ndarray, totals: np.ndarray | None = None) -> np.ndarray:
    """SimHash of the ``window`` words from each of ``starts``."""
    totals = _bit_totals(words) if totals is None else totals
    bits = totals[starts + window] - totals[starts] > window // 2
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _bit_totals(words: np.ndarray) -> np.ndarray:
    """How many of the first 0, 1, 2... words have each bit set, modulo 256.

    Windows are shorter than that, so differences of these totals are exact.
    """
    totals = np.zeros((len(words) + 1, 64), dtype=np.uint8)
    np.cumsum(np.unpackbits(words.view(np.uint8)).reshape(-1, 64), axis=0, out=totals[1:], dtype=np.uint8)
    return totals


def _intact_words(n: int) -> int:
    """Words in a row that every passage similar to an item of ``n`` words has in common with it.

    Up to a third of the item's shingles can be new ones, which weigh most, and each edit
    inside the item makes four or more.
    """
    shingles = n - SHINGLE_WORDS + 1
    new = shingles // 3
    return -(-(shingles - new) // (new // (SHINGLE_WORDS - 1) + 1)) + SHINGLE_WORDS - 1


def _near_keys(width: int, radius: int) -> np.ndarray:
    """All patterns of up to ``radius`` // len(BLOCKS) set bits."""
    most = radius // len(BLOCKS)
    return np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(width), n)], dtype=np.uint64)


class _Index:
    """Fingerprints of the items' windows of one size, by every key within the radius."""

    def __init__(self, prints: np.ndarray, item: np.ndarray, offset: np.ndarray, radius: int):
        self.prints, self.item, self.offset, self.radius = prints, item, offset, radius
        self.blocks = []
        for low, width in BLOCKS if radius else BLOCKS[:1]:
            near = _near_keys(width, radius)
            own = (prints >> np.uint64(low)) & np.uint64((1 << width) - 1)
            keys = (own[:, None] ^ near[None, :]).ravel().astype(np.int64)
            order = np.argsort(keys, kind="stable")
            known = np.zeros(1 << width, dtype=bool)
            known[keys] = True
            self.blocks.append((low, width, known, keys[order], order // len(near)))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` and in the index of all pairs within the radius."""
        found = []
        for low, width, known, keys, owner in self.blocks:
            own = ((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
            some = np.flatnonzero(known[own])
            first, last = np.searchsorted(keys, own[some]), np.searchsorted(keys, own[some], side="right")
            n = last - first
            window = np.repeat(some, n)
            entry = owner[np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            close = np.bitwise_count(prints[window] ^ self.prints[entry]) <= self.radius
            found.append((window[close], entry[close]))
        return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


class ItemFinder:
    """Finds benchmark items in the words of documents.

    ``uses`` tells how many items of the whole benchmark have each shingle of ``items``, and
    ``total`` how many items it has; without them, ``items`` are the whole benchmark.
    """

    def __init__(self, items: list[tuple[int, str]], uses: dict[int, int] | None = None, total: int | None = None):
        self.ids = [item for item, _ in items]
        words, bounds = hashed_words(*text_buffers(pa.array([text for _, text in items], pa.string())))
        shingles, ends = hashed_shingles(words, bounds)
        self.sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        self.sizes = np.diff(bounds)
        total = len(items) if total is None else total
        values, counts = np.unique(np.concatenate([*self.sets, np.zeros(0, np.uint64)]), return_counts=True)
        if uses is not None:
            counts = np.array([uses[value] for value in values.tolist()], dtype=np.int64)
        self.weights = dict(zip(values.tolist(), np.log1p(total / counts).tolist()))
        self.other_weight = float(np.log1p(total))
        self.short = {int(s[0]): k for k, s in enumerate(self.sets) if 0 < self.sizes[k] < SHINGLE_WORDS}
        entries: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for k, n in enumerate(self.sizes):
            fitting = [w for w in WINDOWS if w + _stride(w) - 1 <= n]
            if fitting:
                w = fitting[-1]
                starts = {*range(_stride(w)), *range(n - w - _stride(w) + 1, n - w + 1)}
                entries.setdefault((w, RADIUS), []).extend((k, s) for s in sorted(starts))
                short = max(v for v in WINDOWS if v + _stride(v) - 1 <= _intact_words(int(n)))
                entries.setdefault((short, 0), []).extend((k, s) for s in range(n - short + 1))
        self.indexes = {}
        for (w, radius), own in entries.items():
            item, offset = np.array(own).T
            self.indexes.setdefault(w, []).append(_Index(_fingerprints(words, w, bounds[item] + offset), item, offset, radius))

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weighted share of common shingles of an item and a passage."""
        own, other = set(self.sets[item].tolist()), set(shingles.tolist())
        weigh = lambda some: sum(self.weights.get(s, self.other_weight) for s in some)
        return weigh(own & other) / weigh(own | other)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """(text, item) -> best similarity and the word where the passage starts."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        shingles, ends = hashed_shingles(words, bounds)
        for text in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE_WORDS)) if self.short else ():
            item = self.short.get(int(shingles[ends[text]]))
            if item is not None:
                best[int(text), item] = (1.0, 0)
        overlap = max(self.indexes, default=0)
        seen = set()
        for low in range(0, len(words) if self.indexes else 0, WORDS_AT_ONCE):
            part = words[low:low + WORDS_AT_ONCE + overlap]
            totals = _bit_totals(part)
            for w, indexes in self.indexes.items():
                starts = np.arange(-low % _stride(w), min(WORDS_AT_ONCE, len(part) - w + 1), _stride(w))
                if not len(starts):
                    continue
                prints = _fingerprints(part, w, starts, totals)
                for index in indexes:
                    window, entry = index.near(prints)
                    begin = low + starts[window]
                    text = np.searchsorted(bounds, begin, side="right") - 1
                    whole = begin + w <= bounds[text + 1]
                    begin = np.maximum(begin - index.offset[entry], bounds[text])
                    seen.update(zip(text[whole].tolist(), index.item[entry[whole]].tolist(), begin[whole].tolist()))
        for text, item, begin in sorted(seen):
            first = ends[text] + begin - bounds[text]
            last = min(first + self.sizes[item] - SHINGLE_WORDS + 1, ends[text + 1])
            alike = self.similarity(item, shingles[first:last])
            if alike >= MIN_SIMILARITY and alike > best.get((text, item), (0.0, 0))[0]:
                best[text, item] = (alike, int(begin - bounds[text]))
        return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and item it holds: ``doc_id``, ``item_id``, ``start_word``,
    ``n_words`` and ``similarity``.

    An item of fewer than five words is found only where it is a document's whole text. Null
    and empty texts and items match nothing, nor do items without an id; repeated documents
    are all reported, and equal items each. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")
                             ).where("item_id is not null and text is not null").distinct()
    total = items.count()
    passes = max(1, -(-total // ITEMS_PER_PASS))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    if passes > 1:
        shingles = items.select(number.alias("pass"), "text").mapInArrow(_item_shingles, "pass long, shingle long")
        counts = materialize(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.collect_set("pass").alias("passes")))
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, item_id long, start_word int, n_words int, similarity double"
    found = None
    for k in range(passes):
        own = items.where(number == k).orderBy("item_id", "text").collect()
        uses = None
        if passes > 1:
            uses = {row["shingle"] % (1 << 64): row["n"] for row in counts.where(F.array_contains("passes", F.lit(k).cast("long"))).collect()}
        part = texts.mapInArrow(_finder([(row["item_id"], row["text"]) for row in own], uses, total), schema)
        found = part if found is None else found.unionAll(part)
    return found


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item and different shingle."""
    for batch in batches:
        for rows in slices(batch, "text"):
            shingles, ends = text_shingles(rows["text"])
            sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            item = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
            yield pa.record_batch([rows["pass"].take(pa.array(item)), pa.array(np.concatenate(sets).view(np.int64))], ["pass", "shingle"])


def _finder(items: list[tuple[int, str]], uses: dict[int, int] | None, total: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, uses, total)
        for batch in batches:
            for rows in slices(batch, "text"):
                best = sorted(finder.find(*hashed_words(*text_buffers(rows["text"]))).items())
                yield pa.record_batch(
                    [rows["doc_id"].take(pa.array([text for (text, _), _ in best], pa.int64())),
                     pa.array([finder.ids[item] for (_, item), _ in best], pa.int64()),
                     pa.array([start for _, (_, start) in best], pa.int32()),
                     pa.array([int(finder.sizes[item]) for (_, item), _ in best], pa.int32()),
                     pa.array([alike for _, (alike, _) in best], pa.float64())],
                    ["doc_id", "item_id", "start_word", "n_words", "similarity"])

    return find


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in the whole ``documents`` table."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

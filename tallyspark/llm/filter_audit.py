"""How quality filters overlap: what each removes in every order they may be applied in.

Five filters are tried on every document: few words, few different words, many capitals,
special characters, and texts that an earlier document has already. The last one needs all
texts side by side:

1. Each task puts its texts into compressed tries whose terminals hold the smallest id. Rows
   with a larger id are repeats, whatever other tasks hold; only the first of equal texts goes
   on, so a text in a third of all rows leaves a task once.
2. These go to ranges of texts. The bounds are prefixes, as long as it takes to tell a sample's
   texts apart, so that the ranges hold about equally many bytes. Where more texts share a prefix
   than one range should hold, they are split by the hash of the whole text.
3. Each range is put into a trie of its own, and its terminals tell which rows are first.

A document is then a mask of the filters it fails. Counts of masks are all that is needed to
follow every order of the filters.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import permutations
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import slices

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SPECIAL = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_WITHIN_CHARACTERS = bytes(range(0x80, 0xC0))  # all bytes of a character but its first

#: Texts that the bounds of the ranges are taken from, and how much of each is looked at.
SAMPLE = 2_000
SAMPLE_CHARS = 1_000
#: Bytes of text in one trie.
TRIE_BYTES = 32 << 20

_AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
          "good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_filters(text: bytes) -> int:
    """Mask of the filters that a text fails on its own."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _WITHIN_CHARACTERS))
    return ((len(words) < MIN_WORDS) + 2 * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            + 4 * (100 * capitals > MAX_CAPITALS_PERCENT * characters) + 8 * (len(text.translate(None, SPECIAL)) < len(text)))


def _shared(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class _Node:
    """All texts that begin with the first ``end`` bytes of ``text``."""

    __slots__ = ("text", "end", "children", "first", "rows")

    def __init__(self, text: bytes, end: int):
        self.text, self.end = text, end
        self.children: dict[int, _Node] = {}
        #: Smallest id of the text that ends here, and what is known of the rows with it.
        self.first: int | None = None
        self.rows: list[tuple[str, int]] = []


class TextTrie:
    """A compressed trie that holds each text's smallest id and the rows that have it."""

    def __init__(self):
        self.root, self.bytes = _Node(b"", 0), 0

    def _terminal(self, text: bytes) -> _Node:
        node = self.root
        while (at := node.end) < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text, len(text))
                self.bytes += len(text)
            elif (own := text[at:child.end]) != (label := child.text[at:child.end]):
                upper = _Node(child.text, at + _shared(own, label))
                upper.children[child.text[upper.end]] = child
                child = node.children[text[at]] = upper
            node = child
        return node

    def add(self, text: bytes, doc_id: int, row: tuple[str, int]) -> list[tuple[int, tuple[str, int]]]:
        """Insert a row. Returns the rows that turn out to repeat an earlier one, with their ids."""
        node = self._terminal(text)
        if node.first is not None and node.first < doc_id:
            return [(doc_id, row)]
        later = [] if node.first in (None, doc_id) else [(node.first, r) for r in node.rows]
        if node.first != doc_id:
            node.first, node.rows, node.text = doc_id, [], text
        node.rows.append(row)
        return later

    def firsts(self) -> Iterator[tuple[bytes, int, tuple[str, int]]]:
        """The rows that are first with their text."""
        todo = [self.root]
        while todo:
            node = todo.pop()
            yield from ((node.text[:node.end], node.first, row) for row in node.rows)
            todo += node.children.values()


class TextRanges:
    """Ranges of texts that should hold TRIE_BYTES each, from the beginnings of a sample of texts."""

    def __init__(self, sample: Iterable[tuple[bytes, int]], total: int):
        sample = sorted(sample)
        share = sum(size for _, size in sample) * TRIE_BYTES / max(total, 1)
        self.bounds: list[bytes] = []
        self.offsets, held, last = [0], 0, b""
        for text, size in sample:
            if held >= share and text != last:
                self.bounds.append(text[:_shared(last, text) + 1])
                self.offsets.append(self.offsets[-1] + int(held // share))
                held = 0
            held, last = held + size, text
        self.offsets.append(self.offsets[-1] + max(int(held // share) if held else 1, 1))

    def number(self, text: bytes) -> int:
        k = bisect_right(self.bounds, text)
        low, high = self.offsets[k:k + 2]
        return low + crc32(text) % (high - low)


def _batch(rows: list[tuple], names: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, names.values())], list(names))


_FAILED = {"doc_id": pa.int64(), "part": pa.string(), "mask": pa.int32()}
_SENT = _FAILED | {"range": pa.int64(), "text": pa.binary()}


def _first_of_task(ranges: TextRanges):
    """Rows of a task with the filters they fail. Those that may be first with their text carry it."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()

        def rest() -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for text, doc_id, row in trie.firsts():
                rows.append((doc_id, *row, ranges.number(text), text))
                size += len(text)
                if size > TRIE_BYTES // 8:
                    yield _batch(rows, _SENT)
                    rows, size = [], 0
            yield _batch(rows, _SENT)

        for batch in batches:
            for rows in slices(batch, "text"):
                done = []
                for doc_id, text, part in zip(*(column.to_pylist() for column in rows.columns)):
                    row = (part, failed_filters(text))
                    done += trie.add(text, doc_id, row) if doc_id is not None else [(None, row)]
                yield _batch([(doc_id, part, mask if doc_id is None else mask | REPEATED, crc32(b"%d" % (doc_id or 0)), None)
                              for doc_id, (part, mask) in done], _SENT)
                if trie.bytes > TRIE_BYTES:
                    yield from rest()
                    trie = TextTrie()
        yield from rest()
    return fold


def _first_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows without texts, once all rows of a range tell which of them are first."""
    trie, current = TextTrie(), None
    for batch in batches:
        known = []
        for doc_id, part, mask, number, text in zip(*(column.to_pylist() for column in batch.columns)):
            if text is None:
                known.append((doc_id, part, mask))
                continue
            if number != current:
                known += ((first, *row) for _, first, row in trie.firsts())
                trie, current = TextTrie(), number
            known += ((later, row[0], row[1] | REPEATED) for later, row in trie.add(text, doc_id, (part, mask)))
        yield _batch(known, _FAILED)
    yield _batch([(first, *row) for _, first, row in trie.firsts()], _FAILED)


def filter_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of each row: bit k is set if it fails the k-th of FILTERS.

    A null text counts as empty, as does a null part. A row fails E if a row with a smaller id has
    the same text. Rows that repeat an id and its text are all first; rows without an id neither
    repeat a text nor make others repeat it. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    sample = (rows.select("doc_id", F.xxhash64("text").alias("hash"), F.substring("text", 1, SAMPLE_CHARS).alias("text"),
                          F.octet_length("text").alias("size"))
              .orderBy(F.xxhash64("doc_id"), "hash").limit(SAMPLE).toArrow().to_pylist())
    mean = sum(row["size"] for row in sample) / max(len(sample), 1)
    texts = {row["hash"]: (row["text"], row["size"]) for row in sample}
    ranges = TextRanges(texts.values(), int(mean * docs.count()))
    tasks = min(ranges.offsets[-1], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (rows.mapInArrow(_first_of_task(ranges), "doc_id bigint, part string, mask int, range bigint, text binary")
            .repartitionById(tasks, (F.col("range") % tasks).cast("int")).sortWithinPartitions("range")
            .mapInArrow(_first_of_range, "doc_id bigint, part string, mask int"))


def _in_every_order(masks: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part from its counts of masks."""
    failed = masks["mask"].to_numpy()
    figures = masks[["documents", "good", "toxic"]].to_numpy()
    fails = [failed >> k & 1 == 1 for k in range(len(FILTERS))]
    rows = []
    for order in permutations(range(len(FILTERS))):
        left = np.ones(len(failed), dtype=bool)
        for step, k in enumerate(order, 1):
            removed, good, toxic = figures[left & fails[k]].sum(axis=0)
            redundant = figures[~left & fails[k], 0].sum()
            left &= ~fails[k]
            rows.append((FILTERS[k], "".join(FILTERS[j] for j in order), step, figures[left, 0].sum(), removed, redundant,
                         figures[failed == 1 << k, 0].sum(), good, toxic))
    out = pd.DataFrame(rows, columns=["filter", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    return out.drop(columns="filter").assign(part=masks["part"].iloc[0])


def audit_filters(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter removes.

    ``kept`` documents are left after the step, ``removed`` ones go in it and ``redundant`` ones had
    gone before; ``unique_fails`` fail this filter only. ``good_lost`` and ``toxic_lost`` count the
    removed ones that ``labels`` (``doc_id, quality, toxic``) call so. ``shapley`` adds up what the
    filter removes over all orders. Of several labels of an id any that says so counts.
    """
    said = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = masks.join(said, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.count(F.when(F.col("good") == 1, 1)).alias("good"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    return counts.groupBy("part").applyInPandas(_in_every_order, _AUDIT)


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return audit_filters(filter_masks(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))

"""Runs of periodically repeating words, found with string synchronising sets.

A run is a stretch of words that repeats with a period ``q`` at least four times over and that
neither neighbour extends. For every scale 1, 2, 4, ... a text's synchronising set holds the
positions whose fragment of ``scale`` words has the smallest hash nearby. Whether a position
belongs depends on the next ``2 * scale`` words alone, so a run repeats its positions too: the
distance to the next position with equal words proposes a period of ``scale`` to ``2 * scale``.
Fragments that repeat with a much smaller period take no part: smaller scales have found the
runs that they lie in. A proposed run is then followed word by word in both directions.

Texts are read in slices; a whole slice is worked on at once, with a word that occurs nowhere
else between any two texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.hashing import mixed, slices

MIN_WORDS = 6
MIN_REPEATS = 4
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading items in which two equally long arrays agree."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done:done + step] != b[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(a)


def _proposed(names: np.ndarray, contexts: np.ndarray, periodic: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the synchronising set that a like position follows, and the distances, in order
    of the distance. Of neighbours in one repetition only the first is given."""
    names = np.where(periodic, _NONE, names)
    low, width = names, 1
    while width < scale:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    n = len(contexts)
    low = np.minimum(low[:n], names[scale:scale + n])
    at = np.flatnonzero((low < _NONE) & ((low == names[:n]) | (low == names[scale:scale + n])))
    at = at[np.argsort(contexts[at], kind="stable")]
    gap = np.diff(at)
    like = (contexts[at[1:]] == contexts[at[:-1]]) & (gap >= scale) & (gap < 2 * scale)
    at, gap = at[:-1][like], gap[like]
    order = np.lexsort((at, gap))
    at, gap = at[order], gap[order]
    first = np.ones(len(at), dtype=bool)
    first[1:] = (gap[1:] != gap[:-1]) | (at[1:] - at[:-1] > 2 * scale)
    return at[first], gap[first]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, end, period`` of every run of at least MIN_REPEATS periods, by start, then period.

    ``words`` numbers the words; no run is longer than ``longest``.
    """
    found: list[tuple[int, int, int]] = []
    names, scale = mixed(words.astype(np.uint64)), 1
    while MIN_REPEATS * scale <= longest:
        contexts = mixed(names[:-scale] * _FACTOR + names[scale:])
        edges = np.zeros(len(names) + 1, dtype=np.int64)
        for start, end, period in found:
            if MIN_REPEATS * period <= scale <= end - start:
                edges[start] += 1
                edges[end - scale + 1] -= 1
        reached = (0, 0)
        for at, period in zip(*(x.tolist() for x in _proposed(names, contexts, np.cumsum(edges[:-1]) > 0, scale))):
            if reached[0] == period and at < reached[1] - period:
                continue
            end = at + period + _agreeing(words[at:-period], words[at + period:])
            start = at - _agreeing(words[:at][::-1], words[period:at + period][::-1])
            reached = (period, end)
            if end - start >= MIN_REPEATS * period:
                found.append((start, end, period))
        names, scale = contexts, 2 * scale
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), dtype=np.int64).reshape(-1, 3)


def _read(texts: list[bytes | None]) -> pa.RecordBatch:
    """Word counts, runs and collapsed texts."""
    own = [text.split() if text else [] for text in texts]
    counts = np.array([len(words) for words in own], dtype=np.int64)
    bounds = np.concatenate(([0], np.cumsum(counts + 1)))  # each text is followed by a word of its own
    words = np.empty(bounds[-1], dtype=np.int64)
    between = bounds[1:] - 1
    inside = np.ones(len(words), dtype=bool)
    inside[between] = False
    words[between] = -1 - np.arange(len(own))
    words[inside] = pa.array(chain.from_iterable(own), pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(words, int(counts.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    kept = np.ones(len(words), dtype=bool)
    for start, end, period in runs.tolist():
        kept[start + period:end] = False
    text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    for k in np.unique(text).tolist():
        own[k] = list(compress(own[k], kept[bounds[k]:bounds[k + 1] - 1].tolist()))
    spans = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - bounds[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(own) + 1)).astype(np.int32)
    return pa.record_batch([pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), spans),
                            pa.array(map(b" ".join, own), pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of each row's whole text.

    Words are separated by spaces and the control characters 9 to 13 and compared exactly.
    ``runs`` lists start word, length and smallest period of the runs of at least six words, by
    start, then period. ``collapsed`` is the text with only the first period of each run, its
    words joined by one space. Null and empty texts have no words and collapse to an empty text.
    Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = _read(rows["text"].cast(pa.binary()).to_pylist())
                yield pa.record_batch([rows["doc_id"], *found.columns], ["doc_id", *found.schema.names])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(read, f"doc_id {kind}, n_words bigint, runs {_RUNS}, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per row of :func:`periodic_runs`: the number of runs, the longest one, and digests.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (runs.withColumn("_top", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_top.s")).alias("start"),
                    F.col("_top.length").alias("length"), (-F.col("_top.p")).alias("period"),
                    F.expr("1000 * _top.length div -_top.p").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))

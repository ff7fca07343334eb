"""Connected components of link tables, and small numpy helpers for links inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` of every node in ``links(a, b)``: the smallest node reachable.

    Each pass lets every node follow its first neighbour twice, then keeps only the links
    between what is left. First means smallest in the first, third... pass, which folds stars
    at once, and first in a random order in the others, which folds chains by a constant share.
    An empty table gives an empty result; links of a node to itself and nulls are ignored.
    """
    def between(frame: DataFrame) -> DataFrame:
        ordered = frame.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return materialize(ordered.where("a < b").distinct())

    links = between(links)
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    passes = 0
    while not links.isEmpty():
        def place(node: str) -> Column:
            order = F.xxhash64(node, F.lit(passes)) if passes % 2 else F.col(node)
            return F.struct(order.alias("order"), F.col(node).alias("id"))

        step = (links.unionAll(links.select("b", "a")).groupBy(F.col("a").alias("node"))
                .agg(F.min(place("b")).alias("other"))
                .select("node", F.least(place("node"), "other")["id"].alias("parent")))
        up = step.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        step = materialize(step.join(up, "parent").select("node", "top"))
        passes += 1
        if passes == 1:
            members = step.select("node", F.col("top").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "top")
            members = members.join(moved, "component", "left").select(
                "node", F.coalesce("top", "component").alias("component"))
        links = between(links.join(step.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
                        .join(step.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
                        .select(F.col("x").alias("a"), F.col("y").alias("b")))
    if passes > 1:
        members = materialize(members)
        smallest = members.groupBy("component").agg(F.min("node").alias("smallest"))
        members = members.join(smallest, "component").select("node", F.col("smallest").alias("component"))
    return members


def spanning_links(size: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links ``i``-``j`` connect: each item to its root."""
    root = np.arange(size)
    while len(i):
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    member = np.flatnonzero(root != np.arange(size))
    return member, root[member]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 work: Callable[[pa.Table, np.ndarray], pa.RecordBatch | None]) -> Iterator[pa.RecordBatch]:
    """Call ``work(rows, bounds)`` on runs of whole groups of batches that are sorted by ``keys``.

    A group that a batch boundary cuts waits for its rest; callers keep groups small.
    """
    held: list[pa.RecordBatch] = []

    def done(rows: pa.Table, bounds: np.ndarray):
        out = work(rows, bounds) if rows.num_rows else None
        return [out] if out is not None else []

    def group_bounds(rows: pa.Table) -> np.ndarray:
        new = np.zeros(rows.num_rows, dtype=bool)
        new[:1] = True
        for key in keys:
            values = rows[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), rows.num_rows)

    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held and all(batch[k][batch.num_rows - 1] == held[0][k][0] for k in keys):
            held.append(batch)  # still the same group
            continue
        rows = pa.Table.from_batches([*held, batch])
        bounds = group_bounds(rows)
        yield from done(rows.slice(0, bounds[-2]), bounds[:-1])
        held = rows.slice(bounds[-2]).to_batches()
    if held:
        rows = pa.Table.from_batches(held)
        yield from done(rows, np.array([0, rows.num_rows]))

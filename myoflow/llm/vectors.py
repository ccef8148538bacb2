"""Near-duplicate embeddings by exact cosine, among vectors of one label.

Vectors are rotated so that their leading dimensions hold most of their length
(principal components), and compared in tiles. A tile adds up products over the
leading dimensions first. What the rest can add is at most the product of the
two remaining lengths, so most pairs are settled long before the last dimension.
Pairs that stay are measured on the vectors as given.

A tile returns how many vectors each of its vectors is linked to, and a link to
one member of its group; pairs never leave it. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myoflow.llm.components import connected_components
from myoflow.llm.frames import read
from myoflow.session import materialize

COSINE = 0.93
#: Vectors of a label that a tile compares with as many others.
TILE = 4096
#: Leading dimensions after which pairs are first dropped; each further step doubles them.
LEADING = 16
#: Pairs looked at together.
_PAIRS = 1 << 19
_SLACK = 1e-9


def _moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of the unit vectors' dimensions, for each number of dimensions."""
    sums: dict[int, np.ndarray] = {}
    for frame in frames:
        for size, rows in frame["embedding"].groupby(frame["embedding"].map(len)):
            x = _units(np.stack(rows.to_numpy()).astype(float))
            sums[size] = sums.get(size, 0) + x.T @ x
    for size, s in sums.items():
        row, column = np.indices(s.shape)
        yield pd.DataFrame({"size": size, "row": row.ravel(), "column": column.ravel(), "value": s.ravel()})


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def leading_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each number of dimensions, the rotation to principal components, longest first."""
    sums = (vectors.select("embedding").mapInPandas(_moments, "size int, row int, column int, value double")
            .groupBy("size", "row", "column").agg(F.sum("value").alias("value")).toPandas())
    axes = {}
    for size, part in sums.groupby("size"):
        moments = np.zeros((size, size))
        moments[part["row"], part["column"]] = part["value"]
        axes[int(size)] = np.linalg.eigh((moments + moments.T) / 2)[1][:, ::-1]
    return axes


def near_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (of ``x``, of ``y``) of all pairs with at least ``cosine``."""
    ux, uy = _units(x), _units(y)
    rx, ry = ux @ axes, uy @ axes
    size = x.shape[1]
    steps = [0, *(s for s in (LEADING << k for k in range(16)) if s < size), size]
    left = lambda r: np.sqrt(np.maximum(0, np.cumsum((r * r)[:, ::-1], axis=1)[:, ::-1]))
    rest_x, rest_y = (np.hstack([left(r), np.zeros((len(r), 1))]) for r in (rx, ry))
    rows = max(1, _PAIRS // len(y))
    for top in range(0, len(x), rows):
        part = slice(top, top + rows)
        first = steps[1]
        products = rx[part, :first] @ ry[:, :first].T
        i, j = np.nonzero(products + np.outer(rest_x[part, first], rest_y[:, first]) >= cosine - _SLACK)
        so_far, i = products[i, j], i + top
        for a, b in zip(steps[1:], steps[2:]):
            so_far = so_far + np.einsum("ij,ij->i", rx[i, a:b], ry[j, a:b])
            near = so_far + rest_x[i, b] * rest_y[j, b] >= cosine - _SLACK
            i, j, so_far = i[near], j[near], so_far[near]
        near = np.einsum("ij,ij->i", ux[i], uy[j]) >= cosine
        yield i[near], j[near]


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[k]`` and ``b[k]`` for all k. ``group`` names each
    node's group by its smallest known node, and is changed in place."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def _compare(axes: dict[int, np.ndarray], cosine: float):
    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        size, low = len(rows["embedding"].iloc[0]), rows["block"].min()
        rows = rows.sort_values(["block", "node"])
        x, weight, node = np.stack(rows["embedding"].to_numpy()).astype(float), rows["copies"].to_numpy(), rows["node"].to_numpy()
        links, group = np.zeros(len(x), np.int64), np.arange(len(x))
        n = int((rows["block"] == low).sum())
        own = rows["low"].iloc[0] == rows["high"].iloc[0]
        first, second, shift = (x, x, 0) if own else (x[:n], x[n:], n)
        for i, j in near_pairs(first, second, axes[size], cosine) if len(second) else ():
            j = j + shift
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, weight[j], len(x)).astype(np.int64)
            if not own:
                links += np.bincount(j, weight[i], len(x)).astype(np.int64)
            join_groups(group, i, j)
        linked = links > 0
        return pd.DataFrame({"node": node[linked], "links": links[linked], "other": node[group[linked]]})
    return tile


def link_vectors(vectors: DataFrame, cosine: float = COSINE, tile: int = TILE, vec_id: str = "vec_id",
                 embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors``.

    Vectors of the same label and number of dimensions are linked if their cosine
    is at least ``cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that links reach. Rows without a label and
    vectors that are null, zero, or hold a null or non-finite number have no links.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    usable = (F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    distinct = materialize(rows.where(F.col("label").isNotNull() & usable).groupBy("label", "embedding").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    blocks = distinct.groupBy("label", F.size("embedding").alias("size")).agg(F.ceil(F.count("*") / tile).alias("blocks"))
    dealt = (distinct.withColumn("size", F.size("embedding")).join(F.broadcast(blocks), ["label", "size"])
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "copies", "embedding"))
    found = materialize(dealt.groupBy("label", "size", "low", "high").applyInPandas(
        _compare(leading_axes(distinct), cosine), "node long, links long, other long"), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (distinct.join(links, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    classes = named.join(smallest, "component").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "smallest")
    return rows.join(classes, ["label", "embedding"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "id").alias("component_id"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with the number of its near duplicates and the smallest id of its group."""
    linked = link_vectors(read(spark, base_dir, "embeddings"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))

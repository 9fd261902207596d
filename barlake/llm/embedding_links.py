"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors whose cosine is at least t lie within a squared distance of 2 - 2t.  After a
fixed rotation they are cut into blocks of few dimensions.  The blocks' squared distances
add up to the whole, so in one block at least two such vectors stay within that block's
share.  Each block is range-joined on a grid over its first two dimensions, and the whole
vectors of those that meet are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import components, kept

MIN_COSINE = 0.98
BLOCK_DIMENSIONS = 8
#: Vectors of either side that one comparison holds; fuller cells are split into several.
TILE = 2048
#: Half of a cell's neighbours, itself first: of two cells, one visits the other.
_VISITS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


@lru_cache(maxsize=8)
def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def _blocks(dimensions: int) -> np.ndarray:
    """Where each block begins; a block has two dimensions at least, if there are as many."""
    return np.arange(0, max(1, dimensions - 1), BLOCK_DIMENSIONS)


def _rotated(vectors: np.ndarray) -> np.ndarray:
    return vectors @ _rotation(vectors.shape[1])


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one for each list of the same length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    vectors = flat.reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(budget: float):
    """Give each vector a row for every cell that it lives in or visits."""

    def place(batches):
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
            for dimensions in np.unique(sizes):
                rows = np.flatnonzero(sizes == dimensions)
                rotated = _rotated(_matrix(batch["embedding"].take(pa.array(rows))))
                starts = _blocks(dimensions)
                width = np.sqrt(budget / len(starts)) * (1 + 1e-6)
                for block, start in enumerate(starts):
                    cell = np.floor(rotated[:, start : start + 2] / width).astype(np.int64)
                    cell = np.pad(cell, ((0, 0), (0, 2 - cell.shape[1])))
                    for role, (x, y) in enumerate(((0, 0), *_VISITS)):
                        yield pa.RecordBatch.from_arrays(
                            [batch[c].take(pa.array(rows)) for c in ("vec_id", "copies", "label", "embedding")]
                            + [pa.array(np.full(len(rows), v), pa.int32()) for v in (dimensions, block)]
                            + [pa.array(cell[:, 0] + x), pa.array(cell[:, 1] + y), pa.array(np.full(len(rows), role), pa.int32())],
                            ["vec_id", "copies", "label", "embedding", "size", "block", "x", "y", "role"],
                        )

    return place


def _compare(min_cosine: float, budget: float):
    """Links between the residents (role 0) and the visitors of one cell."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        role = table["role"].to_numpy()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        home, visit = np.flatnonzero(role == 0), np.flatnonzero(role > 0)
        seen = np.empty((0, 2), np.int64)
        if len(home) and len(visit):
            vectors = _matrix(table["embedding"].chunk(0))
            u, v = np.nonzero(vectors[home] @ vectors[visit].T >= min_cosine)
            u, v = home[u], visit[v]
            fresh = (role[v] > 1) | (ids[u] < ids[v])
            u, v = u[fresh], v[fresh]
            rotated = _rotated(vectors)
            starts = _blocks(vectors.shape[1])
            first = np.full(len(u), -1)
            for i in range(0, len(u), 65536):
                part = slice(i, i + 65536)
                apart = np.add.reduceat((rotated[u[part]] - rotated[v[part]]) ** 2, starts, axis=1)
                first[part] = (apart <= budget / len(starts)).argmax(axis=1)
            own = first == table["block"][0].as_py()
            seen = np.stack((u[own], v[own]), axis=1)
        rows = np.unique(seen)
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, seen[:, 0], copies[seen[:, 1]])
        np.add.at(links, seen[:, 1], copies[seen[:, 0]])
        root = ids.copy()
        while len(seen):
            least = np.minimum(root[seen[:, 0]], root[seen[:, 1]])
            if (root[seen[:, 0]] == least).all() and (root[seen[:, 1]] == least).all():
                break
            np.minimum.at(root, seen[:, 0], least)
            np.minimum.at(root, seen[:, 1], least)
        return pa.table({"vec_id": ids[rows], "links": links[rows], "root": root[rows]})

    return compare


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Two vectors link when their labels are equal and not null and their cosine is at least
    ``min_cosine``.  Vectors that are null, empty, zero or hold a null or non-finite value
    link with nothing, nor do vectors of different lengths.  Equal vectors are compared as
    one and counted each.  Rows that share a vec_id count as separate vectors and share a
    component.  Cells fuller than :data:`TILE` are compared in tiles, and a task returns
    counts and a spanning set of links, so close groups cost no row per pair.
    """
    budget = 2 - 2 * min_cosine + 1e-9
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string"))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    classes = kept(
        rows.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    cell = ["label", "size", "block", "x", "y"]
    kind = classes.schema["embedding"].dataType.simpleString()
    placed = kept(classes.select("vec_id", "copies", "label", "embedding").mapInArrow(
        _place(budget), f"vec_id long, copies long, label string, embedding {kind}, size int, block int, x long, y long, role int"
    ))
    home = F.col("role") == 0
    full = placed.groupBy(cell).agg(
        F.ceil(F.count_if(home) / TILE).alias("homes"), F.ceil(F.count_if(~home) / TILE).alias("visits")
    ).where("homes > 0 and visits > 0")
    own = F.pmod(F.xxhash64("vec_id"), F.when(home, F.col("homes")).otherwise(F.col("visits")))
    others = F.explode(F.sequence(F.lit(0), F.when(home, F.col("visits")).otherwise(F.col("homes")) - 1))
    tiled = placed.join(full, cell).withColumn("own", own).withColumn("other", others)
    tiled = tiled.withColumn("i", F.when(home, F.col("own")).otherwise(F.col("other")))
    tiled = tiled.withColumn("j", F.when(home, F.col("other")).otherwise(F.col("own")))
    found = kept(
        tiled.select("vec_id", "copies", "embedding", "role", *cell, "i", "j").groupBy(*cell, "i", "j")
        .applyInArrow(_compare(min_cosine, budget), "vec_id long, links long, root long")
    )
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = classes.join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    classes = classes.select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    joined = rows.join(classes, ["label", "embedding"], "left")
    joined = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))

"""Near-duplicate embeddings by cosine similarity.

Spherical k-means assigns every vector to a cell. Vectors are compared in
blocks within their cell and, if they lie near its border, within the cells
beyond it. Copies of a vector are compared once and counted as often as they
occur. Blocks report link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstack.llm.staging import connected_components, lowest_reached, staged
from clickstack.tables import load

#: The cells are fitted to about this many vectors; every vector is then assigned.
SAMPLE = 16_384
#: Vectors a cell holds on average, and vectors in a block.
CELL_VECTORS, BLOCK_VECTORS = 2_000, 2_048


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision; safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Unit centres of cells; a cell that empties keeps its last centre."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]].copy()
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        lengths = np.linalg.norm(sums, axis=1)
        centres[lengths > 0] = sums[lengths > 0] / lengths[lengths > 0, None]
    return centres


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and a mask of the later cells whose border is within ``reach``.

    A pair that a border separates meets in the later one of its two cells.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    visits = near.max(axis=1, keepdims=True) - near <= reach * apart[home]
    return home, visits & (np.arange(len(centres)) > home[:, None])


def _assign(centres: np.ndarray, reach: float, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for k in range(0, len(ids), BLOCK_VECTORS):
                lists = batch.column(2).slice(k, BLOCK_VECTORS)
                vectors = unit(_matrix(lists, width))
                home, visits = cells_to_visit(vectors, centres, reach)
                row, cell = np.nonzero(visits)
                row, cell = np.concatenate((np.arange(len(home)), row)), np.concatenate((home, cell))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.astype(np.int32)), pa.array(np.arange(len(row)) >= len(home)), pa.array(ids[k:][row]), pa.array(copies[k:][row]), pa.array([vectors[r].tobytes() for r in row], pa.binary())],
                    ["cell", "guest", "id", "copies", "vector"],
                )

    return assign


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _compare(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = int(rows["i"].iloc[0]), int(rows["j"].iloc[0])
        rows = rows.sort_values("block", kind="stable")
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
        cut = int((rows["block"] == i).sum()) if i < j else 0
        alike = vectors[: cut or None] @ vectors[cut:].T >= least
        a, b = np.nonzero(np.triu(alike, 1) if i == j else alike)
        b += cut
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        out = pd.DataFrame({"id": ids, "n": n.astype(np.int64), "low": lowest_reached(a, b, ids)})
        return out[n > 0]

    return compare


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.95, reach: float | None = None) -> DataFrame:
    """Count each vector's links (cosine of ``least`` or more) and find its connected component.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept``, true for the row that stands for its component. Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing;
    shorter vectors count as filled up with zeros.

    ``reach`` is how far beyond its cell's border a vector is compared. Two
    linked vectors differ by at most ``sqrt(2 - 2 * least)``, so that value, the
    default, finds every pair.
    """
    reach = float(np.sqrt(2 - 2 * least)) if reach is None else reach
    vector = F.col("vector")
    sound = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.select("id", F.when(sound, vector).alias("vector")).withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))).withColumn("other", F.hash("vector"))
    classes = staged(rows.where("vector IS NOT NULL AND id IS NOT NULL").groupBy("key", "other").agg(F.min("id").alias("low"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    total, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    plain = rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return plain
    sample = classes.where(F.pmod(F.xxhash64("low"), F.lit(1 << 30)) < min(1.0, SAMPLE / total) * (1 << 30)).select("vector").toArrow()["vector"]
    sample = sample.combine_chunks() if len(sample) else classes.limit(1).select("vector").toArrow()["vector"].combine_chunks()
    centres = spherical_kmeans(unit(_matrix(sample, width)), max(1, min(total // CELL_VECTORS, len(sample) // 8)))

    placed = staged(classes.select("low", "copies", "vector").mapInArrow(_assign(centres, reach, width), "cell int, guest boolean, id long, copies long, vector binary"), "cells")
    sizes = placed.groupBy("cell").agg(*[F.ceil(F.sum(F.when(F.col("guest") == guest, 1).otherwise(0)) / BLOCK_VECTORS).cast("int").alias(name) for name, guest in (("homes", False), ("guests", True))])
    block = F.when(F.col("guest"), F.col("homes") + F.pmod(F.xxhash64("id"), F.col("guests"))).otherwise(F.pmod(F.xxhash64("id"), F.col("homes"))).cast("int")
    # A block of homes meets every block of its cell; a block of guests meets those of homes.
    partners = F.sequence(F.lit(0), F.when(F.col("guest"), F.col("homes") - 1).otherwise(F.col("homes") + F.col("guests") - 1))
    pairs = (
        placed.join(sizes, "cell").where("homes > 0").withColumn("block", block).withColumn("with", F.explode(partners))
        .select("cell", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"), "block", "id", "copies", "vector")
    )
    found = staged(pairs.groupBy("cell", "i", "j").applyInPandas(_compare(least), "id long, n long, low long"), "links")
    component = connected_components(found.where("id <> low"), "id", "low").select(F.col("node").alias("low"), "component_id")
    links = found.groupBy(F.col("id").alias("low")).agg(F.sum("n").alias("n"))
    known = classes.select("key", "other", "low", "copies").join(links, "low", "left").join(component, "low", "left")
    joined = rows.select("id", "key", "other").join(known, ["key", "other"], "left").withColumn("component_id", F.coalesce("component_id", "low", "id"))
    return joined.select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
        (F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return link_vectors(load(spark, tables, "embeddings"))

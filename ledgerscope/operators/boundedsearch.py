"""Exact nearest neighbours through a cell index, skipping the cells that cannot hold any.

Neighbouring cells form groups of about one tile, and every vector is first compared with its own group. Its
k-th distance there bounds how far away a neighbour can be. By the triangle inequality of angles, no vector of
a cell is nearer than the angle to the cell's centroid less the cell's radius, so a group whose cells are all
beyond the bound is left out. The others are searched, and the result is that of comparing everything with
everything. A vector is copied once per group at most, however many cells are within its bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.vectorsearch import (TILE_ROWS, TOP_K, IvfIndex, _cell_counts, _unit_rows, _vector_key,
                                                row_chunks, tiled_search)
from ledgerscope.sources.sinks import checkpoint_root

#: Angles of nearly equal vectors are only exact to about 1e-8.
SLACK = 1e-6


def angles(vectors: pd.Series, centroids: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit_rows(vectors) @ centroids.T, -1.0, 1.0))


def cell_radii(index: IvfIndex) -> np.ndarray:
    """The greatest angle between each cell's centroid and its vectors."""
    centroids = index.centroids

    def measure(batches):
        for rows in row_chunks(batches):
            own = angles(rows["embed"], centroids)[np.arange(len(rows)), rows["cell"]]
            yield pd.DataFrame({"cell": rows["cell"], "radius": own}).groupby("cell", as_index=False).max()

    radii = np.zeros(len(centroids))
    # One row per cell.
    for row in index.vectors.select("cell", "embed").mapInPandas(measure, "cell long, radius double").groupBy("cell").agg(F.max("radius")).collect():
        radii[row[0]] = row[1]
    return radii


def cell_groups(centroids: np.ndarray, sizes: dict[int, int], group_rows: int) -> np.ndarray:
    """The group of each cell. Cells are taken from one to the most similar one left; a group ends before it
    has more than `group_rows` vectors, so only a cell larger than that makes a larger group."""
    likeness = centroids @ centroids.T
    groups = np.zeros(len(centroids), dtype=np.int64)
    cell = group = rows = 0
    for _ in centroids:
        size = sizes.get(cell, 0)
        if rows and rows + size > group_rows:
            group, rows = group + 1, 0
        groups[cell] = group
        rows += size
        likeness[:, cell] = -np.inf
        cell = int(np.argmax(likeness[cell]))
    return groups


def groups_in_reach(queries: DataFrame, centroids: np.ndarray, radii: np.ndarray, groups: np.ndarray) -> DataFrame:
    """For each of `queries` (address, embed, cell: its group, farthest) the other groups that may hold a nearer vector."""
    order = np.argsort(groups, kind="stable")
    starts = np.searchsorted(groups[order], np.arange(groups.max() + 1))

    def probe(batches):
        for rows in row_chunks(batches):
            nearest = np.maximum(0, angles(rows["embed"], centroids) - radii - SLACK)
            near = 1 - np.cos(nearest) <= rows["farthest"].to_numpy()[:, None] + 1e-12
            near = np.logical_or.reduceat(near[:, order], starts, axis=1)
            near[np.arange(len(rows)), rows["cell"]] = False
            yield pd.DataFrame({"address": rows["address"], "cells": [np.flatnonzero(r) for r in near]})

    return queries.mapInPandas(probe, "address string, cells array<long>")


def nearest_others(index: IvfIndex, top_k: int = TOP_K, tile_rows: int = TILE_ROWS) -> DataFrame:
    """address, neighbor_address, distance, rank: the `top_k` nearest other contracts of every indexed one.

    Equal vectors are searched for once, and only the lowest addresses of equal vectors can be neighbours.
    """
    checkpoint_root(index.vectors.sparkSession)
    named = index.vectors.select("address", "embed", "cell", _vector_key()).checkpoint(eager=True)
    groups = cell_groups(index.centroids, _cell_counts(named), tile_rows)
    group = F.element_at(F.lit(groups.tolist()), (F.col("cell") + 1).cast("int")).cast("long").alias("cell")
    wanted = top_k + 1
    order = Window.partitionBy("vector").orderBy("address")
    base = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted).select("address", "embed", group)
    queries = (named.groupBy(F.col("vector").alias("address")).agg(F.first("embed").alias("embed"), F.min("cell").alias("cell"))
               .select("address", "embed", group))
    own = tiled_search(queries, base, wanted, tile_rows).drop("rank").checkpoint(eager=True)
    reach = own.groupBy("address").agg(F.when(F.count("*") == wanted, F.max("distance")).otherwise(2.0).alias("farthest"))
    bounded = queries.join(reach, "address").select("address", "embed", "cell", "farthest")
    # Kept without the vectors, which are joined again only where they are compared.
    near = groups_in_reach(bounded, index.centroids, cell_radii(index), groups).checkpoint(eager=True)
    probes = queries.drop("cell").join(near, "address").select("address", "embed", F.explode("cells").alias("cell"))
    others = tiled_search(probes, base, wanted, tile_rows).drop("rank")
    nearest = Window.partitionBy("address").orderBy("distance", "neighbor_address")
    best = (own.unionByName(others).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= wanted)
            .select(F.col("address").alias("vector"), "neighbor_address", "distance"))
    found = named.select("address", "vector").join(best, "vector").where("address != neighbor_address")
    return (found.withColumn("rank", F.row_number().over(nearest).cast("long")).where(F.col("rank") <= top_k)
            .select("address", "neighbor_address", "distance", "rank"))

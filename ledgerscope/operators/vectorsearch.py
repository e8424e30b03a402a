"""Nearest-neighbour search over contract vectors by cosine distance (``1 - cos``).

Search is a blocked join: queries and base vectors are cut into tiles of at most
``tile_rows`` rows per cell, every query tile meets every base tile of the cells it
probes (rows dealt and sorted by (cell, base block, query block)), and each meeting computes
matrix products in NumPy and keeps only its ``top_k`` best rows per query. A final
per-query ``row_number() <= top_k`` (a partial top-k before its shuffle) merges the
tiles. No pair of vectors is ever materialised as a row, and no task holds more than
one base tile and a batch of queries, whatever the size of a cell.

Exact search is the single-cell case. The inverted-file index clusters the base by
cosine k-means into about sqrt(N) cells; a query then probes only its ``n_probe`` most
similar cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.ranking import distinct_at_least

EMBED_DIM = 768
TOP_K = 5
TILE_ROWS = 8192
# Rows of a query tile and of a base tile multiplied at once: bounds the copied vectors to
# 14 MiB and the distance block to 4 MiB. Workers also return vectors CHUNK_ROWS at a time.
CHUNK_ROWS = 256
BASE_ROWS = 2048
# Distances are rounded to this many decimals before ranking, so that equal vectors
# tie exactly and ties fall to the smaller neighbour address.
DIST_DECIMALS = 12
TILE_KEYS = ["cell", "sub", "qblk"]
SEARCH_SCHEMA = "address string, neighbor_address string, distance double"


def base_vectors(embeddings: DataFrame, dim: int = EMBED_DIM) -> DataFrame:
    """One vector per lower-cased address: non-NULL, exactly ``dim`` non-NULL finite values,
    not all zero. Repeated rows of an address are identical; the smallest is kept."""
    e = F.col("embed")
    ok = (e.isNotNull() & (F.size(e) == dim)
          & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
          & (F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x * x) > 0))
    return (embeddings.where(ok)
            .groupBy(F.lower(F.col("address")).alias("address"))
            .agg(F.min("embed").alias("embed")))


def _unit_rows(vectors: pd.Series) -> np.ndarray:
    m = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    m /= norms
    return m


def row_chunks(batches: Iterable[pd.DataFrame], chunk_rows: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, at most ``chunk_rows`` at a time."""
    for pdf in batches:
        for start in range(0, len(pdf), chunk_rows):
            yield pdf.iloc[start:start + chunk_rows]


def _keep_nearest(q: np.ndarray, b: np.ndarray, places: np.ndarray, best: np.ndarray, best_places: np.ndarray) -> None:
    """Merge the rows of ``b`` into the nearest found so far of each row of ``q``, in place; ties to the smaller place."""
    dist = q @ b.T
    np.subtract(1.0, dist, out=dist)
    np.round(dist, DIST_DECIMALS, out=dist)
    k = min(best.shape[1], dist.shape[1])
    limit = np.minimum(np.partition(dist, k - 1, axis=1)[:, k - 1], best[:, -1])
    for i in range(len(q)):
        cand = np.flatnonzero(dist[i] <= limit[i])
        d = np.concatenate([best[i], dist[i, cand]])
        p = np.concatenate([best_places[i], places[cand]])
        order = np.lexsort((p, d))[:best.shape[1]]
        best[i], best_places[i] = d[order], p[order]


def _tile_topk(top_k: int, chunk_rows: int = CHUNK_ROWS, base_rows: int = BASE_ROWS):
    def topk(qdf: pd.DataFrame, bdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or bdf.empty:
            # A tile may be empty. Text columns need a text type even without rows.
            return pd.DataFrame({"address": [], "neighbor_address": [], "distance": []}, dtype=object)
        names = bdf["neighbor_address"].to_numpy(dtype=object)
        by_name = np.argsort(names, kind="stable")
        places = np.empty(len(names), dtype=np.int64)
        places[by_name] = np.arange(len(names))
        best = np.full((len(qdf), top_k), np.inf)
        best_places = np.full((len(qdf), top_k), len(names))
        for first in range(0, len(bdf), base_rows):
            b = _unit_rows(bdf["nembed"].iloc[first:first + base_rows])
            for start in range(0, len(qdf), chunk_rows):
                part = slice(start, start + chunk_rows)
                _keep_nearest(_unit_rows(qdf["embed"].iloc[part]), b, places[first:first + base_rows], best[part], best_places[part])
        query, column = np.nonzero(best_places < len(names))
        return pd.DataFrame({"address": qdf["address"].to_numpy(dtype=object)[query],
                             "neighbor_address": names[by_name[best_places[query, column]]],
                             "distance": best[query, column]})
    return topk


def _search_tiles(top_k: int, chunk_rows: int = CHUNK_ROWS):
    """Search rows sorted by TILE_KEYS with the base rows of a key before its queries.

    Only the base tile is kept; the queries are compared as they come in.
    """
    topk = _tile_topk(top_k, chunk_rows)

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, tile = None, []
        for rows in batches:
            keys = rows[TILE_KEYS].to_numpy()
            ends = [*(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(rows)]
            for start, end in zip([0, *ends], ends):
                if start == end:
                    continue
                if current != (key := tuple(keys[start])):
                    current, tile = key, []
                part = rows.iloc[start:end]
                asked = part["asked"].to_numpy(dtype=bool)
                if not asked.all():
                    tile.append(part.loc[~asked, ["address", "embed"]].set_axis(["neighbor_address", "nembed"], axis=1))
                if asked.any() and tile:
                    tile = [pd.concat(tile)]
                    yield topk(part[asked], tile[0])
    return search


def _cell_counts(df: DataFrame) -> dict[int, int]:
    """Rows per cell, collected: one small row per cell of the index."""
    return {int(r["cell"]): int(r["n"]) for r in
            df.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}


def tiled_search(queries: DataFrame, base: DataFrame, top_k: int = TOP_K,
                 tile_rows: int = TILE_ROWS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Top-k base rows per query within shared cells.

    ``queries``: address, embed, cell (a query probing several cells has one row per cell).
    ``base``: address, embed, cell. Returns address, neighbor_address, distance, rank.
    Each cell is cut into ``ceil(rows / tile_rows)`` base and query blocks; base rows are
    copied once per query block of their cell and queries once per base block.
    """
    spark = base.sparkSession
    nb_of = {c: -(-n // tile_rows) for c, n in _cell_counts(base).items()}
    nq_of = {c: -(-n // tile_rows) for c, n in _cell_counts(queries).items()}
    cells = sorted(set(nb_of) & set(nq_of))
    if not cells:
        return spark.createDataFrame([], SEARCH_SCHEMA + ", rank long")
    if len(cells) == 1:
        c = cells[0]
        b = base.where(F.col("cell") == c).withColumns({"nb": F.lit(nb_of[c]), "nq": F.lit(nq_of[c])})
        q = queries.where(F.col("cell") == c).withColumns({"nb": F.lit(nb_of[c]), "nq": F.lit(nq_of[c])})
    else:
        # One row per cell: bounded by the cell count of the index.
        plan = F.broadcast(spark.createDataFrame([(c, nb_of[c], nq_of[c]) for c in cells],
                                                 "cell long, nb int, nq int"))
        b = base.join(plan, "cell")
        q = queries.join(plan, "cell")
    b = b.select("cell", F.pmod(F.xxhash64("address"), F.col("nb")).cast("int").alias("sub"),
                 F.explode(F.sequence(F.lit(0), F.col("nq") - 1)).alias("qblk"),
                 F.lit(False).alias("asked"), "address", "embed")
    q = q.select("cell", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("sub"),
                 F.pmod(F.xxhash64("address"), F.col("nq")).cast("int").alias("qblk"),
                 F.lit(True).alias("asked"), "address", "embed")
    hits = (b.unionByName(q).repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "asked")
            .mapInPandas(_search_tiles(top_k, chunk_rows), SEARCH_SCHEMA))
    w = Window.partitionBy("address").orderBy(F.col("distance").asc(),
                                              F.col("neighbor_address").asc())
    return (hits.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= top_k))


def _vector_key() -> Column:
    """128 hash bits of ``embed``: equal vectors have equal keys."""
    return F.concat(F.hex(F.xxhash64("embed")), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "embed"))).alias("vector")


def vector_search(base: DataFrame, queries: DataFrame | None = None, top_k: int = TOP_K,
                  exclude_self: bool = False, tile_rows: int = TILE_ROWS,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exact search: the ``top_k`` nearest base rows per query (itself included unless
    ``exclude_self``). Both inputs hold address and embed (see ``base_vectors``).

    Only distinct vectors are compared. Equal queries share their neighbours, and of equal
    base vectors just the lowest addresses can be among them, so a vector that very many
    contracts have in common costs as much as any other. A query's own row takes one of
    ``top_k + 1`` places at most and is dropped afterwards.
    """
    wanted = top_k + int(exclude_self)
    one = F.lit(0).cast("long").alias("cell")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("address"))
    lowest = (base.select("address", "embed", _vector_key()).withColumn("place", place)
              .where(F.col("place") <= wanted).select("address", "embed", one))
    asked = (base if queries is None else queries).select("address", "embed", _vector_key())
    distinct = asked.groupBy("vector").agg(F.first("embed").alias("embed"))
    hits = tiled_search(distinct.select(F.col("vector").alias("address"), "embed", one), lowest, wanted,
                        tile_rows, chunk_rows).withColumnRenamed("address", "vector")
    found = asked.select("address", "vector").join(hits, "vector").drop("vector")
    if not exclude_self:
        return found
    order = Window.partitionBy("address").orderBy("rank")
    return (found.where("address != neighbor_address").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top_k))


@dataclass
class IvfIndex:
    """Cell centroids (unit rows, cell id = row index) and the base with its cell."""

    centroids: np.ndarray
    vectors: DataFrame

    @property
    def n_cells(self) -> int:
        return int(self.centroids.shape[0])


def _ranked_cells(vectors: pd.Series, centroids: np.ndarray, n: int) -> np.ndarray:
    """Per row, the ``n`` cells of highest cosine similarity; ties to the smaller cell."""
    sims = np.round(_unit_rows(vectors) @ centroids.T, DIST_DECIMALS)
    # A stable sort keeps the smaller cell first among equal similarities.
    return np.argsort(-sims, axis=1, kind="stable")[:, :n]


def assign_cells(df: DataFrame, centroids: np.ndarray, n_probe: int = 1) -> DataFrame:
    """``df`` (address, embed) with one row per probed cell (``n_probe`` most similar).

    A worker returns each vector once, with the list of its cells, so what it holds does
    not depend on ``n_probe``.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(centroids)
    n = max(1, min(n_probe, centroids.shape[0]))

    def probe(batches):
        for part in row_chunks(batches):
            yield part.assign(cells=list(_ranked_cells(part["embed"], bc.value, n)))

    return (df.select("address", "embed")
            .mapInPandas(probe, "address string, embed array<double>, cells array<bigint>")
            .select("address", "embed", F.explode("cells").alias("cell")))


def vector_index(base: DataFrame, n_cells: int | None = None, seed: int = 42,
                 max_iter: int = 20) -> IvfIndex:
    """Cluster the base by cosine k-means into ``n_cells`` cells (default about sqrt(N)).

    The cell count is reduced to the number of distinct vectors. Centroids are
    normalised; each base vector goes to its most similar centroid.
    """
    n = base.count()
    if n == 0:
        return IvfIndex(np.zeros((1, EMBED_DIM)), base.select("address", "embed", F.lit(0).cast("long").alias("cell")))
    want = n_cells or max(1, int(round(math.sqrt(n))))
    distinct = distinct_at_least(base.select("embed"), want)
    k = max(1, min(want, distinct))
    if k == 1:
        first = np.asarray(base.select("embed").first()["embed"], dtype=np.float64)
        cents = first[None, :]
    else:
        km = KMeans(k=k, seed=seed, maxIter=max_iter, distanceMeasure="cosine",
                    featuresCol="features")
        model = km.fit(base.select(array_to_vector("embed").alias("features")))
        cents = np.stack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    cents = _unit_rows(list(cents))
    return IvfIndex(cents, assign_cells(base, cents, 1))


def ivf_vector_search(index: IvfIndex, queries: DataFrame, n_probe: int, top_k: int = TOP_K,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Approximate search: exact search restricted to the ``n_probe`` most similar cells."""
    probed = assign_cells(queries, index.centroids, n_probe)
    return tiled_search(probed, index.vectors.select("address", "embed", "cell"), top_k, tile_rows)


def probe_counts(n_cells: int) -> list[int]:
    """1, 2, 4, ... below ``n_cells``, then ``n_cells`` itself."""
    out, p = [], 1
    while p < n_cells:
        out.append(p)
        p *= 2
    out.append(n_cells)
    return out


def ivf_recall(index: IvfIndex, queries: DataFrame, exact: DataFrame, top_k: int = TOP_K) -> DataFrame:
    """Mean share of the exact top-k that the index search finds, per probe count.

    An exact neighbour is found with ``p`` probes exactly when its cell is among the query's
    ``p`` most similar ones, so one pass over the exact result gives all probe counts.
    """
    centroids = queries.sparkSession.sparkContext.broadcast(index.centroids)
    cells = index.vectors.select(F.col("address").alias("neighbor_address"), "cell")
    found_in = exact.join(cells, "neighbor_address").groupBy("address").agg(F.collect_list("cell").alias("cells"))

    def probes_needed(batches):
        for part in row_chunks(batches):
            place = np.argsort(_ranked_cells(part["embed"], centroids.value, len(centroids.value)), axis=1)
            yield pd.DataFrame({"probes": np.concatenate([p[c] + 1 for p, c in zip(place, part["cells"])])})

    needed = queries.join(found_in, "address").select("embed", "cells").mapInPandas(probes_needed, "probes long")
    asked = F.lit(float(top_k * queries.count()))
    recalls = [F.struct(F.lit(p).cast("long").alias("n_probe"),
                        F.try_divide(F.count_if(F.col("probes") <= p), asked).alias("recall"))
               for p in probe_counts(index.n_cells)]
    return needed.agg(F.array(*recalls).alias("recalls")).select(F.inline("recalls"))


def similar_contracts(base: DataFrame, query_limit: int | None = 1000, top_k: int = TOP_K,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``top_k`` most similar other contracts for the ``query_limit`` lowest addresses
    (every address when ``query_limit`` is None)."""
    queries = None if query_limit is None else base.orderBy("address").limit(query_limit)
    hits = vector_search(base, queries, top_k, exclude_self=True, tile_rows=tile_rows)
    return hits.select("address", "neighbor_address", "distance")

"""Approximate the mean Euclidean silhouette (Rousseeuw, 1987) with a guaranteed error bound.

The exact metric requires all pairwise distances, and MLlib's optimization only applies to squared distances, which
give quite different results. This module splits each cluster into cells and summarizes each cell by the moments of
all its members. The moments give lower and upper bounds on a company's mean distance to a cluster, and therefore on
the silhouette. The cells that contribute the most error are split until the bounds converge; a cell of identical
feature vectors contributes none. The number of cells adapts to the data, and cells are never collected to the driver.
"""

import logging
import math
from collections.abc import Callable
from functools import reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.figures import COMPANY_FEATURES
from ledgerloom.functions import geometry
from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import keeps_only_its_result, materialize

logger = logging.getLogger(__name__)

TOLERANCE = 0.02
# Target block size: a task compares roughly this many companies with this many cells.
BLOCK_ROWS = 50_000

_CLUSTER_KEY = ["k", "cluster"]
_CELL_KEY = [*_CLUSTER_KEY, "cell"]
# Each row holds either partial bounds on a company's mean distance to a cluster or a cell's error contribution.
_DISTANCE_BOUNDS_SCHEMA = "k int, cluster int, symbol string, is_own boolean, piece int, low double, high double, cell long, error double"
# Split a cell if its error is at least this fraction of the mean cell error in its cluster.
_SPLIT_ERROR_RATIO = 0.5
# Split at the mean of enough highest-variance features to close the gap, assuming each shrinks it by this factor.
_GAIN_PER_FEATURE = 1.3
_MAX_SPLIT_FEATURES = 4
# Tiles are hash-partitioned. Extra partitions reduce stragglers caused by several tiles landing in one task.
_TASKS_PER_BLOCK = 3
# Distances below this are floating-point noise between identical feature vectors.
_ZERO_DISTANCE = 1e-6


@keeps_only_its_result
def silhouettes(
    members: DataFrame, tolerance: float = TOLERANCE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each cluster's size (``companies``), its mean ``silhouette`` and the ``overall_silhouette``.

    Both scores are within ``tolerance`` of the exact values for any input. ``members`` should be materialized and
    must contain ``symbol``, ``cluster``, the features and ``k``, which distinguishes clusterings evaluated together.
    Singleton clusters score 0, and the silhouette is null for a clustering with only one cluster.
    """
    points = members.select(
        *_CLUSTER_KEY, "symbol", *COMPANY_FEATURES, expr("0L AS cell")
    )
    converged = []
    cells_to_split = _cell_centroids(points)
    n_features = _MAX_SPLIT_FEATURES
    while True:
        points = materialize(_split_cells(points, cells_to_split, n_features), "placed")
        centroids = _cell_centroids(points)
        distances = materialize(
            _compute_distance_bounds(points, centroids, block_rows), "distances"
        )
        bounds = materialize(_cluster_bounds(distances), "silhouettes")
        unconverged = bounds.where(f"high - low > {2 * tolerance}")
        unconverged_ks, max_gap = unconverged.selectExpr(
            "collect_set(k)", "max(high - low)"
        ).first()
        converged.append(bounds.where(~col("k").isin(unconverged_ks)))
        if not unconverged_ks:
            break
        points = points.where(col("k").isin(unconverged_ks))
        cells_to_split = materialize(
            centroids.join(_select_cells_to_split(distances), _CELL_KEY, "semi"),
            "worst-cells",
        )
        n_features = sum(
            max_gap > 2 * tolerance * _GAIN_PER_FEATURE**n
            for n in range(_MAX_SPLIT_FEATURES)
        )

    # The estimate is usually much more accurate than the bounds, so clamp it only enough to guarantee the tolerance.
    silhouette = f"least(greatest(estimate, high - {tolerance}D), low + {tolerance}D) AS silhouette"
    overall = "sum(companies * silhouette) OVER (PARTITION BY k) / sum(companies) OVER (PARTITION BY k)"
    clusters = reduce(DataFrame.union, converged).selectExpr(
        *_CLUSTER_KEY, "companies", silhouette
    )
    return clusters.withColumn("overall_silhouette", expr(overall))


def _cell_centroids(points: DataFrame) -> DataFrame:
    """Return each cell's ``size``, feature means and ``widest_<n>``, a bitmask of its n highest-variance features."""
    variances = ", ".join(
        f"struct(-var_pop({name}), {i} AS place)"
        for i, name in enumerate(COMPANY_FEATURES)
    )
    aggs = [
        "count(*) AS size",
        *(f"avg({name}) AS mean_{name}" for name in COMPANY_FEATURES),
        f"sort_array(array({variances})).place AS places",
    ]
    bits = [f"shiftleft(1, places[{rank}])" for rank in range(_MAX_SPLIT_FEATURES)]
    masks = {
        f"widest_{n}": expr(" | ".join(bits[:n]))
        for n in range(1, _MAX_SPLIT_FEATURES + 1)
    }
    return materialize(
        points.groupBy(_CELL_KEY)
        .agg(*map(expr, aggs))
        .withColumns(masks)
        .drop("places"),
        "centres",
    )


def _split_cells(points: DataFrame, centroids: DataFrame, n_features: int) -> DataFrame:
    above_mean_mask = " | ".join(
        f"if({name} > mean_{name}, {1 << i}, 0)"
        for i, name in enumerate(COMPANY_FEATURES)
    )
    cell_id = expr(
        f"if(widest_1 IS NULL, cell, xxhash64(cell, ({above_mean_mask}) & widest_{n_features}))"
    )
    return (
        join_lookup(points, centroids, _CELL_KEY)
        .withColumn("cell", cell_id)
        .select(points.columns)
    )


def _select_cells_to_split(distances: DataFrame) -> DataFrame:
    errors = (
        distances.where("error IS NOT NULL")
        .groupBy(_CELL_KEY)
        .agg(F.sum("error").alias("error"))
    )
    mean_errors = errors.groupBy(_CLUSTER_KEY).agg(avg("error").alias("usual"))
    return errors.join(mean_errors, _CLUSTER_KEY).where(
        col("error") >= _SPLIT_ERROR_RATIO * col("usual")
    )


def _cell_statistics(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each cell's moments for :class:`geometry.Cells`, plus its cluster's ``companies`` and ``n_cells``."""
    offsets = [f"{name} - mean_{name} AS {name}" for name in COMPANY_FEATURES]
    means = [f"mean_{name}" for name in COMPANY_FEATURES]
    products = (
        f"sum({x} * {y})" for x, y in combinations_with_replacement(COMPANY_FEATURES, 2)
    )
    moments = [
        "count(*) AS size",
        f"array({', '.join(f'max({mean})' for mean in means)}) AS means",
        f"array({', '.join(products)}) AS products",
        f"array({', '.join(f'avg(square * {name})' for name in COMPANY_FEATURES)}) AS skews",
        "var_pop(square) AS spreads",
        "sqrt(max(square)) AS radii",
    ]
    centred = join_lookup(points, centroids, _CELL_KEY, "inner").selectExpr(
        *_CELL_KEY, *means, *offsets
    )
    squared_norm = expr(" + ".join(f"{name} * {name}" for name in COMPANY_FEATURES))
    clusters = centroids.groupBy(_CLUSTER_KEY).agg(
        F.sum("size").alias("companies"), F.count("*").alias("n_cells")
    )
    cells = (
        centred.withColumn("square", squared_norm)
        .groupBy(_CELL_KEY)
        .agg(*map(expr, moments))
    )
    return materialize(cells.join(clusters, _CLUSTER_KEY), "cells")


def _cluster_bounds(distances: DataFrame) -> DataFrame:
    """Return ``low`` and ``high`` bounds on each cluster's silhouette, and an ``estimate`` between them."""

    def mean_silhouette_sql(own: str, other: str) -> str:
        return f"""
            avg(CASE WHEN other_low IS NULL THEN NULL
                     WHEN own_low IS NULL OR greatest({own}, {other}) < {_ZERO_DISTANCE} THEN 0
                     ELSE ({other} - {own}) / greatest({own}, {other}) END)"""

    min_distances = (
        expr(f"min(if(is_own = {side == 'own'}, {bound}, NULL)) AS {side}_{bound}")
        for side, bound in product(("own", "other"), ("low", "high"))
    )
    partials = (
        distances.where("piece IS NOT NULL")
        .repartition("symbol")
        .groupBy(*_CLUSTER_KEY, "symbol", "is_own", "piece")
    )
    mean_distances = partials.agg(
        F.sum("low").alias("low"), F.sum("high").alias("high")
    )
    # The true mean distance tends to be closer to the upper bound.
    own, other = (
        f"(0.25D * {side}_low + 0.75D * {side}_high)" for side in ("own", "other")
    )
    return (
        mean_distances.groupBy(*_CLUSTER_KEY, "symbol")
        .agg(*min_distances)
        .groupBy(_CLUSTER_KEY)
        .agg(
            F.count("*").alias("companies"),
            expr(mean_silhouette_sql("own_high", "other_low")).alias("low"),
            expr(mean_silhouette_sql("own_low", "other_high")).alias("high"),
            expr(mean_silhouette_sql(own, other)).alias("estimate"),
        )
    )


def _compute_distance_bounds(
    points: DataFrame, centroids: DataFrame, block_rows: int
) -> DataFrame:
    """Compute distance bounds per tile (company block x cell block). Large clusters span several cell blocks."""
    counts_by_k = centroids.groupBy("k").agg(
        F.sum("size").alias("companies"), F.count("*").alias("cells")
    )
    n_companies, n_cells = (
        count or 1
        for count in counts_by_k.select(F.max("companies"), F.max("cells")).first()
    )
    logger.info("Measuring %d companies against %d cells", n_companies, n_cells)
    n_company_blocks = max(
        math.ceil(n_companies / block_rows),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    n_cell_blocks = math.ceil(n_cells / block_rows)
    n_partitions = (
        max(n_company_blocks, _TASKS_PER_BLOCK * n_companies // BLOCK_ROWS)
        * n_cell_blocks
    )

    def group_by_tile(
        df: DataFrame, company_block: str, cell_block: str
    ) -> GroupedData:
        tile_key = ["k", "company_block", "cell_block"]
        tiled = df.selectExpr(
            "*", f"{company_block} AS company_block", f"{cell_block} AS cell_block"
        )
        return tiled.repartition(n_partitions, *tile_key).groupBy(tile_key)

    cell_block = f"int(pmod(hash(cluster) + pmod(cell, ceil(n_cells / {block_rows})), {n_cell_blocks}))"
    left = group_by_tile(
        points,
        f"pmod(hash(symbol), {n_company_blocks})",
        f"explode(sequence(0, {n_cell_blocks - 1}))",
    )
    right = group_by_tile(
        _cell_statistics(points, centroids),
        f"explode(sequence(0, {n_company_blocks - 1}))",
        cell_block,
    )
    return left.cogroup(right).applyInArrow(
        _make_tile_evaluator(block_rows), _DISTANCE_BOUNDS_SCHEMA
    )


def _make_tile_evaluator(block_rows: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile Arrow UDF. Of the other clusters fully within a tile, only the nearest needs to be emitted."""
    schema = to_arrow_schema(StructType.fromDDL(_DISTANCE_BOUNDS_SCHEMA))
    features = COMPANY_FEATURES

    def evaluate_tile(companies: pa.Table, cell_stats: pa.Table) -> pa.Table:
        if not companies or not cell_stats:
            return schema.empty_table()
        cell_stats = cell_stats.sort_by("cluster")
        means, products, skews = (
            pc.list_flatten(cell_stats[name]).to_numpy().reshape(len(cell_stats), -1)
            for name in ("means", "products", "skews")
        )
        covariances = np.empty((len(cell_stats), len(features), len(features)))
        i, j = np.triu_indices(len(features))
        covariances[:, i, j] = covariances[:, j, i] = (
            products / cell_stats["size"].to_numpy()[:, None]
        )
        cells = geometry.Cells(
            means,
            covariances,
            skews,
            *(
                cell_stats[name].to_numpy()
                for name in ("spreads", "radii", "size", "cluster", "companies")
            ),
            cell_stats["n_cells"].to_numpy() > block_rows,
        )
        points = np.column_stack(companies.select(features).columns)
        indices, partials, errors = geometry.distance_bound_contributions(
            points, companies["cluster"].to_numpy(), cells
        )
        bounds = pa.table(
            {name: companies[name].take(indices) for name in ("k", "cluster", "symbol")}
            | partials
        )
        cell_errors = cell_stats.select(["k", "cluster", "cell"]).append_column(
            "error", pa.array(errors)
        )
        return pa.concat_tables(
            [schema.empty_table(), bounds, cell_errors], promote_options="permissive"
        )

    return evaluate_tile

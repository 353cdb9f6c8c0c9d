"""Approximate nearest-neighbour search over entity description vectors, using a k-means tree fitted on all vectors.

For n entities the tree has about sqrt(n) leaf cells. Each level splits the cells of the level above, so the tree grows
deeper with more entities, while a task never holds more than one cell's centroids. Each entity is compared with the
members of nearby cells. The number of cells it probes adapts to its distances to the centroids: few inside a tight
cluster, and many when no cell is clearly closest. Small cells are grouped into buckets, and a query vector is shuffled
to each bucket only once, however many of the bucket's cells it probes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from namebridge.operators.skew import join_skewed, top_n_per_group
from namebridge.operators.vectors import (
    TextEncoder,
    pack_matrix,
    unpack_matrix,
    pack_vector,
    normalize_rows,
)
from namebridge.scratch import checkpointed, lookup_table, measured
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of child cells per parent cell.
FAN_OUT = 256
# A task compares about this many queries with about this many members at a time, regardless of cell size.
BLOCK_SIZE = 2048

_BLOCKS_PER_BUNDLE = 4
_BLOCKS_PER_BUNDLE_OF_TEXTS = 16
_KMEANS_ITERATIONS = 2
# An entity's region is the set of its nearest cells that together hold this multiple of the requested neighbour count.
_REGION_FACTOR = 4
_CENTROIDS_SCHEMA = "cell bigint, child bigint, direction binary, members bigint"
_NEIGHBOURS_SCHEMA = "qid string, neighbour string, cosine double"
# Upper bound on the floating-point difference between two computations of the same distance.
_ROUNDING_TOLERANCE = 1e-6

# Decodes a column of packed directions into a matrix of unit vectors.
_UnpackFn = Callable[[pa.Array], np.ndarray]


def find_nearest_entities(
    vectors: DataFrame,
    count: int = 5,
    reach: float = 1.3,
    block: int = BLOCK_SIZE,
    fan_out: int = FAN_OUT,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Return ``count`` neighbours, with rank (``place``) and exact ``cosine``, for each non-zero (qid, vector).

    Each entity probes all cells within ``reach`` times the distance to the farthest cell of its region. Many entities
    may share a description. Only ``count + 1`` representatives of such duplicates enter the search, which is enough to
    fill any entity's neighbour list, including their own. The other duplicates get the representatives as neighbours.

    If given the ``encoder`` that produced the vectors and packed their texts as ``meaning``, only those texts are
    checkpointed and shuffled, and tasks recompute the vectors. A table with one row per entity is never broadcast.
    """
    has_direction = ((array_min("vector") != 0) | (array_max("vector") != 0)).alias(
        "has_direction"
    )
    digest = struct(*[xxhash64(lit(seed), "vector") for seed in range(2)]).alias(
        "digest"
    )
    direction = (col("meaning") if encoder else pack_vector("vector")).alias(
        "direction"
    )
    unpack = encoder.unpacker() if encoder else _unpack_vectors
    points = checkpointed(
        vectors.select("qid", direction, digest, has_direction)
    ).where("has_direction")
    representatives, stats = measured(
        top_n_per_group(points.select("qid", "digest"), ["digest"], ["qid"], count + 1)
    )
    # Force a sort-merge join: Spark estimates these tables' sizes from the description files, and would broadcast
    # them even though they are a hundred times larger.
    representatives = representatives.hint("merge")
    exact_matches = representatives.where(col("place") <= count).withColumnRenamed(
        "qid", "neighbour"
    )
    duplicates = join_skewed(
        points.select("qid", "digest").join(representatives, "qid", "left_anti"),
        exact_matches,
        "digest",
    )
    result = duplicates.select("qid", "place", "neighbour", lit(1.0).alias("cosine"))
    if stats["rows"] < 2:
        return result

    directions = checkpointed(
        points.join(representatives, "qid", "left_semi").select("qid", "direction")
    )

    def with_directions(assignments: DataFrame) -> DataFrame:
        return directions.hint("merge").join(assignments, "qid")

    members = directions.withColumn("cell", lit(0).cast("bigint"))
    probes = members.select("qid", "cell")
    region = _REGION_FACTOR * (count + 1)
    num_cells = math.sqrt(stats["rows"])
    num_levels = math.ceil(math.log(num_cells, fan_out))
    for level in range(1, num_levels + 1):
        centroids = _split_cells(
            members, math.ceil(num_cells ** (1 / num_levels)), block, unpack
        )
        assign = partial(_assign_to_centroids, region=region)
        schema = "qid string, cell bigint, bound double"
        assigned = checkpointed(
            _apply_tiled_kernel(members, centroids, block, unpack, assign, schema)
        )
        searchers = with_directions(
            probes.join(assigned.drop("cell").hint("merge"), "qid")
        )
        members = with_directions(assigned.drop("bound"))
        probes = _select_probe_cells(searchers, centroids, block, unpack, region, reach)
        if level < num_levels:
            # The next level's bound comes from the entity's assigned cell, so that cell must always be probed.
            probes = checkpointed(probes.union(assigned.drop("bound")).distinct())
    bucket_size = (
        _BLOCKS_PER_BUNDLE_OF_TEXTS if encoder else _BLOCKS_PER_BUNDLE
    ) * block
    bucket_columns = {
        "leaf": col("cell"),
        "cell": expr(f"cell div {max(int(bucket_size / num_cells), 1)}"),
    }
    bucket_probes = (
        probes.withColumns(bucket_columns)
        .groupBy("qid", "cell")
        .agg(collect_list("leaf").alias("leaves"))
    )
    tiles = _tiles(
        checkpointed(with_directions(bucket_probes)),
        members.withColumns(bucket_columns),
        bucket_size,
        cut_right=True,
    )
    candidates = tiles.applyInArrow(
        lambda left, right: _nearest_neighbours_by_leaf(
            left, right, count, block, unpack
        ),
        _NEIGHBOURS_SCHEMA,
    )
    return result.unionByName(
        top_n_per_group(candidates, ["qid"], [desc("cosine"), "neighbour"], count)
    )


def _split_cells(
    members: DataFrame, num_children: int, block: int, unpack: _UnpackFn
) -> DataFrame:
    """Run k-means on all members of each cell and return the child centroids with their member counts."""

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        direction, size = 0, 0
        for batch in batches:
            direction += unpack_matrix(batch["direction"]).sum(axis=0, keepdims=True)
            size += batch["members"].to_numpy().sum()
        yield pa.record_batch(
            [batch["cell"][:1], batch["child"][:1], pack_matrix(direction), [size]],
            batch.column_names,
        )

    child = (
        col("cell") * num_children + pmod(xxhash64("qid", "cell"), num_children)
    ).alias("child")
    centroids = members.groupBy("cell", child).agg(
        min_by("direction", xxhash64("qid")).alias("direction")
    )
    sum_kernel = partial(_partial_sums, unpack=unpack)
    for _ in range(_KMEANS_ITERATIONS):
        sums = _apply_tiled_kernel(
            members,
            checkpointed(centroids),
            block,
            unpack,
            sum_kernel,
            _CENTROIDS_SCHEMA,
        )
        centroids = sums.groupBy("cell", "child").applyInArrow(
            merge_partial_sums, _CENTROIDS_SCHEMA
        )
    centroids = checkpointed(centroids)
    final_sums = _apply_tiled_kernel(
        members, centroids, block, unpack, sum_kernel, _CENTROIDS_SCHEMA
    )
    sizes = final_sums.groupBy("child").agg(F.sum("members").alias("members"))
    return checkpointed(centroids.drop("members").join(sizes, "child"))


def _select_probe_cells(
    searchers: DataFrame,
    centroids: DataFrame,
    block: int,
    unpack: _UnpackFn,
    region: int,
    reach: float,
) -> DataFrame:
    """Select the cells each entity probes next, from the children of the cells it probed at the previous level."""
    kernel = partial(_find_nearby_children, region=region, reach=reach)
    schema = "qid string, cell bigint, distance double, members bigint"
    candidates = _apply_tiled_kernel(
        searchers, centroids, block, unpack, kernel, schema
    )
    nearer_count = F.sum("members").over(
        Window.partitionBy("qid").orderBy("distance", "cell")
    ) - col("members")
    radius = F.max(when(col("nearer") < region, col("distance"))).over(
        Window.partitionBy("qid")
    )
    ranked = candidates.withColumn("nearer", nearer_count).withColumn("radius", radius)
    return ranked.where(col("distance") <= reach * col("radius")).select("qid", "cell")


def _apply_tiled_kernel(
    left: DataFrame,
    right: DataFrame,
    block: int,
    unpack: _UnpackFn,
    kernel: Callable[[pa.Table, pa.Table, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each block of a cell's ``left`` rows, all its ``right`` rows and their cosine matrix."""

    def apply_kernel(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        left_vectors, right_vectors = (
            unpack(tile["direction"].combine_chunks())
            for tile in (left_tile, right_tile)
        )
        return pa.table(kernel(left_tile, right_tile, left_vectors @ right_vectors.T))

    return _tiles(left, right, block).applyInArrow(apply_kernel, schema)


def _tiles(
    left: DataFrame, right: DataFrame, block: int, cut_right: bool = False
) -> PandasCogroupedOps:
    """Cogroup each cell into a grid of tiles, splitting ``left`` by row and, if ``cut_right``, ``right`` by column."""

    def count_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / block).alias(axis))

    def group_by_tile(df: DataFrame, split_axis: str, replicate_axis: str):
        tiles = (
            join_skewed(df, grid, "cell")
            .withColumn(split_axis, pmod(xxhash64("direction"), split_axis))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )
        )
        return tiles.toDF(*tiles.columns).groupBy("cell", "row", "column")

    grid = count_blocks(left, "row")
    grid = (
        grid.join(count_blocks(right, "column"), "cell")
        if cut_right
        else grid.withColumn("column", expr("1L"))
    )
    grid, _ = lookup_table(grid)
    return group_by_tile(left, "row", "column").cogroup(
        group_by_tile(right, "column", "row")
    )


def _unpack_vectors(directions: pa.Array) -> np.ndarray:
    return normalize_rows(unpack_matrix(directions))


def _assign_to_centroids(
    members: pa.Table, centroids: pa.Table, cosines: np.ndarray, region: int
) -> dict:
    """Assign each member to its nearest child cell and compute an upper ``bound`` on its region's radius."""
    bounds = (
        _compute_search_radii(
            _cosine_to_euclidean(cosines), centroids["members"].to_numpy(), region
        )
        + _ROUNDING_TOLERANCE
    )
    return {
        "qid": members["qid"],
        "cell": _nearest_child(centroids, cosines),
        "bound": bounds,
    }


def _partial_sums(
    members: pa.Table, centroids: pa.Table, cosines: np.ndarray, unpack: _UnpackFn
) -> dict:
    children, child_indices, sizes = np.unique(
        _nearest_child(centroids, cosines), return_inverse=True, return_counts=True
    )
    sums = (child_indices == np.arange(len(children))[:, None]) @ unpack(
        members["direction"].combine_chunks()
    )
    return {
        "cell": members["cell"][: len(children)],
        "child": children,
        "direction": pack_matrix(sums),
        "members": sizes,
    }


def _nearest_child(centroids: pa.Table, cosines: np.ndarray) -> np.ndarray:
    """Return each row's nearest child cell, breaking ties by lowest id regardless of centroid order."""
    children = centroids["child"].to_numpy()
    order = np.argsort(children)
    return children[order][cosines[:, order].round(12).argmax(axis=1)]


def _find_nearby_children(
    searchers: pa.Table,
    centroids: pa.Table,
    cosines: np.ndarray,
    region: int,
    reach: float,
) -> dict:
    """Return the child cells within ``reach`` times each query's search radius.

    The radius is estimated from this cell and the query's assigned cell; other cells can only shrink it.
    """
    distances = _cosine_to_euclidean(cosines)
    sizes = centroids["members"].to_numpy()
    radii = np.minimum(
        _compute_search_radii(distances, sizes, region), searchers["bound"].to_numpy()
    )
    rows, columns = np.nonzero(distances <= reach * radii[:, None])
    pairs = {
        "qid": searchers["qid"].take(rows),
        "cell": centroids["child"].take(columns),
    }
    return pairs | {"distance": distances[rows, columns], "members": sizes[columns]}


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _compute_search_radii(
    distances: np.ndarray, sizes: np.ndarray, region: int
) -> np.ndarray:
    """Return each row's smallest radius whose child cells hold ``region`` members, or infinity if there are too few."""
    if sizes.sum() < region:
        return np.full(len(distances), np.inf)
    order = distances.argsort(axis=1)
    in_region = sizes[order].cumsum(axis=1) - sizes[order] < region
    return (np.take_along_axis(distances, order, axis=1) * in_region).max(axis=1)


def _nearest_neighbours_by_leaf(
    searchers: pa.Table, members: pa.Table, count: int, block: int, unpack: _UnpackFn
) -> pa.Table:
    """Return each query's nearest bucket members whose ``leaf`` is in its ``leaves``, excluding self-matches."""
    leaves = searchers["leaves"].combine_chunks()
    query_indices, probed_leaves = (
        np.asarray(func(leaves)) for func in (pc.list_parent_indices, pc.list_flatten)
    )
    query_vectors = unpack(searchers["direction"].combine_chunks())
    k = count + 1
    member_leaves = members["leaf"].to_numpy()
    directions = members["direction"].combine_chunks()
    best_scores = np.full((len(query_vectors), k), -np.inf)
    best_indices = np.zeros((len(query_vectors), k), np.int64)
    for leaf in np.intersect1d(probed_leaves, member_leaves):
        leaf_members = np.flatnonzero(member_leaves == leaf)
        leaf_queries = query_indices[probed_leaves == leaf]
        member_vectors = unpack(directions.take(leaf_members))
        for rows in np.array_split(
            leaf_queries, math.ceil(len(leaf_queries) * len(leaf_members) / block**2)
        ):
            cosines = query_vectors[rows] @ member_vectors.T
            improves = (cosines > best_scores[rows].min(axis=1, keepdims=True)).any(
                axis=1
            )
            rows = rows[improves]
            merged_scores = np.hstack([best_scores[rows], cosines[improves]])
            top_k = np.argpartition(-merged_scores, count)[:, :k]
            previous_indices = np.take_along_axis(
                best_indices[rows], np.minimum(top_k, count), axis=1
            )
            best_indices[rows] = np.where(
                top_k < k, previous_indices, leaf_members.take(top_k - k, mode="clip")
            )
            best_scores[rows] = np.take_along_axis(merged_scores, top_k, axis=1)
    filled = np.nonzero(best_scores > -np.inf)
    qids = searchers["qid"].take(filled[0])
    neighbours = members["qid"].take(best_indices[filled])
    matches = pa.table(
        {"qid": qids, "neighbour": neighbours, "cosine": best_scores[filled]}
    )
    return matches.filter(pc.not_equal(qids, neighbours)).combine_chunks()

"""Exact near-duplicate detection for embeddings using dual-tree search on a distributed cover tree.

The upper levels are stored as tables of cells, each with a centre and a measured covering radius.
Spark splits cells that are too large for one task, then traverses cell pairs top-down, pruning
pairs whose bounding balls are too far apart. Each leaf cell holds a local cover tree whose radii
halve at each level, and tasks continue the traversal within the remaining leaf pairs.

Exact duplicates collapse into one weighted point and tight clusters are counted in bulk, so neither
is expanded into pairs. Pruning depends on the data's intrinsic dimension: if points are spread
uniformly over many dimensions, no exact bound separates the cells and the cost is quadratic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.arrays import lengths_to_offsets, union_components
from tallymill.llm.components import connected_components
from tallymill.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree,
    cosine_to_distance,
    farthest_first,
    find_similar_ranges,
    normalize_vectors,
)
from tallymill.llm.rows import fingerprint
from tallymill.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    null_safe_join,
    union_by_name,
)
from tallymill.operators.ordering import top_k_per_group
from tallymill.session import task_count
from tallymill.sources.scratch import ScratchTables

# Approximate maximum number of vector components per tile side. Each task loads two sides.
SIDE_VALUES = 2**22

_MAX_CHILDREN = 32
_CENTRE_CANDIDATES = 256
_POINTS_PER_GROUP = 2**13
_TILES_PER_CORE = 2


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, leaf_size: int = 4096
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in its connected
    component, and ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other. Rows with null ids
    are linked too, but ``component_id`` is null only if the component has no other id.
    ``leaf_size`` is the maximum number of vectors per leaf and does not affect the result.
    """
    if not (-1 <= threshold <= 1 and leaf_size > 0):
        raise ValueError("the threshold must be a cosine, and the leaf size positive")
    scratch = ScratchTables(vectors.sparkSession, "similar-vectors")
    embedding = col("embedding")
    key = when(_is_finite_nonzero(embedding), fingerprint(embedding.cast("string")))
    rows = scratch.keep(
        vectors.select("vec_id", key.alias("key"), embedding.alias("vector"))
    )
    by_key = rows.filter("key IS NOT NULL").groupBy("key")
    points = by_key.agg(first("vector").alias("vector"), count("*").alias("copies"))

    levels, leaf_points = _split_into_cells(points, leaf_size, scratch)
    sides = _assign_tile_sides(union_by_name(*levels).filter(col("size") <= leaf_size))
    tiles = scratch.keep(
        _assign_tiles(_find_candidate_leaf_pairs(levels, threshold, scratch), sides)
    )
    matches = scratch.keep(
        _traverse_tiles(tiles, _build_cover_trees(leaf_points, threshold), threshold)
    )
    components = connected_components(matches.select("key", "linked_key"), scratch)

    # Every point matches itself, so all points appear in matches. Subtract the self-match.
    degrees = (
        matches.groupBy("key")
        .agg((F.sum("n_found") - 1).alias("n_links"))
        .filter("n_links > 0")
    )
    linked = degrees.join(components.withColumnRenamed("node", "key"), "key", "left")
    linked = linked.withColumn("component", coalesce("component", "key"))
    members = null_safe_join(rows.drop("vector"), linked, ["key"], "left")
    min_ids = (
        members.filter("n_links > 0")
        .groupBy("component")
        .agg(F.min("vec_id").alias("leader"))
    )
    component_id = coalesce("leader", "vec_id")
    return scratch.finish(
        null_safe_join(members, min_ids, ["component"], "left").select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _split_into_cells(
    points: DataFrame, leaf_size: int, scratch: ScratchTables
) -> tuple[list[DataFrame], DataFrame]:
    """Return ``cell, size, radius, centre`` for each level, and all points with their leaf cell.

    A cell id is its path: the vector dimension, followed by the child index at each level.
    """
    # gap is a point's distance to its cell's centre. Only the centre point stores its unit vector.
    points = points.selectExpr(
        "*", "2D AS gap", "CAST(NULL AS array<double>) AS centre"
    )
    points = points.withColumn("cell", array(size("vector")))
    levels, leaf_points = [], []
    while True:
        points = scratch.keep(points)
        cells = points.groupBy("cell").agg(
            count("*").alias("size"),
            F.max("gap").alias("radius"),
            first("centre", ignorenulls=True).alias("centre"),
        )
        levels.append(scratch.keep(cells))
        oversized = levels[-1].filter(col("size") > leaf_size).select("cell", "size")
        if oversized.isEmpty():
            return levels, union_by_name(*leaf_points, points)
        oversized = broadcast_if_small(oversized)
        leaf_points.append(points.join(oversized, "cell", "anti"))
        points = _assign_to_children(points, oversized, leaf_size)


def _assign_to_children(
    points: DataFrame, cells: DataFrame, leaf_size: int
) -> DataFrame:
    """Choose child centres among each cell's points and assign every point to the nearest one.

    Centres come from a bounded sample, which only affects the split: radii are measured over all
    points. The parent's centre is sampled last because in high dimensions it is nearest to almost
    every point, so the cell would barely shrink. Large cells are salted across multiple tasks.
    """

    def assign_to_nearest_centre(members: pa.Table, sample: pa.Table) -> pa.Table:
        members = members.drop_columns(["size", "group"])
        if not members.num_rows:
            return members
        sample = sample.sort_by("place")
        n_children = min(_MAX_CHILDREN, -(-2 * sample["size"][0].as_py() // leaf_size))
        sample = sample.take(
            farthest_first(_to_unit_vectors(sample["vector"]), n_children)
        )
        vectors = _to_unit_vectors(members["vector"])
        centres = _to_unit_vectors(sample["vector"])
        keys = members["key"].to_pylist()
        path = members["cell"][0].as_py()
        cosines = vectors @ centres.T
        # Break ties on a byte of the key so that points with the same direction still split evenly.
        tie_breakers = [key[len(path) % len(key)] % len(centres) for key in keys]
        cosines[np.arange(len(keys)), tie_breakers] += 1e-12
        centre_index = {key: i for i, key in enumerate(sample["key"].to_pylist())}
        children = [
            centre_index.get(key, nearest)
            for key, nearest in zip(keys, cosines.argmax(1).tolist())
        ]
        updates = {
            "cell": pa.array(
                [[*path, child] for child in children], members["cell"].type
            ),
            "gap": np.linalg.norm(vectors - centres[children], axis=1),
            "centre": pa.array(
                [
                    centres[centre_index[key]] if key in centre_index else None
                    for key in keys
                ],
                members["centre"].type,
            ),
        }
        return pa.table(
            {name: updates.get(name, members[name]) for name in members.column_names}
        )

    cell_points = points.join(cells, "cell")
    n_groups = ceil(col("size") / _POINTS_PER_GROUP)
    members = cell_points.withColumn("group", pmod(xxhash64("key"), n_groups))
    order = [isnotnull("centre"), xxhash64("cell", "key"), "key"]
    samples = top_k_per_group(cell_points, ["cell"], order, _CENTRE_CANDIDATES)
    samples = samples.withColumn("group", explode(sequence(lit(0), n_groups - 1)))
    samples = samples.toDF(*samples.columns)
    grouped = members.groupBy("cell", "group").cogroup(samples.groupBy("cell", "group"))
    return grouped.applyInArrow(assign_to_nearest_centre, points.schema)


def _find_candidate_leaf_pairs(
    levels: list[DataFrame], threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Return each ``left, right`` leaf pair that may contain a match once, including self-pairs."""
    ball = struct("cell", "radius", "centre")
    squared_diffs = zip_with(
        "left.centre", "right.centre", lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    max_distance = (
        float(cosine_to_distance(threshold))
        + TOLERANCE
        + col("left.radius")
        + col("right.radius")
    )
    left = col("left.cell")
    right = col("right.cell")
    is_candidate = (left == right) | ((left < right) & (distance <= max_distance))
    pairs = levels[0].select(ball.alias("left"), ball.alias("right"))
    for cells in levels[1:]:
        n_cells, n_dims = cells.agg(count("*"), F.max(size("centre"))).first()
        children = cells.select(
            _parent(col("cell")).alias("parent"), ball.alias("child")
        )
        children = children.hint(
            "broadcast" if fits_broadcast(n_cells, n_dims + 8) else "merge"
        )
        pairs = pairs.repartition(task_count(pairs.sparkSession))
        for side in ("left", "right"):
            expanded = pairs.join(children, col(side)["cell"] == col("parent"), "left")
            pairs = expanded.withColumn(side, coalesce("child", side)).select(
                "left", "right"
            )
        pairs = scratch.keep(pairs.filter(is_candidate))
    return pairs.selectExpr("left.cell AS left", "right.cell AS right")


def _assign_tile_sides(leaves: DataFrame) -> DataFrame:
    """Return ``cell, side``, bucketing adjacent leaves into equally sized sides numbered from 0.

    A tree is shuffled once per side it is compared with, so sides are as large as task memory
    allows, unless that would leave cores idle.
    """
    n_values = col("size") * col("cell")[0]
    total = leaves.agg(F.sum(n_values)).first()[0] or 1
    n_tiles = _TILES_PER_CORE * leaves.sparkSession.sparkContext.defaultParallelism
    values_per_side = min(SIDE_VALUES, total / math.ceil(math.sqrt(2 * n_tiles)))
    offset = F.sum(n_values).over(Window.orderBy("cell")) - n_values
    return leaves.select("cell", floor(offset / values_per_side).alias("side"))


def _assign_tiles(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """Return ``tile, cell, partners``: each side pair's leaves and those they are compared with."""
    for endpoint in ("left", "right"):
        pairs = pairs.join(sides.toDF(endpoint, f"{endpoint}_side"), endpoint)
    low = least("left_side", "right_side")
    high = greatest("left_side", "right_side")
    tiled = pairs.withColumn("tile", shiftright(high * (high + 1), 1) + low)
    tile_cells = tiled.selectExpr(
        "tile", "stack(2, left, right, right, NULL) AS (cell, partner)"
    )
    return tile_cells.groupBy("tile", "cell").agg(
        collect_list("partner").alias("partners")
    )


def _build_cover_trees(points: DataFrame, threshold: float) -> DataFrame:
    """Return one row per leaf, holding its points in cover tree order and the tree's levels."""

    def build_leaf_tree(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by([("gap", "ascending"), ("key", "ascending")])
        order, tree = build_tree(
            _to_unit_vectors(leaf["vector"]), cosine_to_distance(threshold)
        )
        leaf = leaf.take(order).combine_chunks()
        offsets = [0, leaf.num_rows]
        lists = {
            name: pa.ListArray.from_arrays(offsets, leaf[name].chunk(0))
            for name in list_cols
        }
        levels = {"offsets": [tree.offsets], "radii": [tree.radii]}
        return pa.table({"cell": leaf["cell"][:1], **lists, **levels})

    list_cols = ("key", "copies", "vector")
    types = dict(points.dtypes)
    columns = [
        "cell array<int>",
        *(f"{name} array<{types[name]}>" for name in list_cols),
    ]
    columns += ["offsets array<array<bigint>>", "radii array<array<double>>"]
    return _repartition_and_group(points, "cell").applyInArrow(
        build_leaf_tree, ", ".join(columns)
    )


def _traverse_tiles(tiles: DataFrame, trees: DataFrame, threshold: float) -> DataFrame:
    """Return ``key, n_found, linked_key``: each point's match count and spanning edge per tile.

    A tile holds the leaf pairs between two sides, so each shuffled tree is reused across many
    pairs. The number of tasks equals the number of tiles.
    """

    def traverse(tile: pa.Table) -> pa.Table:
        keys, copies = (
            tile[name].combine_chunks().flatten() for name in ("key", "copies")
        )
        cumulative_copies = lengths_to_offsets(copies.to_numpy())
        # Difference arrays: update the range endpoints, then recover the values with a prefix sum.
        counts, adjacency_deltas = np.zeros((2, len(keys) + 1), np.int64)
        labels = np.arange(len(keys))
        for bounds, is_symmetric in _find_tile_edges(tile, threshold):
            directions = [bounds] if is_symmetric else [bounds, bounds[[2, 3, 0, 1]]]
            for start, end, other_start, other_end in directions:
                n_matches = (
                    cumulative_copies[other_end] - cumulative_copies[other_start]
                )
                np.add.at(counts, start, n_matches)
                np.subtract.at(counts, end, n_matches)
                np.add.at(adjacency_deltas, start, 1)
                np.subtract.at(adjacency_deltas, end - 1, 1)
            union_components(labels, bounds[0], bounds[2])
        linked_to_next = np.flatnonzero(np.cumsum(adjacency_deltas))
        union_components(labels, linked_to_next, linked_to_next + 1)
        counts = np.cumsum(counts[:-1])
        result = pa.table(
            {"key": keys, "n_found": counts, "linked_key": keys.take(labels)}
        )
        return result.filter(counts > 0)

    n_tasks = max(tiles.select("tile").distinct().count(), 1)
    task = (col("tile") % n_tasks).cast("int")
    tile_trees = tiles.join(trees.hint("merge"), "cell").withColumn("task", task)
    grouped = tile_trees.repartitionById(n_tasks, "task").groupBy("task", "tile")
    return grouped.applyInArrow(
        traverse, "key binary, n_found bigint, linked_key binary"
    )


def _find_tile_edges(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, bool]]:
    """Yield a tile's linked point ranges, and whether the reversed pairs are also yielded."""
    trees = [
        CoverTree(
            _to_unit_vectors(vectors.values),
            [level.values.to_numpy() for level in offsets],
            [level.values.to_numpy() for level in radii],
        )
        for vectors, offsets, radii in zip(
            tile["vector"], tile["offsets"], tile["radii"]
        )
    ]
    tree_offsets = lengths_to_offsets([len(tree.points) for tree in trees])
    cells = tile["cell"].to_pylist()
    for left, partners in enumerate(tile["partners"].to_pylist()):
        for right in map(cells.index, partners):
            for bounds in find_similar_ranges(trees[left], trees[right], threshold):
                yield bounds + tree_offsets[
                    [left, left, right, right], None
                ], left == right


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(
        np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
    )


def _parent(cell: Column) -> Column:
    return F.slice(cell, 1, size(cell) - 1)


def _repartition_and_group(df: DataFrame, key: str) -> GroupedData:
    """Repartition across all cores before grouping, for rows that are small but compute-heavy."""
    return df.repartition(task_count(df.sparkSession), key).groupBy(key)

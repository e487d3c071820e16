"""Find near-duplicate embeddings with an exact, tiled search in principal-component order.

Distinct vectors are sorted by their leading principal coordinates and split into tiles. Tile pairs
that are too far apart are pruned (see ``tiling``). For the rest, dot products are accumulated a few
dimensions at a time, highest variance first. The contribution of the remaining dimensions is
bounded by the product of their norms, so a pair is pruned as soon as it cannot reach the threshold.

Adjacent tiles are grouped into panels, so a tile is shuffled once per panel it is compared with.
Each tile pair emits link counts and a spanning forest instead of the full list of linked pairs.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from traitlens.functions.sql import alias_all, quote
from traitlens.llm.components import spanning_stars, with_representatives
from traitlens.llm.rows import row_key
from traitlens.llm.staging import stage
from traitlens.llm.tiling import (
    LEADING_AXES,
    Bounds,
    choose_pivots,
    find_candidate_tile_pairs,
    leading_coordinates,
    assign_nearest_pivots,
)
from traitlens.operators.joins import lookup_join
from traitlens.operators.ordering import with_position
from traitlens.operators.reshape import aggregate
from traitlens.runtime.batches import as_lists, reduce_batches
from traitlens.runtime.sizing import task_count
from traitlens.runtime.storage import new_staging_path, temporary_stages

log = logging.getLogger(__name__)

THRESHOLD = 0.93
TILE_VECTORS = 2_048

# Pivots are chosen from a sample of a few vectors per tile, capped at this size.
SAMPLE_VECTORS = 2**16
_SAMPLED_PER_TILE, _SAMPLED_PER_PIVOT = 32, 4

# Blocking keys: vectors are only compared if they match on these columns.
_GROUP_COLUMNS = ["label", "dimensions"]

# Target number of vector components per panel, subject to a minimum and maximum tile count.
_PANEL_VALUES = 2**22
_FEWEST_PANEL_TILES, _MOST_PANEL_TILES = 2, 8

# Tiles are compared in strips of this many rows, with the dimensions split into this many steps.
_STRIP_ROWS = 256
_STEPS = 4

# A dense matrix product is cheaper while more than this fraction of a strip's pairs remain.
_DENSE_SHARE = 1 / 64

# The floating-point error from rotating a vector is well below this tolerance.
_COSINE_TOLERANCE = 1e-9

# 128-bit join key from rows to their deduplicated vector, which avoids shuffling the vectors.
_DIGEST = {f"digest_{seed}": f"xxhash64({seed}, label, vector)" for seed in range(2)}

_IS_COMPARABLE = (
    "label IS NOT NULL AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> abs(x) < double('inf'))"
)


def embedding_groups(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = THRESHOLD,
    tile_vectors: int = TILE_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Return ``key``, ``n_links``, ``component_id`` (the smallest key in the component) and ``kept``
    for each row.

    Two rows are linked if they have the same label and vector length, and their double-precision
    cosine similarity is at least ``threshold``. A row has no links if its label or vector is null,
    or if the vector is empty, all zeros, or contains a null or non-finite value. Duplicate rows are
    linked to each other. A row is kept if its key equals its ``component_id``, which is null only
    if all keys in the component are null. Other columns are ignored, and empty input produces empty
    output.

    ``tile_vectors`` and ``sample_vectors`` affect how much work is pruned, but never the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    spark = embeddings.sparkSession
    rows = embeddings.select(
        row_key(key, label, vector).alias("row_key"),
        F.col(quote(label)).alias("label"),
        F.col(quote(vector)).alias("vector"),
    )
    valid_rows = rows.filter(_IS_COMPARABLE).selectExpr("*", *alias_all(_DIGEST))
    invalid_rows = rows.filter(f"({_IS_COMPARABLE}) IS NOT TRUE")
    result_path = new_staging_path(spark)
    with temporary_stages(spark):
        distinct = stage(
            aggregate(valid_rows, [*_DIGEST, "label", "vector"], copies="count(*)")
        )
        axes = spark.sparkContext.broadcast(principal_axes(distinct))
        n_tiles = distinct.count() // tile_vectors + 1
        n_sampled = min(n_tiles * _SAMPLED_PER_TILE, sample_vectors)
        sample = distinct.filter(
            f"digest_0 % {n_tiles * tile_vectors // n_sampled + 1} = 0"
        )
        nodes = _assign_node_ids(
            distinct, axes, _sample_pivots(sample, axes, n_sampled)
        )
        tiles = stage(_split_into_tiles(nodes, axes, tile_vectors))
        pairs = find_candidate_tile_pairs(tiles, _GROUP_COLUMNS, n_tiles - 1, threshold)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%d tiles make %d pairs that may hold a link",
                tiles.count(),
                pairs.count(),
            )

        def compare(panels: pa.Table) -> pa.Table:
            return _compare_panels(panels, axes.value, threshold)

        paired = _pair_panels(tiles, pairs, tile_vectors)
        matches = stage(
            paired.applyInArrow(compare, "node bigint, root bigint, n_links bigint")
        )
        degrees = aggregate(matches, ["node"], n_links="sum(n_links)")
        link_counts = nodes.join(degrees, "node", "left").selectExpr(
            *_DIGEST, "node", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        digests = stage(valid_rows.select("row_key", *_DIGEST))
        members = lookup_join(
            digests, stage(link_counts), list(_DIGEST), "inner", ["row_key"]
        )
        links = matches.filter("node != root").select("node", "root").distinct()
        grouped = with_representatives(
            stage(members.select("row_key", "node", "n_links")), links
        )
        all_rows = grouped.select("row_key", "n_links", "leader").union(
            invalid_rows.selectExpr("row_key", "0L", "row_key")
        )
        result = all_rows.selectExpr(
            f"row_key.id AS {quote(key)}",
            "n_links",
            "leader.id AS component_id",
            "row_key.id <=> leader.id AS kept",
        )
        return stage(result, result_path)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes, as columns, of the normalised vectors of the most common length.

    The data is not centred, so the axes form a rotation that preserves cosine similarity.
    """
    dimensions = (
        vectors.select(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )

    def compute_second_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = _normalise_rows(_to_matrix(batch["vector"]))
        return unit_vectors.T @ unit_vectors

    same_length = vectors.filter(F.size("vector") == dimensions).select("vector")
    moments = reduce_batches(
        same_length, compute_second_moments, np.add, np.zeros((dimensions, dimensions))
    )
    return np.linalg.eigh(moments)[1][:, ::-1]


def _sample_pivots(sample: DataFrame, axes: Broadcast, limit: int) -> np.ndarray:
    """Choose one or more pivots from at most ``limit`` sampled vectors."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"point": as_lists(_to_points(batch["vector"], axes.value))}
            )

    points = (
        sample.select("vector").mapInArrow(project, "point array<double>").limit(limit)
    )
    coordinates = points.toArrow()["point"].combine_chunks().flatten().to_numpy()
    if not coordinates.size:
        return np.zeros((1, LEADING_AXES + 1))
    return choose_pivots(
        coordinates.reshape(-1, LEADING_AXES + 1), limit // _SAMPLED_PER_PIVOT + 1
    )


def _assign_node_ids(
    distinct: DataFrame, axes: Broadcast, pivots: np.ndarray
) -> DataFrame:
    """Assign ``node`` ids ordered by label, length, nearest pivot and first principal coordinate."""
    broadcast_pivots = distinct.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("double")
    def get_sort_key(vectors: pa.Array) -> pa.Array:
        points = _to_points(vectors, axes.value)
        return pa.array(
            assign_nearest_pivots(points, broadcast_pivots.value) + points[:, 0] / 2
        )

    keyed = distinct.withColumns(
        {"dimensions": F.size("vector"), "place": get_sort_key("vector")}
    )
    return with_position(stage(keyed), [*_GROUP_COLUMNS, "place", *_DIGEST], "node")


def _split_into_tiles(
    nodes: DataFrame, axes: Broadcast, tile_vectors: int
) -> DataFrame:
    """Group consecutive nodes into one row per ``tile``, with its ``members`` and ``bounds``."""

    @F.arrow_udf("array<double>")
    def compute_bounds(tiles: pa.Array) -> pa.Array:
        rotated = (_rotate(_to_matrix(vectors.values), axes.value) for vectors in tiles)
        bounds = [
            Bounds.of_directions(unit_vectors).enclosing() for unit_vectors in rotated
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    tiled = nodes.selectExpr("*", f"node DIV {tile_vectors} AS tile")
    members = "sort_array(collect_list((node, copies, vector)))"
    tiles = aggregate(tiled, [*_GROUP_COLUMNS, "tile"], members=members)
    return tiles.withColumn("bounds", compute_bounds("members.vector"))


def _pair_panels(tiles: DataFrame, pairs: DataFrame, tile_vectors: int) -> GroupedData:
    """Group candidate tiles by panel pair. Each ``near`` tile lists its ``far`` tiles in ``partners``.

    A panel is also paired with itself. Each group holds at most two panels, even for skewed labels.
    """
    capacity = f"{_PANEL_VALUES // tile_vectors} DIV dimensions"
    panel_size = (
        f"least(greatest({capacity}, {_FEWEST_PANEL_TILES}), {_MOST_PANEL_TILES})"
    )
    panels = {
        "near_panel": f"near DIV {panel_size}",
        "far_panel": f"far DIV {panel_size}",
    }
    unpivot_expr = "stack(2, near, far, far, bigint(NULL)) AS (tile, partner)"
    sides = pairs.selectExpr(*_GROUP_COLUMNS, *alias_all(panels), unpivot_expr)
    group_keys = [*_GROUP_COLUMNS, *panels]
    assignments = stage(
        aggregate(sides, [*group_keys, "tile"], partners="collect_list(partner)")
    )
    replicated = tiles.drop("bounds").join(assignments, [*_GROUP_COLUMNS, "tile"])
    return replicated.repartition(task_count(tiles.sparkSession), *group_keys).groupBy(
        *group_keys
    )


@dataclass(frozen=True)
class _Tile:
    """A tile's unrotated vectors (``given``) and rotated unit vectors, split by dimension (``steps``).

    Each step has an extra last column holding the norm of all remaining dimensions.
    """

    nodes: np.ndarray
    copies: np.ndarray
    given: np.ndarray
    steps: list[np.ndarray]

    @classmethod
    def of(cls, members: pa.StructArray, axes: np.ndarray) -> "_Tile":
        nodes, copies, vectors = members.flatten()
        matrix = _to_matrix(vectors)
        rotated = _rotate(matrix, axes)
        boundaries = np.linspace(0, matrix.shape[1], _STEPS + 1).astype(int)
        steps = [
            np.column_stack([rotated[:, start:stop], _row_norms(rotated[:, stop:])])
            for start, stop in pairwise(boundaries)
        ]
        return cls(nodes.to_numpy(), copies.to_numpy(), matrix, steps)


def _compare_panels(panels: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Compare each tile in a panel pair with its partners, caching only the decoded partners."""
    tile_ids, partners = (panels[name].to_pylist() for name in ("tile", "partners"))
    members = dict(zip(tile_ids, panels["members"], strict=True))
    far_tiles = {
        far: _Tile.of(members[far].values, axes) for far in set().union(*partners)
    }
    results = []
    for tile_id, partner_ids in zip(tile_ids, partners, strict=True):
        near = far_tiles.get(tile_id) or _Tile.of(members[tile_id].values, axes)
        results += [
            _compare_tiles(near, far_tiles[far], threshold) for far in partner_ids
        ]
    return pa.concat_tables(results)


def _compare_tiles(near: _Tile, far: _Tile, threshold: float) -> pa.Table:
    """Return a tile pair's per-node link counts and spanning forest edges (node to smaller root)."""
    near_links = np.zeros(len(near.nodes))
    far_links = np.zeros(len(far.nodes))
    leaves = roots = np.empty(0, np.int64)
    for start in range(0, len(near.nodes), _STRIP_ROWS):
        rows, columns = _find_links(
            near, slice(start, start + _STRIP_ROWS), far, threshold
        )
        near_links += np.bincount(rows, far.copies[columns], len(near_links))
        far_links += np.bincount(columns, near.copies[rows], len(far_links))
        leaves, roots = spanning_stars(
            np.append(leaves, near.nodes[rows]), np.append(roots, far.nodes[columns])
        )
    n_links = np.append(near_links, far_links).astype(np.int64)
    linked = np.append(near.nodes, far.nodes)[n_links > 0]
    counts = pa.table({"node": linked, "root": linked, "n_links": n_links[n_links > 0]})
    forest = pa.table({"node": leaves, "root": roots, "n_links": np.zeros_like(leaves)})
    return pa.concat_tables([counts, forest])


def _find_links(
    near: _Tile, strip: slice, far: _Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find links from a strip of rows in ``near`` to nodes with higher ids in ``far``.

    A pair's upper bound is its partial dot product plus the product of its residual norms. Each step
    tightens the bound with more of the exact dot product, so the last bound is the cosine similarity.
    """
    cutoff = threshold - _COSINE_TOLERANCE
    initial_bounds = near.steps[0][strip] @ far.steps[0].T
    is_candidate = initial_bounds >= cutoff
    if near.nodes[-1] >= far.nodes[0]:
        is_candidate &= near.nodes[strip, None] < far.nodes
    pairs = np.flatnonzero(is_candidate)
    bounds = initial_bounds.take(pairs)
    for step in range(1, _STEPS):
        near_block = np.column_stack(
            [near.steps[step][strip], -near.steps[step - 1][strip, -1]]
        )
        far_block = far.steps[step]
        prev_norms = far.steps[step - 1][:, -1]
        if len(pairs) > _DENSE_SHARE * initial_bounds.size:
            bounds += (near_block @ np.column_stack([far_block, prev_norms]).T).take(
                pairs
            )
        else:
            rows, columns = np.divmod(pairs, len(far_block))
            bounds += _row_dot_products(
                near_block[rows],
                np.column_stack([far_block[columns], prev_norms[columns]]),
            )
        is_candidate = bounds >= cutoff
        pairs = pairs[is_candidate]
        bounds = bounds[is_candidate]

    rows, columns = np.divmod(pairs, len(far.nodes))
    rows += strip.start
    is_linked = bounds > threshold + _COSINE_TOLERANCE
    for borderline_idx in np.flatnonzero(~is_linked):
        x = near.given[rows[borderline_idx]]
        y = far.given[columns[borderline_idx]]
        is_linked[borderline_idx] = x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold
    return rows[is_linked], columns[is_linked]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_points(vectors: pa.Array, axes: np.ndarray) -> np.ndarray:
    """Normalise vectors of any length and return their leading principal coordinates."""
    lengths = vectors.value_lengths().to_numpy()
    points = np.empty((len(vectors), LEADING_AXES + 1))
    for length in np.unique(lengths):
        rotated = _rotate(_to_matrix(vectors.filter(lengths == length)), axes)
        points[lengths == length] = leading_coordinates(rotated)
    return points


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(_row_dot_products(matrix, matrix))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_norms(matrix)[:, None]


def _rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalise the rows and rotate them onto ``axes``, skipping rotation if dimensions differ."""
    return (
        _normalise_rows(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _normalise_rows(matrix)
    )

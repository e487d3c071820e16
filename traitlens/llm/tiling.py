"""Group similar unit vectors into tiles and find the tile pairs that may contain a match.

Each vector is assigned to its nearest *pivot* on the leading principal axes, and pivots are ordered
so that similar ones are adjacent. This assignment only affects how many comparisons are pruned,
never the results.

A tile's *bounds* consist of two bounding volumes: a box over the leading principal axes and the
residual norm, which is tight when a few axes explain the variance, and a set of cones, which are
tight around clusters. Either is sufficient to prune a tile pair. Consecutive tiles are recursively
grouped into a bounding volume hierarchy, so tiles under two distant parents are never compared.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.staging import stage
from traitlens.operators.reshape import aggregate
from traitlens.runtime.batches import from_lists

LEADING_AXES = 32

_CONES = 16
_FAMILY_SIZE = 32

# Number of points compared against all pivots per chunk.
_STRIP_POINTS = 256

# Tolerance well above the floating-point error of a vector rotation or arccos.
_SLACK = 1e-6


def leading_coordinates(rotated: np.ndarray) -> np.ndarray:
    """Project onto the leading axes and append the residual norm. Distances never increase."""
    leading = np.zeros((len(rotated), LEADING_AXES + 1))
    leading[:, : min(rotated.shape[1], LEADING_AXES)] = rotated[:, :LEADING_AXES]
    leading[:, -1] = np.linalg.norm(rotated[:, LEADING_AXES:], axis=1)
    return leading


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Select ``count`` pivots by farthest-first traversal (Gonzalez, 1985).

    Each pivot is placed right after its nearest earlier pivot to keep clusters contiguous.
    """
    sq_norms = np.square(points).sum(axis=1)
    min_sq_dists = np.full(len(points), np.inf)
    nearest = np.zeros(len(points), np.int64)
    paths = []
    for pivot_idx in range(count):
        farthest = int(min_sq_dists.argmax())
        paths.append(
            (*(paths[nearest[farthest]] if paths else ()), (-pivot_idx, farthest))
        )
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        nearest[sq_dists < min_sq_dists] = pivot_idx
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return points[[path[-1][1] for path in sorted(paths)]]


def assign_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest pivot."""
    half_sq_norms = np.square(pivots).sum(axis=1) / 2
    chunks = np.split(points, range(_STRIP_POINTS, len(points), _STRIP_POINTS))
    return np.concatenate(
        [(chunk @ pivots.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


@dataclass(frozen=True)
class Bounds:
    """Per-row bounding box (``low``, ``high``) and bounding cones (``radii``, ``centres``)."""

    low: np.ndarray
    high: np.ndarray
    radii: np.ndarray
    centres: np.ndarray

    @classmethod
    def of_directions(cls, rotated: np.ndarray) -> "Bounds":
        """Create zero-size bounds for each unit vector."""
        coords = leading_coordinates(rotated)
        return cls(coords, coords, np.zeros((len(rotated), 1)), rotated)

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Bounds":
        """Deserialize bounds from the flat arrays produced by ``enclosing``."""
        width = LEADING_AXES + 1
        return cls(
            *np.split(from_lists(lists), [width, 2 * width, 2 * width + _CONES], axis=1)
        )

    def enclosing(self) -> np.ndarray:
        """Return the bounds enclosing all rows, serialized as one flat array."""
        radii, centres = self._cones()
        merged = choose_pivots(centres, _CONES)
        labels = assign_nearest_pivots(centres, merged)
        sums = (labels == np.arange(_CONES)[:, None]) @ centres
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=merged, where=norms > _SLACK)
        required_radii = (
            _pairwise_angles(centres, merged)[np.arange(len(centres)), labels]
            + radii
            + _SLACK
        )
        merged_radii = np.zeros(_CONES)
        np.maximum.at(merged_radii, labels, required_radii)
        return np.concatenate(
            [self.low.min(axis=0), self.high.max(axis=0), merged_radii, merged.ravel()]
        )

    def may_link(self, other: "Bounds", threshold: float) -> np.ndarray:
        """Return a mask of row pairs whose bounds allow a cosine similarity >= ``threshold``."""
        gaps = np.maximum(
            self.low[:, None] - other.high, other.low - self.high[:, None]
        )
        distance = np.linalg.norm(np.maximum(gaps, 0), axis=2)
        (radii, centres), (other_radii, other_centres) = self._cones(), other._cones()
        cone_gaps = (
            _pairwise_angles(centres, other_centres) - radii[:, None] - other_radii
        )
        angle = cone_gaps.reshape(*self.radii.shape, *other.radii.shape).min(
            axis=(1, 3)
        )
        max_distance = math.sqrt(2 - 2 * threshold)
        max_angle = math.acos(threshold)
        return (distance <= max_distance + _SLACK) & (angle <= max_angle + _SLACK)

    def _cones(self) -> tuple[np.ndarray, np.ndarray]:
        return self.radii.ravel(), self.centres.reshape(self.radii.size, -1)


def find_candidate_tile_pairs(
    tiles: DataFrame, group: Sequence[str], last: int, threshold: float
) -> DataFrame:
    """Return each group's tile pairs (``near`` <= ``far``) that may meet the cosine threshold.

    ``tiles`` must have ``bounds`` and a ``tile`` index from 0 to ``last``, contiguous per group.
    """

    @F.arrow_udf("array<double>")
    def merge_bounds(child_bounds: pa.Array) -> pa.Array:
        bounds = [
            Bounds.from_lists(siblings.values).enclosing() for siblings in child_bounds
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    def compare_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sides in enumerate(
                zip(batch["nears"], batch["fars"], strict=True)
            ):
                near, far = (side.values.field("tile").to_numpy() for side in sides)
                near_bounds, far_bounds = (
                    Bounds.from_lists(side.values.field("bounds")) for side in sides
                )
                near_idx, far_idx = np.nonzero(
                    near_bounds.may_link(far_bounds, threshold) & (near[:, None] <= far)
                )
                keys = batch.select(group).take(np.full(len(near_idx), row)).columns
                yield pa.record_batch(
                    [*keys, near[near_idx], far[far_idx]], [*group, "near", "far"]
                )

    children = tiles.selectExpr(
        *group, f"tile DIV {_FAMILY_SIZE} AS family", "tile", "bounds"
    )
    parents = aggregate(
        children, [*group, "family"], members="collect_list((tile, bounds))"
    )
    if last < _FAMILY_SIZE:
        parent_pairs = parents.selectExpr(*group, "members AS nears", "members AS fars")
    else:
        parents = stage(parents)
        parent_bounds = parents.select(*group, "family", merge_bounds("members.bounds"))
        parent_bounds = parent_bounds.toDF(*group, "tile", "bounds")
        parent_pairs = (
            find_candidate_tile_pairs(
                parent_bounds, group, last // _FAMILY_SIZE, threshold
            )
            .join(parents.toDF(*group, "near", "nears"), [*group, "near"])
            .join(parents.toDF(*group, "far", "fars"), [*group, "far"])
        )
    schema = tiles.selectExpr(*group, "tile AS near", "tile AS far").schema
    return stage(parent_pairs.mapInArrow(compare_bounds, schema))


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))

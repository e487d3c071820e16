"""Compute means and cross-products for multiple row sets in one distributed pass.

These are sufficient statistics for correlations and for fitting and validating least squares.
Tasks aggregate Arrow batches with matrix products. The partial results are merged pairwise using
the update of Chan, Golub and LeVeque (1979), which avoids the catastrophic cancellation that
affects raw sums of squares.
"""

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitlens.functions.sql import alias_all, quote
from traitlens.runtime.batches import to_numpy_matrix, reduce_batches

Key = TypeVar("Key", bound=Hashable)

# The fields of Moments except the column names, as a plain tuple for serialisation between tasks.
RawMoments = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class RowSet(NamedTuple):
    """The rows that match the SQL predicate ``where`` and have finite values in all ``columns``."""

    columns: Sequence[str]
    where: str = "true"


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, means, centred cross-products (``scatter``) and ranges of a row set."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the columns with at least two distinct values."""
        return self.low < self.high

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.sqrt(np.diag(self.scatter) / max(self.n, 1))

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of the given columns, over the same rows."""
        indices = [self.columns.index(name) for name in columns]
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            scatter,
            self.low[indices],
            self.high[indices],
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix. Constant columns are NaN off the diagonal."""
        norms = np.where(self.varies, np.sqrt(np.diag(self.scatter)), np.nan)
        corr = np.clip(self.scatter / np.outer(norms, norms), -1, 1)
        np.fill_diagonal(corr, 1)
        return corr


def collect_moments(
    df: DataFrame, row_sets: Mapping[Key, RowSet]
) -> dict[Key, Moments]:
    """Compute the moments of each row set in a single pass over the DataFrame."""
    columns = list(
        dict.fromkeys(name for row_set in row_sets.values() for name in row_set.columns)
    )
    conditions = list(dict.fromkeys(row_set.where for row_set in row_sets.values()))
    flags = {f"_meets_{index}": condition for index, condition in enumerate(conditions)}
    filtered_df = df.filter(" OR ".join(f"({condition})" for condition in conditions))
    selections = [
        (
            len(columns) + conditions.index(row_set.where),
            [columns.index(c) for c in row_set.columns],
        )
        for row_set in row_sets.values()
    ]
    summaries = reduce_batches(
        filtered_df.selectExpr(*map(quote, columns), *alias_all(flags)),
        partial(_compute_selection_moments, selections),
        merge_each,
        empty=[
            compute_moments(np.empty((0, len(row_set.columns))))
            for row_set in row_sets.values()
        ],
    )
    return {
        key: Moments(tuple(row_set.columns), *summary)
        for (key, row_set), summary in zip(row_sets.items(), summaries, strict=True)
    }


def compute_moments(matrix: np.ndarray) -> RawMoments:
    """Compute the moments of a matrix, ignoring rows with any non-finite value."""
    rows = matrix[np.isfinite(matrix).all(axis=1)]
    low = rows.min(axis=0, initial=np.inf)
    high = rows.max(axis=0, initial=-np.inf)
    # Use a constant column's value as its mean, since summing would introduce rounding error.
    mean = np.where(low == high, low, rows.sum(axis=0) / max(len(rows), 1))
    centred = rows - mean
    return len(rows), mean, centred.T @ centred, low, high


def merge_each(
    first: Sequence[RawMoments], second: Sequence[RawMoments]
) -> list[RawMoments]:
    """Merge two lists of partial moments for the same row sets, element by element."""
    return [_merge_moments(a, b) for a, b in zip(first, second, strict=True)]


def _merge_moments(first: RawMoments, second: RawMoments) -> RawMoments:
    n_a, mean_a, scatter_a, low_a, high_a = first
    n_b, mean_b, scatter_b, low_b, high_b = second
    if not n_a or not n_b:
        return first if n_a else second
    n, delta = n_a + n_b, mean_b - mean_a
    mean = mean_a + delta * (n_b / n)
    scatter = scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n)
    return n, mean, scatter, np.minimum(low_a, low_b), np.maximum(high_a, high_b)


def _compute_selection_moments(
    selections: Sequence[tuple[int, list[int]]], batch: pa.RecordBatch
) -> list[RawMoments]:
    matrix = to_numpy_matrix(batch.columns)
    return [
        compute_moments(matrix[np.ix_(matrix[:, flag_index] == 1, indices)])
        for flag_index, indices in selections
    ]

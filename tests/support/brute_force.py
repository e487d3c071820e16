"""Reference statistics computed from row-level data with NumPy and pandas, to verify the jobs."""

import itertools
import zlib
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from tests.support.data import Data, write_tables
from traitlens.schema import EMOTIONS, FEATURES, MEASUREMENTS, SCORES, TRAITS


class LeastSquares:
    """Ordinary least squares regression, solved by SVD of the design matrix."""

    def __init__(self, table: pd.DataFrame, target: str, features: Sequence[str]):
        self.features = list(features)
        self.rows = table.dropna(subset=[target, *features])
        self.estimated: list[str] = []
        for feature in features:
            design = _normalise_columns(
                _design_matrix(self.rows, [*self.estimated, feature])
            )
            if np.linalg.matrix_rank(design, tol=1e-9) == design.shape[1]:
                self.estimated.append(feature)
        x = _design_matrix(self.rows, self.estimated)
        y = self.rows[target].to_numpy()
        self.solver = (
            np.linalg.pinv(_normalise_columns(x)) / np.linalg.norm(x, axis=0)[:, None]
        )
        self.estimates = self.solver @ y
        self.n, self.df = len(y), len(y) - x.shape[1]
        self.residuals = y - x @ self.estimates
        self.rss = np.square(self.residuals).sum()
        self.variance = self.rss / self.df
        self.r2 = 1 - self.rss / np.square(y - y.mean()).sum()
        self.adjusted_r2 = 1 - (1 - self.r2) * (self.n - 1) / self.df

    def terms(self) -> list[tuple[str, float, float]]:
        """Return each term's name, estimate and standard error."""
        std_errors = np.sqrt(self.variance * np.square(self.solver).sum(axis=1))
        term_stats = dict(
            zip(["(Intercept)", *self.estimated], zip(self.estimates, std_errors))
        )
        return [
            (t, *term_stats.get(t, (np.nan, np.nan)))
            for t in ["(Intercept)", *self.features]
        ]

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            _design_matrix(rows, self.estimated) @ self.estimates, rows.index
        )

    def leverage(self, rows: pd.DataFrame) -> pd.Series:
        weights = _design_matrix(rows, self.estimated) @ self.solver
        return pd.Series(np.square(weights).sum(axis=1), rows.index)


def rated(table: pd.DataFrame) -> pd.DataFrame:
    return table[table.extr.notna()]


def unrated(table: pd.DataFrame) -> pd.DataFrame:
    return table[table.extr.isna()]


def complete_cases(table: pd.DataFrame, *score_cols: str) -> pd.DataFrame:
    return rated(table).dropna(subset=[*FEATURES, *score_cols])


def with_measurements(table: pd.DataFrame, measurements: pd.DataFrame) -> pd.DataFrame:
    """Replace a feature table's measurements. Unused columns are constant, so they get pruned."""
    overrides = dict(zip(MEASUREMENTS, (measurements[name] for name in measurements)))
    return table.assign(**dict.fromkeys(MEASUREMENTS, 0.0) | overrides)


def with_lexicon(
    data: Data, entries: Sequence[tuple[str, str]], tmp_dir: Path
) -> pd.DataFrame:
    """Build the feature table from a custom lexicon, mapping its categories onto ``EMOTIONS``.

    Unused emotion columns are constant, so they get pruned.
    """
    category_map = dict(
        zip(sorted({category for _, category in entries} - {"0"}), EMOTIONS)
    )
    write_tables(
        tmp_dir, {"emotion_lexicon": [(w, category_map.get(c, c)) for w, c in entries]}
    )
    for table_path in data.folder.glob("*.parquet"):
        if table_path.stem != "emotion_lexicon":
            (tmp_dir / table_path.name).symlink_to(table_path)
    return Data(data.spark, tmp_dir).features


def custom_submission(
    table: pd.DataFrame, targets: Mapping[str, pd.Series]
) -> list[tuple]:
    """Return submission rows for custom targets. Rows with a non-null first target are rated."""
    table = table.assign(extr=next(iter(targets.values())))
    candidates, predicted = kept(table), {}
    for name, scores in targets.items():
        df = table.assign(target=scores)
        model = LeastSquares(
            rated(df), "target", screen_features(df, candidates, "target").index
        )
        predicted[name] = model.predict(unrated(df))
    vloggers = sorted(unrated(table).index)
    return [
        (f"{vlogger}_{name}", predicted[name][vlogger])
        for vlogger in vloggers
        for name in sorted(targets)
    ]


def folds(ids: Sequence[str]) -> np.ndarray:
    return np.array([zlib.crc32(vlogger.encode()) % 5 for vlogger in ids])


def prune_features(table: pd.DataFrame, cutoff: float = 0.75) -> list[tuple]:
    """Return each feature's pruning status, recomputing correlations after every drop."""
    rows = complete_cases(table)
    remaining = [name for name in FEATURES if rows[name].nunique() > 1]
    results = [
        (name, "constant", None, None, None)
        for name in FEATURES
        if name not in remaining
    ]
    for step in itertools.count(1):
        corr = rows[remaining].corr()
        pairs = {
            pair: abs(corr.at[pair]) for pair in itertools.combinations(remaining, 2)
        }
        max_corr = max(pairs.values(), default=0)
        if max_corr <= cutoff:
            return results + [(name, "kept", None, None, None) for name in remaining]
        first, second = next(
            pair for pair, value in pairs.items() if value >= max_corr - 1e-9
        )
        mean_first, mean_second = (
            corr[name].drop(name).abs().mean() for name in (first, second)
        )
        dropped, retained = (
            (first, second) if mean_first > mean_second + 1e-9 else (second, first)
        )
        results.append((dropped, "dropped", step, retained, corr.at[dropped, retained]))
        remaining.remove(dropped)


def kept(table: pd.DataFrame, cutoff: float = 0.75) -> list[str]:
    return [
        name for name, status, *_ in prune_features(table, cutoff) if status == "kept"
    ]


def screen_features(
    table: pd.DataFrame, candidates: Sequence[str], target: str, threshold: float = 0.1
) -> pd.Series:
    corr = (
        complete_cases(table, target)[[*candidates, target]].corr()[target].drop(target)
    )
    return corr[corr.abs() >= threshold]


def fit_trait_models(
    table: pd.DataFrame, cutoff: float = 0.75, threshold: float = 0.1
) -> dict[str, LeastSquares]:
    candidates = kept(table, cutoff)
    return {
        trait: LeastSquares(
            rated(table), y, screen_features(table, candidates, y, threshold).index
        )
        for trait, y in TRAITS.items()
    }


def predictions(table: pd.DataFrame, **thresholds: float) -> pd.DataFrame:
    """Predict scores for unrated vloggers, with one column per trait."""
    models = fit_trait_models(table, **thresholds)
    return pd.DataFrame(
        {TRAITS[t]: model.predict(unrated(table)) for t, model in models.items()}
    )


def measurement_predictions(data: Data, features: Sequence[str]) -> pd.DataFrame:
    """Predict scores for unrated vloggers from measurements only, training on complete cases."""
    query = "SELECT DISTINCT * FROM audiovisual LEFT JOIN trait_scores USING (vlog_id)"
    table = (
        data.sql(query)
        .to_pandas()
        .set_index("vlog_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    train_df = table.dropna(subset=[*features, *SCORES])
    models = {score: LeastSquares(train_df, score, features) for score in SCORES}
    return pd.DataFrame(
        {score: model.predict(unrated(table)) for score, model in models.items()}
    )


def submission(wide_df: pd.DataFrame) -> list[tuple[str, float]]:
    """Unpivot predictions into submission rows, sorted by vlogger and trait."""
    return [
        (f"{vlogger}_{trait}", wide_df.at[vlogger, TRAITS[trait]])
        for vlogger in sorted(wide_df.index)
        for trait in sorted(TRAITS)
    ]


class CommonsMath:
    """Reference distributions from the Apache Commons Math library bundled with Spark."""

    def __init__(self, spark: SparkSession):
        self.library = spark._jvm.org.apache.commons.math3

    def f_tail(self, f: float, df_model: int, df_error: int) -> float:
        x = df_error / (df_error + df_model * float(f))
        return _flush_to_zero(
            self.library.special.Beta.regularizedBeta(x, df_error / 2, df_model / 2)
        )

    def t_two_sided(self, t: float, df: int) -> float:
        return _flush_to_zero(2 * self._t(df).cumulativeProbability(-abs(float(t))))

    def t_quantile(self, probability: float, df: int) -> float:
        return self._t(df).inverseCumulativeProbability(probability)

    def _t(self, df: int):
        return self.library.distribution.TDistribution(float(df), 1e-13)


def _flush_to_zero(probability: float) -> float:
    return probability if probability >= 1e-300 else 0.0


def _design_matrix(rows: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[list(features)].to_numpy(float)])


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1e-300)

"""Learn a topic lexicon from the corpus by clustering words that the same speakers tend to use.

Correspondence analysis embeds each word based on how its usage varies between speakers, and words
with similar directions form a topic (compare Preoţiuc-Pietro, Lampos and Aletras 2015). Common
filler words cannot dominate the topics, and scoring is a lexicon join, as it is for emotions.

Embeddings are computed by block power iteration on the sparse counts: a word's vector is the sum of
its speakers' vectors and vice versa. Neither set of vectors is collected to the driver.

The input is a table of word counts with the columns key, ``word`` and ``n``.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from traitlens.functions.sql import literal
from traitlens.models.share_matrix import ShareMatrix
from traitlens.operators.reshape import aggregate
from traitlens.operators.words import join_words
from traitlens.runtime.batches import as_lists, from_lists, reduce_batches
from traitlens.runtime.sizing import repartition_by_size
from traitlens.runtime.storage import (
    freeing_shuffles,
    materialize,
    rotate_staging_paths,
    new_staging_path,
    temporary_stages,
)
from traitlens.schema import ID

# Pseudo-count, in tokens, that smooths a speaker's shares towards the corpus distribution.
_PRIOR_TOKENS = 30

# A word's weight in the axes rises smoothly with its speaker count, reaching half at this value.
_PRIOR_SPEAKERS = 50

# Oversampling speeds up convergence of the leading axes (Halko et al. 2011).
_OVERSAMPLING_DIMENSIONS = 9

_CLUSTERING_STEPS = 6


def learn_topics(
    counts: DataFrame, topics: int, key: str = ID, steps: int = 6
) -> DataFrame:
    """Assign each word a ``topic`` after running ``steps`` power iterations.

    ``strength`` is the word's projection onto its topic's centroid. ``use`` is the sum of its
    per-speaker token shares, so that no single high-volume speaker dominates the baseline.
    """
    spark = counts.sparkSession
    n_dims = topics - 1 + _OVERSAMPLING_DIMENSIONS
    output_path = new_staging_path(spark)
    with temporary_stages(spark), freeing_shuffles(spark):
        shares = ShareMatrix(counts, key, n_dims, _PRIOR_TOKENS)
        paths = rotate_staging_paths(spark)
        words = materialize(shares.sum_random_speakers(), next(paths))
        for _ in range(steps - 1):
            loadings = materialize(_Axes.of(words, n_dims).pulls(words), next(paths))
            words = materialize(shares.sum_pulled_speakers(loadings), next(paths))
        # Mixtures of k topics vary along k - 1 axes; any further axis would add only noise.
        coords = materialize(
            _Axes.of(words, n_dims).places(words, max(topics - 1, 1)), output_path
        )
    return _spherical_kmeans(coords, topics)


def topic_shares(
    counts: DataFrame, lexicon: DataFrame, topics: int, key: str = ID
) -> DataFrame:
    """Compute each speaker's topic shares (``topic_0``, ``topic_1``, ...), which sum to 1.

    Smoothing keeps speakers with few lexicon matches close to the corpus distribution.
    """
    usage = dict(aggregate(lexicon, ["topic"], use="sum(use)").collect())
    denominator = f"sum(if(topic IS NULL, 0, n)) + {_PRIOR_TOKENS}"
    shares = {}
    for topic in range(topics):
        prior = literal(
            _PRIOR_TOKENS * usage.get(topic, 0) / (sum(usage.values()) or 1)
        )
        shares[f"topic_{topic}"] = (
            f"(sum(if(topic = {topic}, n, 0)) + {prior}) / ({denominator})"
        )
    tagged = join_words(counts, lexicon.select("word", "topic"), "left").select(
        key, "topic", "n"
    )
    # Repartition by key first, or every task holds partial aggregates for nearly every speaker.
    return aggregate(repartition_by_size(tagged, key), [key], **shares)


@dataclass(frozen=True, eq=False)
class _Axes:
    """Linear transform from summed word vectors to centred, uncorrelated coordinates."""

    rotation: np.ndarray
    spread: np.ndarray
    usual_pull: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, n_dims: int) -> "_Axes":
        def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
            sums, weight = _sums_and_weights(batch)
            return np.vstack([(sums * weight**2).T @ sums, sums.sum(axis=0)])

        zeros = np.zeros((n_dims + 2, n_dims + 1))
        *gram, totals = reduce_batches(
            words.drop("word"), compute_cross_products, np.add, zeros
        )
        gram = np.array(gram)
        total_usage = totals[-1] or 1
        centring = np.vstack([np.eye(n_dims), -totals[:-1] / total_usage])
        eigenvalues, eigenvectors = np.linalg.eigh(centring.T @ gram @ centring)
        is_nonzero = eigenvalues > 1e-12 * np.trace(gram[:-1, :-1])
        rotation = (centring @ eigenvectors * is_nonzero)[:, ::-1]
        scale = np.sqrt(np.where(is_nonzero, eigenvalues, 1))[::-1]
        return cls(rotation, scale, gram[-1] @ rotation / total_usage)

    def pulls(self, words: DataFrame) -> DataFrame:
        """Return each word's loading ``vector``: how using it shifts a speaker from the mean."""

        def compute_loadings(batch: pa.RecordBatch) -> pa.RecordBatch:
            sums, weight = _sums_and_weights(batch)
            vectors = (sums * weight**2 @ self.rotation - self.usual_pull) / self.spread
            return pa.record_batch({"word": batch["word"], "vector": as_lists(vectors)})

        return words.mapInArrow(
            partial(map, compute_loadings), "word string, vector array<double>"
        )

    def places(self, words: DataFrame, n_dims: int) -> DataFrame:
        """Project each word's ``vector`` onto the leading ``n_dims`` axes."""

        def project(batch: pa.RecordBatch) -> pa.RecordBatch:
            sums, weight = _sums_and_weights(batch)
            vectors = as_lists(sums * weight @ self.rotation[:, :n_dims])
            return batch.select(["word", "use"]).append_column("vector", vectors)

        schema = "word string, use double, vector array<double>"
        return words.mapInArrow(partial(map, project), schema)


def _sums_and_weights(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's summed vector with ``use`` appended, and its standardisation weight."""
    usage = batch["use"].to_numpy()
    n_speakers = batch["n"].to_numpy()
    weight = n_speakers / (n_speakers + _PRIOR_SPEAKERS) / np.sqrt(usage)
    return np.column_stack([from_lists(batch["vector"]), usage]), weight[:, None]


def _spherical_kmeans(embeddings: DataFrame, topics: int) -> DataFrame:
    """Cluster all words with spherical k-means, giving longer vectors more weight."""
    vectors = embeddings.select("vector")
    initial_centroids = reduce_batches(
        vectors,
        lambda batch: _init_centroids(from_lists(batch["vector"]), topics),
        lambda left, right: _init_centroids(np.array([*left, *right]), topics),
        empty=[],
    )
    centroids = _normalise_columns(
        np.array(initial_centroids or np.zeros((topics, 1))).T
    )

    def sum_by_cluster(centroids: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        points = from_lists(batch["vector"])
        projections = points @ centroids
        return points.T @ (projections * np.eye(topics)[projections.argmax(axis=1)])

    for _ in range(_CLUSTERING_STEPS):
        sum_batch = partial(sum_by_cluster, centroids)
        centroids = _normalise_columns(
            reduce_batches(vectors, sum_batch, np.add, 0 * centroids)
        )

    def assign_topics(batch: pa.RecordBatch) -> pa.RecordBatch:
        projections = from_lists(batch["vector"]) @ centroids
        topic = projections.argmax(axis=1).astype(np.int32)
        strength = projections.max(axis=1)
        return pa.record_batch(
            {
                "word": batch["word"],
                "topic": topic,
                "strength": strength,
                "use": batch["use"],
            }
        )

    schema = "word string, topic int, strength double, use double"
    return embeddings.mapInArrow(partial(map, assign_topics), schema)


def _init_centroids(points: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Pick centroids greedily, each time taking the point least explained by the earlier ones."""
    squared_norms = np.square(points).sum(axis=1)
    centroids = []
    max_projection = np.zeros(len(points))
    for _ in range(n_clusters):
        centroids.append(points[np.argmax(squared_norms - np.square(max_projection))])
        max_projection = np.maximum(
            max_projection, points @ _normalise_columns(centroids[-1])
        )
    return centroids


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=0)
    return matrix / np.where(norms > 0, norms, 1)

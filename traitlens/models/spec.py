"""Model configuration: feature and target columns, selection thresholds and validation folds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from traitlens.functions.sql import quote
from traitlens.functions.values import assign_fold
from traitlens.schema import FEATURES, ID, LABEL, TRAITS


@dataclass(frozen=True)
class ModelSpec:
    """The columns of a modelling table and its feature selection settings.

    Attributes:
        features: Candidate feature columns. Their order breaks ties, including between duplicates.
        targets: A mapping from trait name to score column.
        label: The score column that marks a training row when it is not null.
        key: The column that identifies a row.
        cutoff: The absolute correlation between two features above which one is pruned.
        threshold: The minimum absolute correlation with a trait for a feature to be selected.
        folds: The number of cross-validation folds.
    """

    features: tuple[str, ...] = FEATURES
    targets: Mapping[str, str] = field(default_factory=TRAITS.copy)
    label: str = LABEL
    key: str = ID
    cutoff: float = 0.75
    threshold: float = 0.1
    folds: int = 5

    @property
    def rated(self) -> str:
        """The SQL predicate for labelled training rows."""
        return f"{quote(self.label)} IS NOT NULL"

    @property
    def unrated(self) -> str:
        """The SQL predicate for unlabelled rows to be scored."""
        return f"{quote(self.label)} IS NULL"

    @property
    def fold(self) -> str:
        """The SQL expression for a row's fold."""
        return assign_fold(quote(self.key), self.folds)

    @property
    def held_out(self) -> str:
        """The SQL predicate for fold 0, the holdout set for a single train/test split."""
        return f"({self.fold} = 0)"


TRAIT_SPEC = ModelSpec()

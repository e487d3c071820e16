"""Tests that retraining matches a fresh run on tables with the deliveries already applied."""

import pyarrow.parquet as pq

from tests.support import brute_force
from tests.support.data import Data, assert_same_rows, assert_submission
from traitlens.plans import retraining_sql
from traitlens.plans.retraining import retrain_on_deliveries
from traitlens.schema import TRAITS

UPDATED_TABLE_SQL = {
    "vloggers": retraining_sql.UPDATED_VLOGGERS,
    "trait_scores": retraining_sql.UPDATED_TRAIT_SCORES,
    "audiovisual": retraining_sql.UPDATED_AUDIOVISUAL,
}
UNCHANGED_TABLES = ("transcripts", "stop_words", "emotion_lexicon", "polarity_lexicon")


def test_retraining_updates_tables_models_and_predictions(data, tmp_path):
    output = tmp_path / "output"

    result = data.run(retrain_on_deliveries, str(output))

    for name, statement in (
        UPDATED_TABLE_SQL | {name: f"FROM {name}" for name in UNCHANGED_TABLES}
    ).items():
        pq.write_table(data.sql(statement), tmp_path / f"{name}.parquet")
    for name in UPDATED_TABLE_SQL:
        assert_same_rows(
            pq.read_table(output / name), pq.read_table(tmp_path / f"{name}.parquet")
        )
        assert "reason" in pq.read_table(output / f"{name}_quarantine").column_names
    new_predictions = brute_force.predictions(Data(data.spark, tmp_path).features)
    old_predictions = brute_force.predictions(data.features).reindex(
        new_predictions.index
    )
    expected = [
        (
            vlog_id,
            trait,
            new_predictions.at[vlog_id, target],
            old_predictions.at[vlog_id, target],
        )
        for vlog_id in new_predictions.index
        for trait, target in TRAITS.items()
    ]
    assert_same_rows(result, expected)
    assert_submission(output, "Expected", brute_force.submission(new_predictions))

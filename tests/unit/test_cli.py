"""Tests for the command-line interface."""

import pytest

from tests.support import brute_force
from tests.support.data import assert_same_rows
from traitlens import cli
from traitlens.sources.outputs import read_table


def test_options_match_job_parameters():
    parse = cli.build_parser().parse_args

    args = parse(["predict_traits_from_files", "in", "lists", "out", "--cutoff", "0.9"])
    assert (args.input_dir, args.output) == ("in", "out")
    assert (args.cutoff, args.threshold) == (0.9, 0.1)
    assert parse(
        ["approx_feature_quantiles", "in", "--percents", "5", "95"]
    ).percents == [5, 95]
    assert parse(["gender_trend_lines", "in", "--pairs", "joy:Agr"]).pairs == [
        ("joy", "Agr")
    ]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_prints_and_saves_result(awkward, tmp_path, capsys):
    options = ["--cutoff", "0.5", "--save-in", str(tmp_path), "--show", "1"]

    cli.main(["prune_correlated_features", str(awkward.folder), *options])

    assert "only showing top 1 row" in capsys.readouterr().out
    saved_df = read_table(awkward.spark, f"{tmp_path}/prune_correlated_features")
    assert_same_rows(saved_df, brute_force.prune_features(awkward.features, cutoff=0.5))

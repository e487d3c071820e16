"""Test conversation repair against row-by-row dynamic programming. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    create_documents_df,
    generate_text,
    sha256,
    read_table_rows,
)
from traitlens.llm import jobs
from traitlens.llm.conversation_repair import (
    DEFAULT_COSTS,
    repair_report,
    repaired_turns,
)
from traitlens.llm.edit_paths import (
    ENDED,
    START,
    EditCosts,
    EditPlanner,
    TransferMatrices,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# With the default costs, deleting a row is always preferred over inserting one.
CHEAP_INSERTIONS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)

ROW_STRATEGY = st.tuples(st.sampled_from("suaua?"), st.sampled_from("...bdt"))
COST_STRATEGY = st.integers(0, 3)


def plan_edits(
    conversations: list[tuple[str, str]], costs: EditCosts
) -> list[tuple[int, str]]:
    initials, faults = map(pa.array, zip(*conversations, strict=True))
    boundary_states = (np.full(len(conversations), state) for state in (START, ENDED))
    edits = EditPlanner(costs).edits(initials, faults, *boundary_states)
    return list(zip(edits.cost.tolist(), edits.audit.to_pylist(), strict=True))


def make_malformed_rows(key: int | None, n_rows: int) -> list[tuple]:
    rng = random.Random(key or 0)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "admin", "User", "", None]
    rows = []
    for turn in range(n_rows):
        role = roles[turn % 2] if rng.random() < 0.7 else rng.choice(roles)
        text = f"Line {rng.randrange(2 * n_rows)}" + rng.choice(
            [".", ".", "!\n", "? ", ""]
        )
        text = rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.1 else text
        copies = rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
        rows += [(key, rng.choice([turn] * 8 + [turn - 1, None]), role, text)] * copies
    return rows


def expected_repairs(
    rows: list[tuple], costs: EditCosts
) -> tuple[list[tuple], list[tuple]]:
    conversations = defaultdict(list)
    reports = []
    turns = []
    for key, *row in rows:
        conversations[key].append(row)
    for key, conversation in conversations.items():
        report, repaired = brute_force.repair(conversation, costs)
        reports.append((key, *report))
        turns += [(key, turn, *row) for turn, row in enumerate(repaired)]
    return reports, turns


def test_reference_audit_matches_exhaustive_search():
    costs = CHEAP_INSERTIONS
    cost_by_edit = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
    insertions = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua")]
    for initials in (
        sequence for size in range(4) for sequence in product("sua?", repeat=size)
    ):
        choices = [insertions]
        for initial in initials:
            choices += [[("K", initial), ("R", "u"), ("R", "a"), ("D", "")], insertions]
        candidates = (
            map("".join, zip(*steps, strict=True)) for steps in product(*choices)
        )
        valid_audits = (
            audit for audit, roles in candidates if re.fullmatch("(s?(ua)+)?", roles)
        )
        best = min((sum(map(cost_by_edit.get, audit)), audit) for audit in valid_audits)
        assert brute_force.min_cost_audit(initials, "." * len(initials), costs) == best


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(ROW_STRATEGY, min_size=1), min_size=1),
    st.integers(1, 4),
    st.builds(
        EditCosts,
        COST_STRATEGY,
        COST_STRATEGY,
        COST_STRATEGY.filter(bool),
        COST_STRATEGY,
    ),
)
def test_grammar_based_planner_matches_reference_audits(conversations, repeats, costs):
    encoded = [
        tuple(map("".join, zip(*rows * repeats, strict=True)))
        for rows in conversations * 2
    ]

    assert plan_edits(encoded, costs) == [
        brute_force.min_cost_audit(*conv, costs) for conv in encoded
    ]


def test_rule_matrices_are_reused_across_conversations(monkeypatch):
    rule_counts = []
    add_rules = TransferMatrices.add_rules

    def add_rules_spy(matrices, left, right):
        rule_counts.append(len(left))
        return add_rules(matrices, left, right)

    monkeypatch.setattr(TransferMatrices, "add_rules", add_rules_spy)
    conversations = [("s" + "ua" * 50, "." * 101), ("ua" * 20 + "u", "." * 41)] * 500

    assert set(plan_edits(conversations, DEFAULT_COSTS)) == {
        (0, "K" * 101),
        (2, "K" * 40 + "D"),
    }
    assert sum(rule_counts) < 30


def test_report_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 4, "user", "Hello to you. "),
        (7, 5, "user", " \n"),
        (7, 6, "assistant", "As I was say"),
    ]
    report_df = repair_report(create_documents_df(spark, rows, SCHEMA))

    repaired = "system:Be brief.\nuser:Hello?\nassistant:Hello to you. "
    assert_rows(report_df, [(7, 2, 1, 1, 1, 3, 7, "KKDRDD", sha256(repaired))])


@pytest.mark.parametrize(
    ("costs", "stretch_bytes"), [(DEFAULT_COSTS, 2**20), (CHEAP_INSERTIONS, 600)]
)
def test_repairs_edge_cases_and_conversation_spanning_many_tasks(
    spark, cluster_like, costs, stretch_bytes
):
    rows = [
        row
        for key in (None, *range(1, 60))
        for row in make_malformed_rows(key, 1 + (key or 0) % 12)
    ]
    rows += make_malformed_rows(30, 900) + [(70, 3, "user", "Again.")] * 300
    rows += [
        (71, None, None, None),
        (72, 0, "user", generate_text(1, 40_000) + "."),
        (72, 9, "a", "So."),
    ]
    rows += [(73, 0, "user", f"{'x' * 64} {i}.") for i in range(6)]
    random.Random(0).shuffle(rows)
    df = create_documents_df(spark, rows, SCHEMA)
    options = {"costs": costs, "stretch_bytes": stretch_bytes}

    reports, turns = expected_repairs(rows, costs)
    assert_rows(repair_report(df, **options), reports)
    assert_rows(repaired_turns(df, **options), turns)


def test_report_supports_custom_column_names_and_empty_conversations(spark):
    schema = "`chat.id` string, number_ int, faults string, audit string"
    column_names = {
        "key": "chat.id",
        "turn": "number_",
        "role": "faults",
        "text": "audit",
    }
    df = create_documents_df(
        spark, [("a", 1, "user", "Hi."), ("b", 1, "user", "Hi.")] * 2, schema
    )
    empty_report = 0, 0, 0, 0, 0, 0, "", sha256("")

    report_df = repair_report(df.filter("`chat.id` = 'a'"), **column_names, expected=df)
    assert_rows(
        report_df, [("a", 0, 0, 1, 0, 1, 4, "DD", sha256("")), ("b", *empty_report)]
    )
    assert report_df.columns[0] == "chat.id"


def test_empty_input_returns_empty_result(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)

    assert repair_report(empty_df).isEmpty()
    assert repaired_turns(empty_df).isEmpty()


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_jobs_match_reference_on_sample_data(sample):
    rows = read_table_rows(sample, "conversations", "conv_id", "turn", "role", "text")

    reports, turns = expected_repairs(rows, DEFAULT_COSTS)
    assert_rows(sample.run(jobs.audit_conversations), reports)
    assert_rows(sample.run(jobs.repair_conversations), turns)

"""Detect faults in conversations and enforce role alternation with minimum-cost edits.

A valid conversation is empty, or has an optional system row followed by user/assistant pairs.
Roles are identified by their first letter. A row has at most one fault, the first that applies:

* *blank*: its text contains only ASCII whitespace;
* *duplicate*: an earlier row of the conversation has the same role and text;
* *truncated*: its text, ignoring trailing whitespace, does not end in ``.``, ``!`` or ``?``.

The edit operations are Keep, Rerole (relabel as user or assistant), Delete (required for blank and
duplicate rows) and Insert (add an empty row). Their initials form the *audit* string. Ties in cost
go to the repair whose audit string comes first in ASCII order.

Rows are ordered by turn, nulls first. Ties are broken by role, then the first 64 characters of the
text, then its SHA-256. Rows with a null key form one conversation, and a null role or text is
treated as empty. Other columns are ignored, and empty input produces empty output.

Rows are range-partitioned, sorted and split into *segments* of bounded size (``stretch_bytes``).
Nearly every segment is a complete conversation; any other is a *part*. Only the transfer matrices
of a conversation's parts are brought together, to resolve the states at their boundaries. Each
part is then repaired independently.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, is_in, quote
from traitlens.llm.arrays import (
    rebatch_by_bytes,
    strings_to_bytes,
    to_list_array,
    lengths_to_offsets,
    find_runs,
    bytes_to_strings,
)
from traitlens.llm.edit_paths import (
    BLANK,
    DUPLICATE,
    ENDED,
    INITIALS,
    N_STATES,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    EditPlanner,
    Edits,
    TransferMatrices,
)
from traitlens.llm.rows import get_sql_type, sanitize_text
from traitlens.llm.staging import stage
from traitlens.operators.reshape import aggregate
from traitlens.runtime.batches import as_lists, from_lists
from traitlens.runtime.sizing import task_count

DEFAULT_COSTS = EditCosts()
SEGMENT_BYTES = 2**20

_PREFIX_CHARS = 64

# Segment numbers store the partition id above this many bits, so they increase in row order.
_RANGE_SHIFT = 33

# Segments share one grammar per batch of this many rows.
_GRAMMAR_ROWS = 2**17

_REPORT_ROWS = 4_096
_FAULT_NAMES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_REPORT_METRICS = ("gaps", *_FAULT_NAMES, "illegal", "cost")
_VALID_TRANSITIONS = ("su", "ua", "au")

_TURNS_TYPE = "array<struct<turn: bigint, role: string, text: string>>"
_MATRIX_SCHEMA = "costs array<double>, ranks array<tinyint>"
_STATES_SCHEMA = "number bigint, enter bigint, leave bigint"

Batches = Iterator[pa.RecordBatch]


def repaired_turns(
    conversations: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: EditCosts = DEFAULT_COSTS,
    stretch_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return the repaired conversation rows, with ``turn`` renumbered consecutively from 0.

    ``source_turn`` is the row's original turn, or null for an inserted row. See the module
    docstring for the repair rules and the handling of nulls, ties and other columns.
    """
    complete, parts = _repair(
        _select_input_columns(conversations, key, turn, role, text),
        costs,
        stretch_bytes,
    )
    parts = stage(parts.select("id", "number", "repaired"))
    sizes = parts.selectExpr("id", "number", "size(repaired) AS n")
    start_expr = "sum(n) OVER (PARTITION BY id ORDER BY number) - n AS start"
    parts_with_start = parts.join(
        sizes.selectExpr("number", start_expr), "number"
    ).drop("number")
    segments = complete.selectExpr("id", "repaired", "0L AS start").union(
        parts_with_start
    )
    return segments.selectExpr(
        "id", "start", "posexplode(repaired) AS (place, row)"
    ).selectExpr(
        f"id AS {quote(key)}",
        f"start + place AS {quote(turn)}",
        f"row.role AS {quote(role)}",
        f"row.text AS {quote(text)}",
        "row.turn AS source_turn",
    )


def repair_report(
    conversations: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    costs: EditCosts = DEFAULT_COSTS,
    stretch_bytes: int = SEGMENT_BYTES,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return one row per conversation summarising its faults and its repair.

    ``gaps`` counts the missing turn numbers between the first and last turn. ``blank``,
    ``duplicate`` and ``truncated`` count faulty rows, and ``illegal`` counts invalid role
    transitions between adjacent rows. ``cost`` and ``audit`` describe the repair, and
    ``repaired_sha256`` is the hash of the repaired conversation as ``role:text`` lines.

    Keys in ``expected`` that have no input rows are reported as empty conversations. See the module
    docstring for the repair rules and the handling of nulls, ties and other columns.
    """
    complete, parts = _repair(
        _select_input_columns(conversations, key, turn, role, text),
        costs,
        stretch_bytes,
    )
    lines_expr = (
        "array_join(transform(repaired, row -> concat(row.role, ':', row.text)), '\\n')"
    )
    columns = ("* EXCEPT (repaired)", f"binary({lines_expr}) AS lines")
    # SHA-256 digests cannot be merged, so a conversation's parts are hashed in order in one task.
    sorted_parts = (
        parts.selectExpr(*columns)
        .repartition("id")
        .sortWithinPartitions("id", "number")
    )
    metric_fields = ", ".join(f"{name} bigint" for name in _REPORT_METRICS)
    schema = f"id {get_sql_type(complete, 'id')}, {metric_fields}, audit string, repaired_sha256 string"
    report = (
        complete.selectExpr(*columns)
        .union(sorted_parts)
        .mapInArrow(_build_reports, schema)
    )
    if expected is not None:
        expected_keys = expected.select(F.col(quote(key)).alias("expected")).distinct()
        report = report.join(
            expected_keys, F.expr("id <=> expected"), "full"
        ).selectExpr(
            "coalesce(id, expected) AS id",
            *(f"coalesce({name}, 0L) AS {name}" for name in _REPORT_METRICS),
            "coalesce(audit, '') AS audit",
            "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
        )
    return report.withColumnRenamed("id", key)


def _select_input_columns(
    conversations: DataFrame, key: str, turn: str, role: str, text: str
) -> DataFrame:
    columns = (
        quote(key),
        F.col(quote(turn)).cast("bigint"),
        sanitize_text(role),
        sanitize_text(text),
    )
    return conversations.select(*columns).toDF("id", "turn", "role", "text")


def _repair(
    df: DataFrame, costs: EditCosts, stretch_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Repair all segments, returning the complete conversations and the parts separately."""
    if not 0 < stretch_bytes <= 16 * SEGMENT_BYTES:
        raise ValueError(f"stretch_bytes must be from 1 to {16 * SEGMENT_BYTES}")
    planner = EditPlanner(costs)
    segments = stage(_split_into_segments(df, stretch_bytes))
    complete = segments.filter("is_whole").selectExpr(
        "*", f"{START} AS enter", f"{ENDED} AS leave"
    )
    parts = segments.filter("NOT is_whole")
    part_matrices = stage(_compute_part_matrices(parts, planner))
    part_states = part_matrices.select("number", "faults").join(
        _resolve_boundary_states(part_matrices), "number"
    )
    schema = (
        f"id {get_sql_type(df, 'id')}, number bigint, initials string, faults string,"
        f" turn_numbers array<bigint>, cost bigint, audit string, repaired {_TURNS_TYPE}"
    )
    repair_partition = partial(_repair_segments, planner=planner)
    parts = parts.drop("faults").join(part_states, "number")
    return complete.mapInArrow(repair_partition, schema), parts.mapInArrow(
        repair_partition, schema
    )


def _split_into_segments(df: DataFrame, stretch_bytes: int) -> DataFrame:
    sort_keys = [
        "id",
        "turn",
        "role",
        F.left("text", F.lit(_PREFIX_CHARS)),
        F.sha2("text", 256),
    ]
    # Salt with the source partition id so that even identical rows can span several partitions.
    partitioned = df.withColumn("reader", F.spark_partition_id()).repartitionByRange(
        task_count(df.sparkSession), *sort_keys, "reader"
    )
    role_initial = "left(role, 1)"
    last_char = f"right(rtrim({literal(whitespace)}, text), 1)"
    classified = partitioned.sortWithinPartitions(*sort_keys).selectExpr(
        *df.columns,
        f"if({is_in(role_initial, INITIALS)}, {role_initial}, '{INITIALS[-1]}') AS initial",
        f"""CASE
            WHEN {is_in(last_char, ".!?")} THEN '{SOUND}'
            WHEN {last_char} = '' THEN '{BLANK}'
            ELSE '{TRUNCATED}'
        END AS fault""",
    )
    return classified.mapInArrow(
        partial(_build_segments, stretch_bytes=stretch_bytes),
        f"id {get_sql_type(df, 'id')}, number bigint, is_whole boolean,"
        f" initials string, faults string, turns {_TURNS_TYPE}",
    )


def _build_segments(batches: Batches, stretch_bytes: int) -> Batches:
    """Group sorted rows into segments. Only the first and last segment of a batch can be parts."""
    next_number = TaskContext.get().partitionId() << _RANGE_SHIFT
    for batch in rebatch_by_bytes(batches, "text", stretch_bytes):
        ids, roles, texts = (
            batch[name].dictionary_encode("encode").indices.to_numpy().astype(np.int64)
            for name in ("id", "role", "text")
        )
        _, first_indices = np.unique(
            (ids * len(batch) + roles) * len(batch) + texts, return_index=True
        )
        faults = _mark_duplicates(
            batch["fault"], np.delete(np.arange(len(batch)), first_indices)
        )
        offsets = lengths_to_offsets(find_runs(ids)[1])
        segment_indices = np.arange(len(offsets) - 1)
        turns = batch.select(["turn", "role", "text"]).to_struct_array()
        yield pa.record_batch(
            {
                "id": batch["id"].take(offsets[:-1]),
                "number": next_number + segment_indices,
                "is_whole": (segment_indices > 0)
                & (segment_indices < segment_indices[-1]),
                "initials": pc.binary_join(
                    to_list_array(batch["initial"], offsets), ""
                ),
                "faults": pc.binary_join(to_list_array(faults, offsets), ""),
                "turns": to_list_array(turns, offsets),
            }
        )
        next_number += len(segment_indices)


def _mark_duplicates(faults: pa.Array, indices: np.ndarray) -> pa.Array:
    """Mark non-blank rows as duplicates. ``indices`` refer to the concatenated fault strings."""
    fault_codes, offsets = strings_to_bytes(faults)
    marked = np.frombuffer(fault_codes, np.uint8).copy()
    marked[indices[marked[indices] != ord(BLANK)]] = ord(DUPLICATE)
    return bytes_to_strings(marked.tobytes(), offsets)


def _compute_part_matrices(parts: DataFrame, planner: EditPlanner) -> DataFrame:
    """Compute each part's transfer matrix, adding cross-part duplicates to its ``faults``.

    ``leader`` is the number of the conversation's first part in the same range partition.
    """

    def compute_matrices(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "faults", _GRAMMAR_ROWS):
            offsets = lengths_to_offsets(pc.binary_length(batch["faults"]).to_numpy())
            part_indices = pc.list_parent_indices(batch["repeats"]).to_numpy()
            duplicate_indices = (
                offsets[part_indices] + batch["repeats"].flatten().to_numpy()
            )
            faults = _mark_duplicates(batch["faults"], duplicate_indices)
            is_last = batch["is_last"].to_numpy(zero_copy_only=False)
            matrices = _matrix_columns(
                *planner.matrices(batch["initials"], faults, is_last)
            )
            key_columns = {name: batch[name] for name in ("id", "number", "leader")}
            yield pa.record_batch({**key_columns, "faults": faults, **matrices})

    part_metadata = parts.selectExpr(
        "number",
        f"min(number) OVER (PARTITION BY id, number >> {_RANGE_SHIFT}) AS leader",
        "number = max(number) OVER (PARTITION BY id) AS is_last",
    )
    enriched = parts.select("id", "number", "initials", "faults").join(
        part_metadata, "number"
    )
    return enriched.join(
        _find_cross_part_duplicates(parts), "number", "left"
    ).mapInArrow(
        compute_matrices,
        f"id {get_sql_type(parts, 'id')}, number bigint, leader bigint, faults string, {_MATRIX_SCHEMA}",
    )


def _find_cross_part_duplicates(parts: DataFrame) -> DataFrame:
    """Return, for each part, the positions of rows that duplicate a row in an earlier part.

    Text hashes are shuffled instead of the full texts.
    """
    rows = parts.selectExpr(
        "id", "number", "turns", "split(faults, '') AS fault"
    ).selectExpr("id", "number", "posexplode(arrays_zip(turns, fault)) AS (place, row)")
    dedup_key = "id, row.turns.role, unhex(sha2(row.turns.text, 256))"
    flagged = rows.filter(is_in("row.fault", [SOUND, TRUNCATED])).selectExpr(
        "number",
        "place",
        f"number > min(number) OVER (PARTITION BY {dedup_key}) AS is_repeat",
    )
    return aggregate(
        flagged.filter("is_repeat"), ["number"], repeats="collect_list(place)"
    )


def _resolve_boundary_states(part_matrices: DataFrame) -> DataFrame:
    """Return each part's entry and exit states in the minimum-cost repair.

    Matrices are multiplied per range partition, then states are backtracked across and within
    partitions. A task therefore handles either one partition's matrices or one matrix per partition.
    """
    matrices = part_matrices.drop("faults")
    schema = f"id {get_sql_type(part_matrices, 'id')}, number bigint, {_MATRIX_SCHEMA}"
    products = matrices.groupBy("leader").applyInArrow(_multiply, schema)
    with_endpoints = products.selectExpr("*", f"{START} AS enter", f"{ENDED} AS leave")
    range_states = (
        with_endpoints.groupBy("id")
        .applyInArrow(_backtrack_states, _STATES_SCHEMA)
        .toDF("leader", "enter", "leave")
    )
    return (
        matrices.join(range_states, "leader")
        .groupBy("leader")
        .applyInArrow(_backtrack_states, _STATES_SCHEMA)
    )


def _multiply(links: pa.Table) -> pa.Table:
    links = links.sort_by("number")
    matrices, root = _multiply_chain(links)
    key_columns = {name: links[name][:1] for name in ("id", "number")}
    return pa.table(
        key_columns | _matrix_columns(matrices.cost[root], matrices.rank[root])
    )


def _backtrack_states(links: pa.Table) -> pa.Table:
    links = links.sort_by("number")
    matrices, root = _multiply_chain(links)
    boundary_states = (links[name][:1].to_numpy() for name in ("enter", "leave"))
    _, entry_states, exit_states = matrices.unroll(root, *boundary_states)
    return pa.table(
        {"number": links["number"], "enter": entry_states, "leave": exit_states}
    )


def _multiply_chain(links: pa.Table) -> tuple[TransferMatrices, np.ndarray]:
    flat_arrays = (
        from_lists(links[name].combine_chunks()) for name in ("costs", "ranks")
    )
    matrices = TransferMatrices(
        *(values.reshape(-1, N_STATES, N_STATES) for values in flat_arrays)
    )
    return matrices, matrices.fold(np.arange(len(links)), np.array([len(links)]))


def _matrix_columns(cost: np.ndarray, rank: np.ndarray) -> dict[str, pa.Array]:
    matrices = {"costs": cost, "ranks": rank}
    return {
        name: as_lists(values.reshape(len(values), -1))
        for name, values in matrices.items()
    }


def _repair_segments(batches: Batches, planner: EditPlanner) -> Batches:
    # Input batches are split but never concatenated, since their texts may be large.
    for input_batch in batches:
        for batch in rebatch_by_bytes([input_batch], "faults", _GRAMMAR_ROWS):
            boundary_states = (batch[name].to_numpy() for name in ("enter", "leave"))
            edits = planner.edits(batch["initials"], batch["faults"], *boundary_states)
            rows = batch["turns"].flatten()
            offsets = lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in ("id", "number", "initials", "faults")
                    },
                    "turn_numbers": to_list_array(rows.field("turn"), offsets),
                    "cost": edits.cost,
                    "audit": edits.audit,
                    "repaired": _apply_edits(rows, edits),
                }
            )


def _apply_edits(rows: pa.StructArray, edits: Edits) -> pa.ListArray:
    (audit, offsets), (target_initials, _) = strings_to_bytes(
        edits.audit
    ), strings_to_bytes(edits.due)
    ops = np.frombuffer(audit, "S1")
    in_output, is_insert = ops != b"D", ops == b"I"
    source_rows = rows.take(
        pa.array((np.cumsum(~is_insert) - 1)[in_output], mask=is_insert[in_output])
    )
    target_roles = pc.if_else(
        np.frombuffer(target_initials, "S1")[in_output] == b"u", "user", "assistant"
    )
    roles = pc.if_else(ops[in_output] == b"K", source_rows.field("role"), target_roles)
    columns = [
        source_rows.field("turn"),
        roles,
        source_rows.field("text").fill_null(""),
    ]
    repaired = pa.StructArray.from_arrays(columns, fields=list(rows.type))
    return to_list_array(repaired, lengths_to_offsets(in_output)[offsets])


def _build_reports(batches: Batches) -> Batches:
    id_type = None

    def iter_segments() -> Iterator[dict]:
        nonlocal id_type
        for batch in batches:
            id_type = batch["id"].type
            yield from batch.to_pylist()

    reports = (
        (key, _summarise_conversation(group))
        for key, group in groupby(iter_segments(), itemgetter("id"))
    )
    while chunk := list(islice(reports, _REPORT_ROWS)):
        keys, summaries = zip(*chunk, strict=True)
        yield pa.RecordBatch.from_pylist(summaries).add_column(
            0, "id", pa.array(keys, id_type)
        )


def _summarise_conversation(segments: Iterable[dict]) -> dict:
    """Build a conversation's report, holding only one segment in memory at a time."""
    metrics = Counter()
    audits = []
    digest = hashlib.sha256()
    initials, turns, separator = "", [], b""
    for segment in segments:
        # Carry over the last role and turn from the previous segment.
        initials = initials[-1:] + segment["initials"]
        turns = sorted({*turns[-1:], *segment["turn_numbers"]} - {None})
        metrics.update(
            {name: segment["faults"].count(code) for name, code in _FAULT_NAMES.items()}
        )
        metrics["gaps"] += turns[-1] - turns[0] + 1 - len(turns) if turns else 0
        metrics["illegal"] += (
            len(initials) - 1 - sum(map(initials.count, _VALID_TRANSITIONS))
        )
        metrics["cost"] += segment["cost"]
        audits.append(segment["audit"])
        if segment["lines"]:
            digest.update(separator + segment["lines"])
            separator = b"\n"
    ordered_metrics = {name: metrics[name] for name in _REPORT_METRICS}
    return {
        **ordered_metrics,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }

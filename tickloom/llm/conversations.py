"""Repair the structure of conversations: rows of ``conv_id``, ``turn``, ``role`` and ``text``.

Window functions order each conversation and flag its faults. Tasks then compute the edits one
block of rows at a time. A multi-block conversation is never collected into one task: each block is
summarised by its cost between every pair of states, Hirschberg's algorithm over those summaries
fixes the boundary states, and each block is repaired independently. The result is the same as
repairing the whole conversation at once.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import align_batches_to_groups, sanitise_text
from tickloom.llm.tables import materialize
from tickloom.llm.turn_edits import (
    END,
    OTHER_ROLE,
    ROLE_INITIALS,
    START,
    UNUSABLE,
    EditCosts,
    Move,
    BlockMoves,
    cheapest_path,
    passage_of,
    summary,
)
from tickloom.operators.series import SEGMENT, Series, running_last, running_count
from tickloom.runtime import broadcast_if_small, spread

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]
_VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]
_SORT_COLUMNS = ("turn", "role", "text")
_BLOCK_KEYS = ["conversation", "block"]
# Columns that an edit copies from its source row, with the defaults used for insertions.
_INSERTED_ROW_DEFAULTS = {
    "turn": None,
    "role": None,
    "text": "",
    "fault": None,
    "illegal": False,
}
_TRANSITION_TYPE = pa.list_(
    pa.struct(zip(Move._fields, [*[pa.int64()] * 3, *[pa.string()] * 2]))
)
_BOUNDARY_STATES_TYPE = pa.list_(pa.struct({"entry": pa.int32(), "exit": pa.int32()}))
_AUDITS_PER_BATCH = 1024


def plan_repairs(
    conversations: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = 1024
) -> DataFrame:
    """Return the minimum-cost repair of each conversation, with one row per edit.

    ``edit`` is K (keep), R (reassign role), D (delete) or I (insert), and ``step`` gives the order.
    Each edit has a ``cost`` and a ``new_role``, which is null for deletions. Insertions have an
    empty ``text``. Other edits carry the source row's ``turn``, ``role`` and full ``text``, an
    ``illegal`` flag for an invalid transition from the previous role, and the first matching
    ``fault``: ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated``
    (ends mid-sentence). Blank and duplicate rows are always deleted.

    Roles are identified by their first character. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Null turns sort first, and ties are broken by
    role and then text, so a repeated row is a duplicate. Other columns are ignored, and empty input
    produces no edits. A task holds ``block_rows`` rows at a time; this does not affect the result.
    """
    if block_rows < 2:
        raise InvalidConfig("a block needs at least two rows")
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *(sanitise_text(name).alias(name) for name in ("role", "text")),
    )
    oversized = materialize(
        turns.groupBy("conversation").count().where(F.col("count") > block_rows)
    )
    max_turns = oversized.agg(F.max("count")).first()[0]
    if max_turns is None:
        return _compute_edits(
            _prepare_single_block_conversations(turns, block_rows), costs
        )
    oversized_keys = broadcast_if_small(oversized.select("conversation"))
    single_block = _prepare_single_block_conversations(
        turns.join(oversized_keys, "conversation", "anti"), block_rows
    )
    multi_block = _prepare_multi_block_conversations(
        turns.join(oversized_keys, "conversation", "semi"), costs, block_rows, max_turns
    )
    return _compute_edits(single_block, costs).union(_compute_edits(multi_block, costs))


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Apply the edits from ``plan_repairs`` and renumber each conversation's turns from 0.

    A conversation is omitted if all its rows were deleted. Materialize the edits first if they are
    expensive to compute.
    """
    retained = edits.where(F.col("edit") != "D").withColumn(
        "conversation", F.struct("conv_id")
    )
    series = Series(("conversation",), ("step",))
    numbered = series.accumulate(series.split(retained), number=running_count())
    turn = (F.col("number") - 1).alias("turn")
    role = F.col("new_role").alias("role")
    return numbered.select("conv_id", turn, role, "text")


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Summarise the edits from ``plan_repairs`` as one audit row per conversation.

    Each row has the number of ``gaps`` in the turn numbers, the row count for each fault, the
    number of ``illegal`` role transitions and the total ``cost``. ``audit`` concatenates the edit
    codes, and ``repaired_sha256`` hashes the repaired turns as ``role:text`` lines. SHA-256 must be
    computed sequentially, so each conversation is streamed through a single task, which buffers
    only one character per edit.
    """
    audit_fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        "audit string",
        "repaired_sha256 string",
    ]
    schema = StructType(
        [edits.schema["conv_id"], *StructType.fromDDL(", ".join(audit_fields))]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _build_audit_record(conv_id, group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, _AUDITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    ordered = spread(edits, "conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.drop("step", "role").mapInArrow(audit_partition, schema)


def _assign_blocks(turns: DataFrame, series: Series, block_rows: int) -> DataFrame:
    numbered = series.accumulate(
        turns.withColumn("initial", F.substring("role", 1, 1)),
        place=running_count(),
        last_place=running_count().overall(),
        previous=running_last(F.col("initial")).before(),
    )
    return numbered.withColumn("block", F.floor((F.col("place") - 1) / block_rows))


def _flag_faults(numbered: DataFrame) -> DataFrame:
    """Add ``fault``, ``kinds`` and ``illegal``. Requires ``first_place`` per role and text."""
    last_char = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("first_place") < F.col("place"), DUPLICATE)
        .when(~last_char.isin(_SENTENCE_ENDS), TRUNCATED)
    )
    role = F.when(F.col("initial").isin(*ROLE_INITIALS), F.col("initial")).otherwise(
        OTHER_ROLE
    )
    kind = F.when(F.col("fault").isNull(), role).when(
        F.col("fault") == TRUNCATED, F.upper(role)
    )
    end_marker = F.when(F.col("place") == F.col("last_place"), END).otherwise("")
    is_illegal = F.coalesce(
        ~F.concat("previous", "initial").isin(_VALID_ROLE_TRANSITIONS), F.lit(False)
    )
    return numbered.withColumn("fault", fault).withColumns(
        {"kinds": F.concat(kind.otherwise(UNUSABLE), end_marker), "illegal": is_illegal}
    )


def _with_default_boundary_states(blocks: DataFrame) -> DataFrame:
    return blocks.withColumns({"entry": F.lit(START), "exit": F.lit(START)})


def _prepare_single_block_conversations(turns: DataFrame, block_rows: int) -> DataFrame:
    """Prepare conversations that fit in one block, using a single shuffle for all steps."""
    series = Series(("conversation",), _SORT_COLUMNS)
    first_position = F.min("place").over(
        Window.partitionBy("conversation", "role", "text")
    )
    numbered = _assign_blocks(spread(turns, "conversation"), series, block_rows)
    return _with_default_boundary_states(
        _flag_faults(numbered.withColumn("first_place", first_position))
    )


def _prepare_multi_block_conversations(
    turns: DataFrame, costs: EditCosts, block_rows: int, max_turns: int
) -> DataFrame:
    """Partition long conversations by block and add each block's entry and exit states."""

    def summarise_blocks(kinds: pa.Array) -> pa.Array:
        blocks = (
            [passage_of(kind, costs) for kind in block_kinds]
            for block_kinds in kinds.to_pylist()
        )
        return pa.array(map(summary, blocks), _TRANSITION_TYPE)

    # A materialized row ID breaks ties, so even identical rows can be distributed across tasks.
    with_ids = materialize(turns.withColumn("copy", F.monotonically_increasing_id()))
    series = Series(("conversation",), (*_SORT_COLUMNS, "copy"))
    numbered = _assign_blocks(series.split(with_ids), series, block_rows).drop(SEGMENT)
    numbered = materialize(numbered.withColumn("digest", F.unhex(F.sha2("text", 256))))
    dedup_keys = ["conversation", "role", "digest"]
    first_positions = materialize(
        numbered.groupBy(dedup_keys).agg(F.min("place").alias("first_place"))
    )
    flagged = _flag_faults(numbered.join(first_positions, dedup_keys))

    kinds = F.array_join(_collect_ordered("place", "kinds"), "").alias("kinds")
    transitions = F.arrow_udf(summarise_blocks, from_arrow_type(_TRANSITION_TYPE))(
        "kinds"
    )
    blocks = flagged.groupBy(_BLOCK_KEYS).agg(kinds).withColumn("passage", transitions)
    boundary_states = _block_boundary_states(
        blocks, math.ceil(max_turns / block_rows), block_rows
    )
    return spread(flagged.join(boundary_states, _BLOCK_KEYS), *_BLOCK_KEYS)


def _block_boundary_states(
    blocks: DataFrame, max_blocks: int, bundle_size: int
) -> DataFrame:
    """Return each block's ``entry`` and ``exit`` states on its conversation's minimum-cost path.

    If a conversation has too many blocks for one search, they are grouped into bundles and the
    search recurses, treating each bundle as a block.
    """

    def summarise_bundles(bundles: pa.Array) -> pa.Array:
        return pa.array(map(summary, _decode_bundles(bundles)), _TRANSITION_TYPE)

    def find_boundary_states(
        bundles: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        paths = map(
            cheapest_path,
            _decode_bundles(bundles),
            entries.to_pylist(),
            exits.to_pylist(),
        )
        return pa.array(
            [[move[:2] for move in path] for path in paths], _BOUNDARY_STATES_TYPE
        )

    bundle_id = F.floor(F.col("block") / bundle_size).alias("bundle")
    grouped = blocks.groupBy("conversation", bundle_id).agg(
        _collect_ordered("block", "passage")
    )
    bundles = grouped.toDF(*_BLOCK_KEYS, "passages")
    if max_blocks <= bundle_size:
        bundles = _with_default_boundary_states(bundles)
    else:
        bundles = materialize(bundles)
        transitions = F.arrow_udf(summarise_bundles, from_arrow_type(_TRANSITION_TYPE))(
            "passages"
        )
        parent_level = bundles.withColumn("passage", transitions), math.ceil(
            max_blocks / bundle_size
        )
        bundles = bundles.join(
            _block_boundary_states(*parent_level, bundle_size), _BLOCK_KEYS
        )
    path = F.arrow_udf(find_boundary_states, from_arrow_type(_BOUNDARY_STATES_TYPE))(
        "passages", "entry", "exit"
    )
    exploded = bundles.select(*_BLOCK_KEYS, F.posexplode(path).alias("part", "ends"))
    block_id = F.col("block") * bundle_size + F.col("part")
    return materialize(
        exploded.select("conversation", block_id.alias("block"), "ends.*")
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _decode_bundles(bundles: pa.Array) -> Iterator[list[BlockMoves]]:
    return (
        [[Move(**move) for move in moves] for moves in bundle.as_py()]
        for bundle in bundles
    )


def _compute_edits(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each block's edits, one row per edit. A block's rows must be in one partition."""

    def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "run"):
            kinds, entries, exits = (
                batch[name].to_pylist() for name in ("kinds", "entry", "exit")
            )
            offsets = [
                0,
                *np.flatnonzero(np.diff(batch["run"].to_numpy())) + 1,
                len(batch),
            ]
            edits = []
            for start, stop in pairwise(offsets):
                edits += _row_edits(
                    "".join(kinds[start:stop]), entries[start], exits[start], costs
                )
            audits, roles = (pa.array(values, pa.string()) for values in zip(*edits))
            yield batch.append_column("audit", audits).append_column("roles", roles)

    row_in_block = F.row_number().over(Window.partitionBy(_BLOCK_KEYS).orderBy("place"))
    group_id = (F.monotonically_increasing_id() - F.col("within_block")).alias("run")
    blocks = turns.withColumn("within_block", row_in_block).sortWithinPartitions(
        *_BLOCK_KEYS, "place"
    )
    blocks = blocks.select(
        group_id,
        "conversation.*",
        "place",
        *_INSERTED_ROW_DEFAULTS,
        "kinds",
        "entry",
        "exit",
    )
    schema = StructType([*blocks.schema]).add("audit", "string").add("roles", "string")
    return _explode_edits(blocks.mapInArrow(find_edits, schema), costs)


def _explode_edits(row_edits: DataFrame, costs: EditCosts) -> DataFrame:
    edit = F.col("edit")
    role_initial = F.substring("roles", F.col("at") + 1, 1)
    new_role = F.when(edit == "K", F.col("role")).when(role_initial == "u", "user")
    penalty = F.when(F.col("fault") == TRUNCATED, costs.truncated).otherwise(0)
    cost = F.when(edit == "D", costs.delete).when(edit == "I", costs.insert)
    cost = cost.when(edit == "R", costs.rerole + penalty).otherwise(penalty)
    return row_edits.select(
        "*", F.posexplode(F.split("audit", "")).alias("at", "edit")
    ).select(
        "conv_id",
        # A row has at most one insertion before it and two after it.
        (4 * F.col("place") + F.col("at")).alias("step"),
        edit,
        cost.cast("long").alias("cost"),
        new_role.when(role_initial == "a", "assistant").alias("new_role"),
        *(
            F.when(edit == "I", default).otherwise(F.col(name)).alias(name)
            for name, default in _INSERTED_ROW_DEFAULTS.items()
        ),
    )


@lru_cache(maxsize=4096)
def _row_edits(
    kinds: str, entry: int, exit: int, costs: EditCosts
) -> list[tuple[str, str]]:
    """Return each row's edit codes and roles. End-of-conversation edits attach to the last row."""
    path = cheapest_path([passage_of(kind, costs) for kind in kinds], entry, exit)
    edits = [(move.audit, move.roles) for move in path]
    if kinds.endswith(END):
        edits[-2:] = [tuple(map("".join, zip(*edits[-2:])))]
    return edits


def _build_audit_record(conv_id: object, edits: Iterable[dict]) -> dict:
    counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    last_turn, separator = None, ""
    for edit in edits:
        edit_codes += edit["edit"].encode()
        counts[edit["fault"]] += 1
        counts["illegal"] += edit["illegal"]
        counts["cost"] += edit["cost"]
        if edit["turn"] is not None:
            counts["gaps"] += (
                0 if last_turn is None else max(edit["turn"] - last_turn - 1, 0)
            )
            last_turn = edit["turn"]
        if edit["new_role"] is not None:
            digest.update(f"{separator}{edit['new_role']}:{edit['text']}".encode())
            separator = "\n"
    audit_values = {"audit": edit_codes.decode(), "repaired_sha256": digest.hexdigest()}
    return {
        "conv_id": conv_id,
        **{name: counts[name] for name in COUNT_COLUMNS},
        **audit_values,
    }

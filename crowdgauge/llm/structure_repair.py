"""Repair conversations by removing blank and duplicate turns and enforcing alternating roles.

Rows are grouped into *sections* of consecutive turn numbers, so a very long conversation is spread
across many tasks. Only two characters per row, its role initial and its fault code, are shuffled to
the task that plans the edits (see `edit_scripts`). The edits are then joined back to the sections,
which hold the texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdgauge.llm import edit_scripts as scripts
from crowdgauge.llm.batches import Batches
from crowdgauge.llm.edit_scripts import EditCosts, EditPlanner
from crowdgauge.llm.frames import (
    materialize_with_cleanup,
    map_batches,
    shuffles_released,
    text_of,
)
from crowdgauge.sources.folders import materialize

SECTION_BITS = 10
SECTIONS_PER_BATCH = 256

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = ".!?"
_ROLES = {scripts.USER: "user", scripts.ASSISTANT: "assistant"}
_FAULT_CODES = {
    "blank": scripts.BLANK,
    "duplicate": scripts.DUPLICATE,
    "truncated": scripts.TRUNCATED,
}
_SECTION_KEY = ["conv_id", "section"]
_PLAN_SCHEMA = """conv_id long, gaps long, initials string, faults string, cost long, audit string,
    section long,
    steps array<array<struct<step: long, edit: string, position: long, role: string>>>"""


@dataclass(frozen=True, eq=False)
class RepairResult:
    """The issues found in each conversation and the edits that repair them.

    `findings` has one row per `conv_id` with counts of missing turn numbers (`gaps`), of `blank`,
    `duplicate` and `truncated` rows, and of `illegal` role transitions, plus the total `cost` and
    the edit script (`audit`, one letter per edit). `edits` has one row per edit: its zero-based
    `step`, the `edit` code, the original `turn` (null if inserted), the new zero-based `position`
    (null if deleted), `role` and `text`.
    """

    findings: DataFrame
    edits: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The repaired conversations as `(conv_id, turn, role, text)`, numbered from 0."""
        retained_df = self.edits.where(F.col("position").isNotNull())
        return retained_df.select(
            "conv_id", F.col("position").alias("turn"), "role", "text"
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> RepairResult:
    """Apply the minimum-cost edit script to each conversation, breaking ties lexicographically.

    Each row gets the first fault that applies: blank if it contains only whitespace, duplicate if
    an earlier row has the same role and text, or truncated if it lacks a sentence terminator. Blank
    and duplicate rows must be deleted. Other rows may also be kept or relabeled as user or
    assistant, and turns with empty text may be inserted. Roles are identified by their first letter.

    Ids and turn numbers are integers. A null role or text is treated as empty, and long texts are
    not truncated. Null turn numbers sort first and ties are ordered by role and text, so a repeated
    row counts as a duplicate. Rows with a null id are dropped. Empty input produces no rows.
    """
    sectioned_df = _assign_sections(turns, id_col, turn_col, role_col, text_col)
    with shuffles_released(turns.sparkSession):
        plan_df = materialize_with_cleanup(
            lambda: _plan_edits(
                _summarize_conversations(sectioned_df), EditPlanner(costs)
            )
        )
    return RepairResult(
        _summarize_findings(plan_df), _build_edits(sectioned_df, plan_df)
    )


def _assign_sections(
    turns: DataFrame, id_col: str, turn_col: str, *string_cols: str
) -> DataFrame:
    """Add each row's `section` and its zero-based index within that section (`place`)."""
    section = F.coalesce(F.shiftright("turn", SECTION_BITS), F.lit(-(2**63)))
    section_window = Window.partitionBy(_SECTION_KEY).orderBy("turn", "role", "text")
    numeric_cols = [F.col(name).cast("long") for name in (id_col, turn_col)]
    return (
        turns.select(*numeric_cols, *map(text_of, string_cols))
        .toDF("conv_id", "turn", "role", "text")
        .dropna(subset="conv_id")
        .withColumn("section", section)
        .withColumn("place", F.row_number().over(section_window) - 1)
    )


def _summarize_conversations(sectioned_df: DataFrame) -> DataFrame:
    """Aggregate each conversation into `gaps` and `sections`, each with `initials` and `faults`."""
    first_letter = F.left("role", F.lit(1))
    initial = F.when(first_letter.isin(*scripts.INITIALS), first_letter).otherwise(
        scripts.OTHER
    )
    features_df = materialize(
        sectioned_df.select(
            *_SECTION_KEY,
            "place",
            "turn",
            initial.alias("initial"),
            F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1)).alias("ending"),
            F.unhex(
                F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
            ).alias("said"),
        )
    )
    first_occurrences_df = (
        features_df.groupBy("conv_id", "said")
        .agg(F.min(F.struct("section", "place")).alias("first"))
        .select("conv_id", "first.*", F.lit(True).alias("is_first"))
    )
    fault = (
        F.when(F.col("ending") == "", scripts.BLANK)
        .when(F.col("is_first").isNull(), scripts.DUPLICATE)
        .when(~F.col("ending").isin(*_SENTENCE_TERMINATORS), scripts.TRUNCATED)
        .otherwise(scripts.SOUND)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", "initial", fault.alias("fault")))
    )
    sections = F.sort_array(F.collect_list(F.struct("section", "initials", "faults")))
    return (
        features_df.drop("said")
        .join(first_occurrences_df, [*_SECTION_KEY, "place"], "left")
        .groupBy(*_SECTION_KEY)
        .agg(
            F.array_join(sorted_turns["initial"], "").alias("initials"),
            F.array_join(sorted_turns["fault"], "").alias("faults"),
            F.min("turn").alias("low"),
            F.max("turn").alias("high"),
            F.size(F.collect_set("turn")).alias("present"),
        )
        .groupBy("conv_id")
        .agg(
            F.expr("zeroifnull(max(high) - min(low) - (sum(present) - 1)) AS gaps"),
            sections.alias("sections"),
        )
    )


def _plan_edits(summaries_df: DataFrame, planner: EditPlanner) -> DataFrame:
    """Return one `audit` row per conversation and one `steps` row per section."""
    schema = StructType.fromDDL(_PLAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def plan_batches(batches: Batches) -> Batches:
        plans = (
            _iter_plan_rows(row, planner)
            for batch in batches
            for row in batch.to_pylist()
        )
        for rows in itertools.batched(
            itertools.chain.from_iterable(plans), SECTIONS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(summaries_df, plan_batches, schema)


def _iter_plan_rows(summary: dict, planner: EditPlanner) -> Iterator[dict]:
    sections = summary.pop("sections")
    initials, faults = (
        "".join(section[name] for section in sections)
        for name in ("initials", "faults")
    )
    cost, edit_script = planner.cheapest(initials, faults)
    yield summary | {
        "initials": initials,
        "faults": faults,
        "cost": cost,
        "audit": edit_script,
    }
    steps = _group_steps_by_row(initials, edit_script)
    for section in sections:
        section_steps = list(itertools.islice(steps, len(section["initials"])))
        yield {
            "conv_id": summary["conv_id"],
            "section": section["section"],
            "steps": section_steps,
        }


def _group_steps_by_row(initials: str, edit_script: str) -> Iterator[list[tuple]]:
    """Yield each row's edit and the insertions after it. A leading insertion goes to the first row."""
    positions = itertools.count()
    steps = []
    has_row = False
    for step, (edit, initial) in enumerate(
        zip(edit_script, scripts.iter_output_initials(initials, edit_script))
    ):
        if edit != scripts.INSERT:
            if has_row:
                yield steps
                steps = []
            has_row = True
        new_role = None if edit == scripts.KEEP else _ROLES.get(initial)
        steps.append(
            (step, edit, None if edit == scripts.DELETE else next(positions), new_role)
        )
    yield steps


def _summarize_findings(plan_df: DataFrame) -> DataFrame:
    def count_matches(col_name: str, pattern: str) -> Column:
        return F.regexp_count(col_name, F.lit(pattern)).cast("long")

    return plan_df.where(F.col("audit").isNotNull()).select(
        "conv_id",
        "gaps",
        *(
            count_matches("faults", code).alias(name)
            for name, code in _FAULT_CODES.items()
        ),
        count_matches("initials", "(?!su|ua|au).(?=.)").alias("illegal"),
        "cost",
        "audit",
    )


def _build_edits(sectioned_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    is_inserted = F.col("done.edit") == scripts.INSERT
    return (
        sectioned_df.join(plan_df.select(*_SECTION_KEY, "steps"), _SECTION_KEY)
        .withColumn("done", F.explode(F.get("steps", "place")))
        .select(
            "conv_id",
            "done.step",
            "done.edit",
            F.when(~is_inserted, F.col("turn")).alias("turn"),
            "done.position",
            F.coalesce("done.role", "role").alias("role"),
            F.when(is_inserted, "").otherwise(F.col("text")).alias("text"),
        )
    )

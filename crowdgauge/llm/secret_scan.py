"""Incrementally scan every version of every file for credentials, never rescanning content.

A *blob* is a text addressed by its SHA-256. The *ledger* is a folder that records which blobs have
been scanned with which rule versions, along with the findings. It stores only offsets, never the
secrets themselves. Each scan appends a segment that is committed by writing a completion marker,
so an interrupted scan leaves the ledger unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from crowdgauge.llm.batches import Batches
from crowdgauge.llm.frames import map_batches, text_of
from crowdgauge.sources.folders import ManagedFolder, HadoopPath, materialize

_FINDINGS_TYPE = "array<struct<rule_version: string, start: long, end: long>>"
_LEDGER_SCHEMA = (
    f"blob_id binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"
)
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret.

    Each leftmost match of `pattern` is a finding if `group` has at least `min_length` characters.
    The finding spans that group or, with `whole_match`, the entire match, e.g. a key and its value.
    The pattern must be valid in both Python and RE2. Character classes and case folding are ASCII.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, so changing a rule invalidates its ledger entries."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of PEM keys, JSON web tokens, bearer headers, URL passwords and API tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/:@]+)@", min_length=4, group=1),
    Rule(
        "api_token", r"\b(gh[pousr]_\w{36,}|xox[abprs]-[\w-]{10,}|[sr]k_live_\w{16,})"
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    key_cols: Sequence[str] = ("path", "version"),
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and return `key_cols`, `blob_id` and `findings` for each input row.

    Only (blob, rule version) pairs missing from the ledger are scanned. Findings are then joined
    back to every row with that content. Each is `(kind, start, end)` in code points, end exclusive,
    sorted by start and then by rule order. Findings of different kinds may overlap.

    A null text is treated as the empty blob, which has no findings. Long texts are scanned in full.
    The output has exactly one row per input row, including duplicates and rows with null keys.
    """
    scanned_df = _scan_incrementally(versions, ledger_path, rules, key_cols, text_col)
    return scanned_df.select(
        "key.*", F.lower(F.hex("blob_id")).alias("blob_id"), "findings"
    )


def redact_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    placeholder: str = "[REDACTED]",
    key_cols: Sequence[str] = ("path", "version"),
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Return all rows, replacing each secret that `scan_secrets` detects with `placeholder`.

    Only a rule's `group` is replaced, so the key in an assignment is preserved. Overlapping secrets
    are merged into one replacement, and `length_col` is set to the new character count. Rows
    without findings, including those with null text, are returned unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        redacted = [
            _replace(text, spans, placeholder) if spans else None
            for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    group_only_rules = [replace(rule, whole_match=False) for rule in rules]
    scanned_df = _scan_incrementally(
        versions, ledger_path, group_only_rules, key_cols, text_col
    )
    findings_df = materialize(
        scanned_df.where(F.size("findings") > 0)
        .select(F.xxhash64("key").alias("carrier"), "blob_id", "findings")
        .distinct()
    )
    text = F.col("row")[text_col]
    overrides = {text_col: F.col("blanked"), length_col: F.length("blanked")}
    columns = [
        F.coalesce(overrides.get(name, F.lit(None)), F.col("row")[name]).alias(name)
        for name in versions.columns
    ]
    return (
        versions.select(
            F.struct("*").alias("row"),
            F.xxhash64(F.struct(*key_cols)).alias("carrier"),
            _blob_id(text_of(text_col)),
        )
        .join(findings_df, ["carrier", "blob_id"], "left")
        .withColumn(
            "blanked",
            redact_texts(F.when(F.col("findings").isNotNull(), text), "findings"),
        )
        .select(columns)
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read `blob_id`, `rule_versions` and `findings`, with one row per blob and completed scan."""
    markers = HadoopPath(spark, ledger_path).glob(f"scan-*/{_COMPLETE}")
    if not markers:
        return spark.range(0).to(DataType.fromDDL(_LEDGER_SCHEMA)).limit(0)
    segment_paths = [
        f"{ledger_path}/{marker.removesuffix(_COMPLETE)}entries" for marker in markers
    ]
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*segment_paths)


def _scan_incrementally(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule],
    key_cols: Sequence[str],
    text_col: str,
) -> DataFrame:
    if not rules:
        raise ValueError("at least one rule is needed")
    spark = versions.sparkSession
    blobs = versions.select(F.struct(*key_cols).alias("key"), text_of(text_col))
    blobs = blobs.select("*", _blob_id(F.col("text")))
    blob_refs = materialize(blobs.drop("text"))

    # Fetch each blob's text from one representative row (`carrier` is its key hash), so that a
    # heavily duplicated blob does not become a hot join key.
    pending_blobs = materialize(
        _find_pending_blobs(blob_refs, read_ledger(spark, ledger_path), rules)
    )
    if not pending_blobs.isEmpty():
        blob_texts = blobs.select(F.xxhash64("key").alias("carrier"), "blob_id", "text")
        segment = ManagedFolder(spark, ledger_path, "scan")
        _apply_rules(
            blob_texts.join(pending_blobs, ["carrier", "blob_id"]), rules
        ).write.parquet(f"{segment}/entries")
        (segment / _COMPLETE).write_marker()

    # Materialize first: Spark's skew join optimization only applies to two plain shuffles.
    findings_df = materialize(_collect_findings(read_ledger(spark, ledger_path), rules))
    joined_df = blob_refs.join(findings_df, "blob_id", "left")
    return joined_df.withColumn("findings", F.coalesce("findings", F.array()))


def _blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("blob_id")


def _find_pending_blobs(
    blob_refs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs to scan, with their missing rule versions and a representative key hash."""
    scanned_df = ledger.groupBy("blob_id").agg(
        F.flatten(F.collect_set("rule_versions")).alias("done")
    )
    required_versions = F.lit([rule.version for rule in rules])
    return (
        blob_refs.groupBy("blob_id")
        .agg(F.min(F.xxhash64("key")).alias("carrier"))
        .join(scanned_df, "blob_id", "left")
        .withColumn(
            "rule_versions",
            F.coalesce(F.array_except(required_versions, "done"), required_versions),
        )
        .where(F.size("rule_versions") > 0)
        .drop("done")
    )


def _apply_rules(pending_blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}
    findings_type = to_arrow_type(DataType.fromDDL(_FINDINGS_TYPE))

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts, pending_versions = batch["text"], batch["rule_versions"]
            findings = [[] for _ in range(len(batch))]
            for version, rule in rules_by_version.items():
                pending_rows = pc.list_parent_indices(pending_versions).filter(
                    pc.equal(pending_versions.flatten(), version)
                )
                # RE2 filters out non-matching texts in linear time; Python then finds the offsets.
                has_match = pc.match_substring_regex(
                    texts.take(pending_rows), rule.pattern
                )
                for row in np.asarray(pending_rows.filter(has_match)):
                    findings[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
            entries = batch.select(["blob_id", "rule_versions"])
            yield entries.append_column("findings", pa.array(findings, findings_type))

    return map_batches(
        pending_blobs.select("blob_id", "rule_versions", "text"),
        scan_batches,
        _LEDGER_SCHEMA,
    )


def _collect_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted findings of the given rules for each blob that has any."""
    rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["rule"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    sorted_spans = F.array_sort(F.collect_set(F.struct("start", "rule", "end")))
    return (
        ledger.select("blob_id", F.inline("findings"))
        .withColumn(
            "rule", F.array_position(rule_versions, F.col("rule_version")).cast("int")
        )
        .where("rule > 0")
        .groupBy("blob_id")
        .agg(F.transform(sorted_spans, to_finding).alias("findings"))
    )


def _replace(text: str, spans: list[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], placeholder]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])

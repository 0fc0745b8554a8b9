"""Incremental secret scanning across all file versions, once per distinct content and rule. DataFrame functions only.

Each version is content-addressed by its SHA-256, its *blob*. A ledger on shared storage records which rule versions
have scanned each blob, along with their findings. A run scans only the (blob, rule) pairs missing from the ledger,
so only new content and changed rules add scan work. The findings are then joined back to all paths.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.columns import as_schema, column
from tablewright.llm.skew import join_skewed
from tablewright.llm.texts import sanitised_text
from tablewright.operators.joins import can_broadcast
from tablewright.storage import checkpoint, exists

FINDINGS_TYPE = "array<struct<rule: long, start: int, end: int>>"
# Each row is self-contained, so rows written by an interrupted or concurrent run are still valid.
LEDGER_SCHEMA = f"blob string, rules array<long>, findings {FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of a Java regular expression, which must not match the empty string.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped. ``keyword`` is a literal prefilter:
    every match must contain it, and texts without it are skipped.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """Hash of the rule definition, which changes whenever any field does."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]+-----)?",
        "-----BEGIN",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", "://"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*", "Bearer "),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``keys`` (such as path and commit), ``blob`` and ``findings`` for every row of ``versions``.

    Findings are ``(kind, start, end)`` in code points, with an exclusive end, sorted by start and then by rule order.
    The ``ledger_path`` directory is created or appended to; it stores positions but never the secrets themselves. Null
    text is treated as empty and has no findings. Duplicate rows and rows with null keys are processed like any other.
    """
    spark = versions.sparkSession
    hashed = versions.select(
        struct(*map(column, keys)).alias("path"),
        sha2(sanitised_text(), 256).alias("blob"),
        sanitised_text().alias("text"),
    )
    manifest = checkpoint(hashed.select("path", "blob"))
    pending = _find_pending_scans(manifest, read_ledger(spark, ledger_path), rules)
    if exists(spark, ledger_path):
        # Incremental runs usually have few pending scans, so broadcast them to avoid shuffling the text.
        pending = checkpoint(pending)
        pending = broadcast(pending) if can_broadcast(pending) else pending
    # Include the path hash in the join key so that heavily duplicated blobs do not cause skew.
    scan_input = hashed.withColumn("holder", xxhash64("path")).join(
        pending, ["holder", "blob"]
    )
    _scan(scan_input, rules).write.mode("append").parquet(ledger_path)

    findings = checkpoint(_current_findings(read_ledger(spark, ledger_path), rules))
    joined = join_skewed(manifest, findings, "blob")
    return joined.select(
        "path.*", "blob", coalesce("findings", array()).alias("findings")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the rule versions applied and their findings."""
    if exists(spark, ledger_path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.range(0).select(
        *[
            lit(None).cast(field.dataType).alias(field.name)
            for field in as_schema(LEDGER_SCHEMA)
        ]
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return array(*[lit(rule.version) for rule in rules]).cast("array<long>")


def _find_pending_scans(
    manifest: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob's pending ``rules`` and a ``holder``, the hash of one path to read its text from."""
    blob_paths = manifest.select("blob", xxhash64("path").alias("holder"))
    missing_rules = array_except(_rule_versions(rules), flatten(collect_set("rules")))
    return (
        blob_paths.unionByName(ledger.select("blob", "rules"), allowMissingColumns=True)
        .groupBy("blob")
        .agg(F.min("holder").alias("holder"), missing_rules.alias("rules"))
        .filter("holder IS NOT NULL AND size(rules) > 0")
    )


def _scan(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan the texts and return ledger rows. A match's end offset is the running sum of match and gap lengths."""
    matched = df.select(
        "blob",
        "rules",
        "text",
        *[_extract_matches(rule).alias(f"m{rule.version}") for rule in rules],
    )
    metadata = concat(
        *[_match_metadata(rule, column(f"m{rule.version}")) for rule in rules]
    )
    end = (
        F.sum(col("gap") + col("length"))
        .over(Window.partitionBy("blob", "rule").orderBy("place"))
        .cast("int")
    )
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return (
        matched.select("blob", "rules", inline_outer(metadata))
        .distinct()
        .repartition("blob")
        .withColumn("end", end)
        .groupBy("blob", "rules")
        .agg(collect_list(when(col("passes"), finding)).alias("findings"))
    )


def _extract_matches(rule: Rule) -> Column:
    should_scan = array_contains("rules", rule.version) & col("text").contains(
        rule.keyword
    )
    return when(
        should_scan, regexp_extract_all("text", lit(rule.pattern), 0)
    ).otherwise(array())


def _match_metadata(rule: Rule, matches: Column) -> Column:
    """Return each match's index, length, preceding gap length, and whether it satisfies ``min_length``."""
    parts = arrays_zip(
        matches.alias("match"),
        F.slice(split("text", rule.pattern), 1, size(matches)).alias("gap"),
        (
            regexp_extract_all("text", lit(rule.pattern), rule.group)
            if rule.group
            else matches
        ).alias("value"),
    )

    def build_metadata(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).cast("long").alias("rule"),
            index.alias("place"),
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("passes"),
        )

    return when(size(matches) > 0, transform(parts, build_metadata)).otherwise(array())


def _current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the findings of the given rules for each blob that has any, ignoring other rule versions."""
    kinds = array(*[lit(rule.kind) for rule in rules])

    def format_finding(finding: Column) -> Column:
        return struct(
            kinds[finding["rank"]].alias("kind"),
            *[finding[field].alias(field) for field in ("start", "end")],
        )

    return (
        ledger.select("blob", inline("findings"))
        .withColumn(
            "rank", array_position(_rule_versions(rules), col("rule")).cast("int") - 1
        )
        .filter("rank >= 0")
        .groupBy("blob")
        .agg(
            transform(
                sort_array(collect_set(struct("start", "rank", "end"))), format_finding
            ).alias("findings")
        )
    )

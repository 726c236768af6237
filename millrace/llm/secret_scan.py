"""Incremental secret scanning across all file versions, scanning each distinct content once per rule.

Each version's content is identified by its SHA-256 hash (``blob``). A Parquet ledger records which rule versions have
scanned each blob and what they found. A run scans only the (blob, rule) pairs missing from the ledger, appends them,
and joins the findings back to every location of the blob. The ledger stores offsets, never the secrets themselves.

Uses only built-in Spark functions.
"""

import hashlib
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.columns import let, prefix_sums
from millrace.llm.documents import text_or_empty
from millrace.llm.sieve import with_bloom_filter_match
from millrace.operators.joins import join_summary
from millrace.sources import paths
from millrace.sources.folders import land
from millrace.workspace import materialize

LEDGER_SCHEMA = "blob binary, scanned array<bigint>, findings array<struct<rule: bigint, start: int, end: int>>"


class Rule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match whose ``group`` is shorter than ``min_length`` is discarded
    and not retried. ``keyword`` is a prefilter: texts without it are skipped, so every match must contain it.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> int:
        """Hash of the rule definition. Any change triggers a rescan of all blobs for this rule only."""
        return int.from_bytes(
            hashlib.sha256(json.dumps(self).encode()).digest()[:8], signed=True
        )


# Generic credential patterns.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of specific key and token types.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY( BLOCK)?-----",
        "-----BEGIN ",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    Rule("forge_token", r"(?<!\w)gh[opsur]_[A-Za-z0-9]{36,}", "_"),
    Rule("chat_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", "://"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*", "Bearer "),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    versions: DataFrame,
    ledger_folder: str,
    location_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``location_cols``, ``blob`` (hex) and ``findings``.

    ``location_cols`` identify where a ``text`` came from, such as path and commit. Findings are (``kind``, ``start``,
    ``end``) structs with code point offsets (end exclusive), sorted by start and then by rule order.

    Null text is treated as the empty blob and has no findings. Locations may be null or duplicated: each row gets the
    findings for its own text. Other columns are ignored, and empty input returns no rows. A scan and its findings are
    stored in the same ledger row, so interrupted, repeated or concurrent runs cannot corrupt the ledger.
    """
    spark = versions.sparkSession
    hashed_df = versions.select(
        F.struct(*location_cols).alias("place"), text_or_empty()
    ).withColumns({"blob": F.unhex(F.sha2("text", 256)), "holder": F.xxhash64("place")})
    locations = materialize(hashed_df.drop("text"), "places")
    rule_versions = F.array(*(F.lit(rule.version).cast("bigint") for rule in rules))

    ledger = read_ledger(spark, ledger_folder)
    pending_scans = materialize(
        _find_pending_scans(locations, ledger, rule_versions), "unseen"
    )
    if not pending_scans.isEmpty():
        if not ledger.isEmpty():
            # Most texts were scanned by earlier runs, so filter them out before the shuffle.
            hashed_df = with_bloom_filter_match(
                hashed_df, pending_scans, "holder", "may_be_due"
            ).filter("may_be_due")
        # Each blob is scanned at one location (holder). Adding it to the join key avoids skew from common blobs.
        findings = F.concat(*(_rule_findings(rule) for rule in rules)).alias("findings")
        scans = hashed_df.join(pending_scans, ["blob", "holder"]).select(
            "blob", "scanned", findings
        )
        land(scans.distinct(), ledger_folder)

    blob_findings = _current_findings(
        read_ledger(spark, ledger_folder), rule_versions, [rule.kind for rule in rules]
    )
    return join_summary(locations, blob_findings, ["blob"], "left").select(
        "place.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the rule versions applied (``scanned``) and their ``findings``."""
    paths.make_folder(spark, folder)
    return spark.read.schema(LEDGER_SCHEMA).parquet(folder)


def _find_pending_scans(
    locations: DataFrame, ledger: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return the blobs to scan, each with one representative location and the rule versions not yet applied."""
    combined = locations.select("blob", "holder").unionByName(
        ledger.drop("findings"), allowMissingColumns=True
    )
    missing_versions = F.array_except(
        rule_versions, F.flatten(F.collect_set("scanned"))
    )
    blobs = combined.groupBy("blob").agg(
        F.min("holder").alias("holder"), missing_versions.alias("scanned")
    )
    return blobs.filter("holder IS NOT NULL AND size(scanned) > 0")


def _rule_findings(rule: Rule) -> Column:
    """Return a rule's findings, deriving offsets from the lengths of the matches and the gaps between them."""
    pattern = F.lit(rule.pattern)
    version = F.lit(rule.version).cast("bigint")

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            version.alias("rule"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(matches, ends, build_span)
        if rule.min_length:
            values = F.regexp_extract_all("text", pattern, rule.group)
            masked = F.zip_with(
                spans,
                values,
                lambda span, value: F.when(F.length(value) >= rule.min_length, span),
            )
            spans = F.filter(masked, F.isnotnull)
        return F.when(F.size(matches) > 0, spans)

    should_scan = F.array_contains("scanned", version) & F.contains(
        "text", F.lit(rule.keyword)
    )
    return F.coalesce(
        F.when(
            should_scan, let(F.regexp_extract_all("text", pattern, 0), locate_matches)
        ),
        F.array(),
    )


def _current_findings(
    ledger: DataFrame, rule_versions: Column, kinds: Sequence[str]
) -> DataFrame:
    """Collect the findings of the current rule versions per blob, omitting blobs with none."""

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(F.lit(list(kinds)), finding["rank"])
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return (
        ledger.select("blob", F.inline("findings"))
        .withColumn("rank", F.array_position(rule_versions, F.col("rule")).cast("int"))
        .filter("rank > 0")
        .groupBy("blob")
        .agg(
            F.transform(
                F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
                resolve_kind,
            ).alias("findings")
        )
    )

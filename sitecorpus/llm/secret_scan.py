"""Incremental secret scanning backed by a blob ledger, using only DataFrame functions.

Each file version is keyed by the SHA-256 of its content, and each rule by a hash of its definition.
The ledger records every scanned (blob, rule) pair and its findings. A run scans only the pairs missing from the
ledger, so copies, renames, reverts and unchanged rules never trigger a rescan.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.llm.inputs import unique_column_name
from sitecorpus.runtime.skew import lookup_join, prefilter
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals, store
from sitecorpus.sources.commits import Commit, generate_part_name

_LEDGER_SCHEMA = "blob binary, rule_version string, start bigint, end bigint"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for the leftmost non-overlapping matches of a Java regex ``pattern``. Matches must be non-empty.

    The secret is capture group ``group``, which must end the match. Secrets under ``min_length`` characters are
    dropped. The reported span covers that group, or with ``whole_match`` also its prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    whole_match: bool = False

    @property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Assignments to common secret variable names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("service_token", r"(?:gh[pousr]_|xox[abpr]-|sk_live_)[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """An initially empty scan ledger in ``folder``, with ``rules`` active. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES

    def entries(self) -> DataFrame:
        """Return one marker row with a null ``start`` per scanned (blob, rule) pair, plus one row per finding."""
        commit = Commit.read(self.spark, self.folder)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            *map(commit.path, commit.record.get("parts", []))
        )

    def scan(self, versions: DataFrame) -> int:
        """Scan the (``text``, rule) pairs missing from the ledger, commit the results and return the number of pairs.

        An interrupted run leaves the ledger unchanged.
        """
        commit = Commit.read(self.spark, self.folder)
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        pending = F.array_except(
            F.lit([rule.version for rule in self.rules]), F.coalesce("seen", F.array())
        )
        hashed = versions.select(_blob_hash().alias("blob"), "text")
        unseen = (
            hashed.select("blob")
            .distinct()
            .join(seen, "blob", "left")
            .select("blob", pending.alias("pending"))
        )
        with scratch_scope(self.spark):
            unseen, totals = stage_with_totals(
                unseen.filter("size(pending) > 0"), pairs="sum(size(pending))"
            )
            if totals["pairs"]:
                blobs = (
                    prefilter(hashed, unseen, "blob")
                    .dropDuplicates(["blob"])
                    .join(unseen, "blob")
                )
                part_name = generate_part_name()
                store(_scan_blobs(blobs, self.rules), commit.path(part_name))
                commit.advance({"parts": [*commit.record.get("parts", []), part_name]})
        return totals["pairs"] or 0

    def report(self, versions: DataFrame) -> DataFrame:
        """Add or replace ``secrets`` with the ledger's findings for each row's ``text`` under the current rules."""
        rule_indices = F.create_map(
            *(
                F.lit(item)
                for i, rule in enumerate(self.rules)
                for item in (rule.version, i)
            )
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        secrets = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
            lambda s: F.struct(
                kinds[s["rule"]].alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
            ),
        )
        blob_col = unique_column_name(versions, "blob")
        findings_col = unique_column_name(versions, "found")
        findings = (
            self.entries()
            .withColumn("rule", F.try_element_at(rule_indices, "rule_version"))
            .filter("start IS NOT NULL AND rule IS NOT NULL")
            .groupBy(F.col("blob").alias(blob_col))
            .agg(secrets.alias(findings_col))
        )
        other_cols = ", ".join(
            f"`{name.replace('`', '``')}`"
            for name in versions.columns
            if name != "text"
        )
        hashed = versions.withColumn(blob_col, _blob_hash())
        joined = lookup_join(
            hashed,
            stage(findings),
            [blob_col],
            "left",
            split_by=f"to_json(struct({other_cols}))",
        )
        return joined.withColumn("secrets", F.coalesce(findings_col, F.array())).drop(
            blob_col, findings_col
        )


def find_secrets(versions: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Update ``ledger`` and annotate each row of ``versions`` with the ``secrets`` found in its ``text``.

    ``secrets`` is an array of ``kind``, ``start`` and ``end`` (exclusive, in code points), sorted by start and then by
    rule. It replaces any existing column of that name. Other columns, such as path and revision, pass through, and
    nulls and duplicate rows are preserved. Null text is treated as empty and has no secrets; long text is scanned in
    full. Empty input returns no rows.
    """
    ledger.scan(versions)
    return ledger.report(versions)


def _blob_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's ``pending`` rules and return the resulting ledger rows.

    Spark returns regex matches without offsets, so each end offset is the cumulative sum of gap and match lengths.
    """

    def extract_matches(rule: SecretRule) -> Column:
        def get_lengths(strings: Column, name: str) -> Column:
            return F.transform(strings, lambda string: F.length(string)).alias(name)

        is_pending = F.array_contains("pending", rule.version)
        part_lengths = F.arrays_zip(
            get_lengths(F.split("text", rule.pattern), "gap"),
            get_lengths(F.regexp_extract_all("text", F.lit(rule.pattern), 0), "size"),
            get_lengths(
                F.regexp_extract_all("text", F.lit(rule.pattern), rule.group), "value"
            ),
        )
        return F.struct(
            is_pending.alias("pending"),
            F.lit(rule.version).alias("rule_version"),
            F.lit(rule.min_length).alias("min_length"),
            F.lit(rule.whole_match).alias("whole_match"),
            F.when(is_pending & F.col("text").rlike(rule.pattern), part_lengths).alias(
                "parts"
            ),
        )

    # The trailing gap has a null match size and becomes the pair's marker row, as does the only row if nothing matches.
    return (
        blobs.select("blob", F.inline(F.array(*map(extract_matches, rules))))
        .filter("pending")
        .selectExpr(
            "blob",
            "rule_version",
            "min_length",
            "whole_match",
            "posexplode_outer(parts) AS (number, part)",
        )
        .selectExpr(
            "*",
            "sum(part.gap + part.size) OVER (PARTITION BY blob, rule_version ORDER BY number) AS reach",
        )
        .filter("part.size IS NULL OR part.value >= min_length")
        .selectExpr("*", "IF(whole_match, part.size, part.value) AS width")
        .selectExpr(
            "blob", "rule_version", "reach - width AS start", "start + width AS end"
        )
    )

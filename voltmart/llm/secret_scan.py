"""Incremental secret scanning across all file versions.

Each text (blob) is identified by its SHA-256, and each rule by the hash of its definition (its version). A ledger
records which blobs have been scanned with which rule versions, along with the findings. A scan runs each rule
once on every blob it hasn't yet processed, then joins the ledger's findings back to all rows with those blobs.
The ledger stores positions, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from voltmart.functions.expressions import alias_columns
from voltmart.functions.text import null_to_empty
from voltmart.llm.columns import pack_columns, unpack_columns
from voltmart.llm.workspace import workspace
from voltmart.operators.lookup import lookup
from voltmart.operators.skew_join import skew_join
from voltmart.sources.store import Snapshot, TableStore

SCANS = "secret_scans"
FINDINGS = "secret_findings"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule over the leftmost non-overlapping matches of a Java regex. Matches must not be empty.

    `group` is the capture group holding the secret (0 for the whole match) and must end where the match ends.
    A match whose secret is shorter than `min_length` is dropped, but still consumes its text. A finding spans the
    secret, or the whole match if `with_context` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    with_context: bool = False

    @property
    def version(self) -> str:
        # Hash `with_context` only when set, so ledgers written without it stay valid for the other rules.
        definition = (
            astuple(self)
            if self.with_context
            else (self.kind, self.pattern, self.group, self.min_length)
        )
        return hashlib.sha256(json.dumps(definition).encode()).hexdigest()[:16]


# Secrets detected by context or generic pattern: credential assignments, cloud access key ids and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        with_context=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Secrets with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4
    ),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    file_versions: DataFrame,
    ledger: TableStore,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Update the ledger from the `text` column and return the findings for each row.

    Returns the `keep` columns (e.g. path and revision) plus blob and findings: an array of kind, start and end
    (zero-based code point offsets, end exclusive), ordered by start and then by rule. Findings from rule versions
    no longer in `rules` stay in the ledger but aren't returned.

    A null text is treated as the empty blob and has no findings. Duplicate rows all get their blob's findings,
    null or duplicate paths have no effect, and empty input returns an empty result.
    """
    update_ledger(file_versions, ledger, rules)
    hashed_rows = file_versions.select(pack_columns(file_versions, keep), _blob_hash())
    with_findings = skew_join(
        hashed_rows, _findings_by_blob(ledger.read(FINDINGS), rules), ["blob"], "left"
    )
    return unpack_columns(with_findings, "blob", findings=coalesce("findings", array()))


def update_ledger(
    file_versions: DataFrame,
    ledger: TableStore,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> int:
    """Scan new (blob, rule version) pairs and return the number of blobs scanned.

    Scans and findings are committed atomically, so an interrupted run leaves the ledger unchanged.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    rules = list(dict.fromkeys(rules))
    with ledger.update() as transaction, workspace(file_versions.sparkSession) as store:
        previous_count = transaction.row_count(SCANS) if SCANS in transaction else 0
        matches = concat(*map(_matches, rules)).alias("matches")
        scans = store(
            _find_unscanned_blobs(file_versions, transaction, rules).select(
                "blob", "rule_versions", matches
            )
        )
        transaction.append_all(
            {SCANS: scans.drop("matches"), FINDINGS: _with_match_positions(scans)}
        )
        return transaction.row_count(SCANS) - previous_count


def _blob_hash() -> Column:
    return sha2(null_to_empty("text"), 256).alias("blob")


def _find_unscanned_blobs(
    file_versions: DataFrame, ledger: Snapshot, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one row per blob with pending rule versions. Duplicates are dropped before the shuffle."""
    rule_versions = lit([rule.version for rule in rules])
    texts = file_versions.select(_blob_hash(), null_to_empty("text").alias("text"))
    if SCANS not in ledger:
        return texts.dropDuplicates(["blob"]).withColumn("rule_versions", rule_versions)
    scanned = (
        ledger.read(SCANS)
        .groupBy("blob")
        .agg(flatten(collect_list("rule_versions")).alias("met"))
    )
    missing_versions = array_except(rule_versions, coalesce("met", array())).alias(
        "rule_versions"
    )
    pending = (
        texts.select("blob")
        .distinct()
        .join(scanned, "blob", "left")
        .select("blob", missing_versions)
    )
    return lookup(
        texts, pending.where("size(rule_versions) > 0"), ["blob"]
    ).dropDuplicates(["blob"])


def _matches(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the previous match's end, and the length of its finding."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_segment(segment: Column) -> Column:
        length = F.length(segment["whole" if rule.with_context else "secret"])
        return struct(
            lit(rule.version).alias("rule_version"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("advance"),
            when(F.length(segment["secret"]) >= rule.min_length, length).alias(
                "length"
            ),
        )

    rule_applies = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(rule_applies, transform(segments, measure_segment)).otherwise(array())


def _with_match_positions(scans: DataFrame) -> DataFrame:
    """Convert relative match offsets to absolute positions. Each window partition covers one rule in one blob."""
    matches = scans.select("blob", posexplode("matches")).select("blob", "pos", "col.*")
    with_end = matches.withColumn(
        "end",
        F.sum("advance").over(
            Window.partitionBy("blob", "rule_version").orderBy("pos")
        ),
    )
    start = col("end") - col("length")
    return with_end.where("length IS NOT NULL").select(
        "blob", "rule_version", start.alias("start"), "end"
    )


def _findings_by_blob(findings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rank = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = sort_array(collect_list(struct("start", "rank", "end")))

    def format_finding(finding: Column) -> Column:
        return struct(
            *alias_columns(
                kind=element_at(kinds, finding["rank"]),
                start=finding["start"],
                end=finding["end"],
            )
        )

    active_findings = findings.withColumn("rank", rank).where("rank > 0")
    return active_findings.groupBy("blob").agg(
        transform(sorted_findings, format_finding).alias("findings")
    )

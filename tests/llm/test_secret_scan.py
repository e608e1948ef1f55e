"""Tests for secret scanning. All credentials in this module are fake."""

import random
import re

from tests.llm.support import (
    create_documents_df,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, rows, settings, stopped_at_update
from voltmart.llm.secret_scan import (
    DEFAULT_RULES,
    GENERIC_RULES,
    SCANS,
    SecretRule,
    scan_secrets,
    update_ledger,
)

HEX_TOKEN = "0123456789abcdef" * 2
FILE_VERSION_SCHEMA = "path string, revision int, text string"


def spans(row):
    return [tuple(finding.values()) for finding in row["findings"]]


def reference_secret_scan(text, rules=DEFAULT_RULES):
    findings = [
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_spans_use_code_point_offsets_and_rejected_matches_consume_text(spark, store):
    texts = [
        f'😀é Token = "{HEX_TOKEN}"',
        "token=secret:abcdefghij",
        "AKIA" + "X" * 11,
        "AKIA" + "X" * 12,
        "db://u:made-up@h",
    ]
    actual = sorted(
        records(scan_secrets(create_documents_df(spark, enumerate(texts)), store)),
        key=lambda row: row["doc_id"],
    )
    assert list(map(spans, actual)) == [
        [("assign", 3, 44), ("hex", 12, 44)],
        [],
        [],
        [("access", 0, 16)],
        [("url_password", 7, 14)],
    ]


def test_findings_match_reference_scan(spark, store):
    rng = random.Random(0)
    parts = [
        "token",
        "API_key",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "ü😀",
        HEX_TOKEN,
        "abc",
        "AKIA",
        "ABCDEFGH",
        "ghp_",
        "xoxb-",
    ]
    parts += ["-----BEGIN PRIVATE KEY-----", "eyJmadeupup.eyJmadeupup."]
    corpus_df = create_documents_df(
        spark, [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(300)]
    )
    with settings(spark, LARGE_TABLE_CONF):
        actual = records(scan_secrets(corpus_df, store))
    assert (
        len(actual) == 300
        and len({kind for row in actual for kind, *_ in spans(row)})
        == len(DEFAULT_RULES) - 1
    )
    assert [spans(row) for row in actual] == [
        reference_secret_scan(row["text"]) for row in actual
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, store):
    history = [
        ("a.env", 1, f"key {HEX_TOKEN}"),
        ("copy.env", 1, f"key {HEX_TOKEN}"),
        ("a.env", 2, "pin 1234"),
    ]
    assert (
        update_ledger(table(spark, history, FILE_VERSION_SCHEMA), store, GENERIC_RULES)
        == 2
    )
    extended_df = table(
        spark,
        [*history, ("a.env", 3, f"key {HEX_TOKEN}"), ("b.env", 1, "pin 99")],
        FILE_VERSION_SCHEMA,
    )
    with stopped_at_update(1):
        update_ledger(extended_df, store, GENERIC_RULES)
    assert [update_ledger(extended_df, store, GENERIC_RULES) for _ in range(2)] == [
        1,
        0,
    ]

    loose_rule, strict_rule = (
        SecretRule("pin", r"pin (\d+)", 1, min_length) for min_length in (2, 4)
    )
    update_ledger(extended_df, store, [*GENERIC_RULES, loose_rule])
    actual = records(scan_secrets(extended_df, store, [*GENERIC_RULES, strict_rule]))
    assert {(row["path"], row["revision"]): spans(row) for row in actual} == {
        ("a.env", 1): [("hex", 4, 36)],
        ("a.env", 2): [("pin", 4, 8)],
        ("a.env", 3): [("hex", 4, 36)],
        ("b.env", 1): [],
        ("copy.env", 1): [("hex", 4, 36)],
    }
    scanned_pairs = rows(store.read(SCANS).selectExpr("blob", "explode(rule_versions)"))
    assert len(scanned_pairs) == len(set(scanned_pairs)) == 3 * 5


def test_scans_null_empty_duplicate_and_large_documents(spark, store):
    edge_cases = [
        (None, None),
        (1, ""),
        (2, HEX_TOKEN),
        (2, HEX_TOKEN),
        (None, f"é {HEX_TOKEN}" * 20_000),
    ]
    actual = records(
        scan_secrets(
            with_conflicting_columns(create_documents_df(spark, edge_cases)), store
        )
    )
    assert len(actual) == len(edge_cases)
    assert all(
        spans(row) == reference_secret_scan(row["text"]) and row["rank"] == "extra"
        for row in actual
    )


def test_empty_input_returns_no_rows(spark, store):
    assert scan_secrets(create_documents_df(spark, []), store).isEmpty()

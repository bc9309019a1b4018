"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from rxtally.llm.queries import read_table, secret_findings
from rxtally.llm.secret_scan import BASE_RULES, BlobLedger, Rule, find_secrets
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, table

VERSIONS_SCHEMA = "path string, commit int, text string"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_findings_match_reference_regex_search(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '🙂 PassWd" : "0123456789abcdef" and API_key=abcdefghijkl, apikey=abcdefghijk',
        "token=secret= abcdefghijklmnop to\u212aen=abcdefghijklmnop",
        f"{ACCESS_KEY[:17]} {ACCESS_KEY[:18]} {'f' * 15} {'f' * 16} {'0' * 15}apikey=abcdefghijkl",
        *[row.text for row in read_table(spark, sample_dir, "documents").collect()],
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    rows = secret_findings(spark, str(tmp_path)).collect()

    assert len(rows) == len(texts)
    for row in rows:
        spans = ",".join(reference_spans(texts[row.doc_id] or ""))
        assert row[1:] == (
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    history = [
        ("a.py", 1, ACCESS_KEY),
        ("copy.py", 1, ACCESS_KEY),
        ("a.py", 2, "pin 1234"),
    ]

    def scan(versions: list, rules: tuple) -> tuple[list, int]:
        findings_df = find_secrets(
            table(spark, versions, VERSIONS_SCHEMA), ledger, ["path", "commit"], rules
        )
        scanned_pair_count = (
            ledger.entries().agg(F.sum(size("rule_versions"))).first()[0]
        )
        return (
            collect_sorted_rows(findings_df.select("path", "commit", "secrets.kind")),
            scanned_pair_count,
        )

    initial_result = scan(history, BASE_RULES)
    assert initial_result == (
        [("a.py", 1, ["access"]), ("a.py", 2, []), ("copy.py", 1, ["access"])],
        6,
    )
    assert scan(history, BASE_RULES) == initial_result
    assert scan([("moved.py", 3, ACCESS_KEY), ("b.py", 3, "")], BASE_RULES) == (
        [("b.py", 3, []), ("moved.py", 3, ["access"])],
        9,
    )
    assert scan(history[2:], (*BASE_RULES, Rule("pin", "[0-9]{4}"))) == (
        [("a.py", 2, ["pin"])],
        10,
    )
    assert scan(history[2:], (*BASE_RULES, Rule("pin", "[0-9]{6}"))) == (
        [("a.py", 2, [])],
        11,
    )


def test_handles_edge_cases_duplicate_rows_and_duplicate_ledger_entries(
    spark, tmp_path
):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    rows = [
        (None, None, "db://me:made-up@host"),
        ("a", 1, ACCESS_KEY),
        ("a", 1, ACCESS_KEY),
        ("a", 1, None),
    ]
    versions_df = table(
        spark, rows, "blob string, carrier int, text string"
    ).withColumn("secrets", lit(1))

    assert find_secrets(versions_df.limit(0), ledger, ["blob"]).isEmpty()
    find_secrets(versions_df, ledger, ["blob", "carrier"])
    ledger.entries().write.mode("append").parquet(ledger.path)

    assert collect_sorted_rows(
        find_secrets(versions_df, ledger, ["blob", "carrier"])
    ) == [
        (None, None, [("url_password", 2, 16)]),
        ("a", 1, []),
        *[("a", 1, [("access", 0, 20)])] * 2,
    ]

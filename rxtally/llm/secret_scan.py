"""Incremental secret scanning, using a ledger to avoid rescanning the same content with the same rule.

Each file version is content-addressed by the SHA-256 of its text, stored as ``blob``. The ledger records which rule
versions have scanned each blob, along with their findings. It stores only match offsets, never the secret values.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from rxtally.llm.frames import workspace
from rxtally.llm.texts import slice_by_bytes, sanitized_text
from rxtally.operators.joins import lookup_join
from rxtally.storage import filesystem
from rxtally.storage.scratch import materialize

LEDGER_SCHEMA = "blob binary, rule_versions array<string>, findings array<struct<rule_version:string,start:long,end:long>>"

_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule_version": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """Detects leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The pattern must be compatible with both RE2, which prefilters the texts, and ``re`` in ASCII mode.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """Return a fingerprint that changes whenever the rule definition changes."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule(
        "web_token", r"eyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule("url_password", r"://[A-Za-z0-9._~%-]{1,64}:[A-Za-z0-9._~%!$&*+=-]{4,64}@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet table with one row for each scan of a blob.

    Each row stores both the rule versions that ran and their findings, so an interrupted run never leaves a partial
    record, and duplicate writes are idempotent for readers.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        if filesystem.exists(self.spark, self.path):
            return filesystem.read_parquet(self.spark, LEDGER_SCHEMA, self.path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA).limit(0)

    def unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the rows of ``blobs`` not yet scanned by every rule, with their pending ``rule_versions``."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        current_versions = lit([rule.version for rule in rules]).cast("array<string>")
        pending_versions = array_except(current_versions, coalesce("seen", array()))
        blobs = blobs.join(scanned, "blob", "left").withColumn(
            "rule_versions", pending_versions
        )
        return blobs.filter(size("rule_versions") > 0).drop("seen")

    def scan(self, blobs: DataFrame, rules: Sequence[Rule]) -> None:
        """Scan each row's ``text`` with its ``rule_versions`` and append the results, keyed by ``blob``."""
        scanned = blobs.select("blob", "rule_versions", "text").mapInArrow(
            partial(_scan, rules), LEDGER_SCHEMA
        )
        scanned.write.mode("append").parquet(self.path)

    def secrets(self, rules: Sequence[Rule]) -> DataFrame:
        """Return ``blob`` and ``secrets`` for each blob with findings from the given rule versions."""
        rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
        findings = self.entries().select("blob", inline("findings"))
        findings = findings.withColumn(
            "rule", array_position(rule_versions, col("rule_version"))
        ).filter("rule > 0")
        sorted_spans = array_sort(collect_set(struct("start", "rule", "end")))
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")

        def to_secret_struct(span: Column) -> Column:
            kind = element_at(kinds, span["rule"].cast("int"))
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return findings.groupBy("blob").agg(
            transform(sorted_spans, to_secret_struct).alias("secrets")
        )


def find_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally scan the ``text`` of each file version, update the ledger and return the findings.

    ``keys`` are the columns that identify a version, such as a path and a commit. The result has one row per input
    row, including duplicates and null keys, with the key columns and ``secrets``: an array of ``kind``, ``start`` and
    ``end`` (code point offsets), sorted by start and then by rule order. Null text is treated as empty, with no secrets.

    Only one version per blob is scanned, and only with rules that have not already been applied to it.
    """
    hashed = versions.select(
        struct(*keys).alias("version"),
        xxhash64(*keys).alias("carrier"),
        sanitized_text().alias("text"),
    ).withColumn("blob", unhex(sha2("text", 256)))
    manifest = materialize(hashed.drop("text"), "versions")

    with workspace(versions.sparkSession, "unseen-blobs") as scratch:
        pending_blobs = scratch.save(
            ledger.unseen(
                manifest.groupBy("blob").agg(F.min("carrier").alias("carrier")), rules
            )
        )
        if not pending_blobs.isEmpty():
            # The version hash ("carrier") salts the join key: copies of a blob spread across tasks and only one matches.
            ledger.scan(
                hashed.drop("version").join(pending_blobs, ["blob", "carrier"]), rules
            )

    with_secrets = lookup_join(manifest, ledger.secrets(rules), "blob", "left")
    return with_secrets.select(
        "version.*", coalesce("secrets", array()).alias("secrets")
    )


def _scan(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blobs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], 2**22)
    ):
        findings = [[] for _ in range(len(blobs))]
        row_indices = pc.list_parent_indices(blobs["rule_versions"])
        pending_versions = blobs["rule_versions"].flatten()
        for rule in rules:
            pending_rows = row_indices.filter(pc.equal(pending_versions, rule.version))
            for row in pending_rows.filter(
                pc.match_substring_regex(blobs["text"].take(pending_rows), rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (rule.version, *span)
                    for span in rule.spans(blobs["text"][row].as_py())
                ]
        yield blobs.drop_columns("text").append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )

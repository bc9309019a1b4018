"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "12 34",
    "\x00",
    "naïve 東京 🙂 İß\u00a0ǅ",
    "a" * 300_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def words(seed: int, num_words: int, syllables=_SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60, syllables=_SYLLABLES) -> str:
    return " ".join(words(seed, num_words, syllables))


def make_documents_df(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from plain texts with their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def by_id(df: DataFrame, value_col: str, id_col: str = "doc_id") -> dict:
    return dict(df.select(id_col, value_col).collect())


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels

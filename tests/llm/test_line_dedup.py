import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count_if, lit, sha2, unhex

from rxtally.llm.line_dedup import drop_repeated_lines, find_duplicate_candidates
from rxtally.llm.queries import deduplicated_lines, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, make_documents_df

BOILERPLATE_LINE = "All rights are reserved"


def reference_dedup(texts: dict[int, str | None], select_retained_id) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    retained_id_by_line = {
        line: select_retained_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    retained_lines = {
        doc_id: [
            line
            for line in lines
            if retained_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    return sorted(
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    )


def test_sample_deduplication_matches_reference(spark, sample_dir):
    expected = reference_dedup(
        by_id(read_table(spark, sample_dir, "documents"), "text"), max
    )

    assert collect_sorted_rows(deduplicated_lines(spark, sample_dir)) == [
        (doc_id, *counts, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in expected
    ]


@pytest.mark.parametrize(
    ("keep", "keeper", "filter_words"), [("first", min, 2**20), ("last", max, 1)]
)
def test_edge_case_texts_match_reference_regardless_of_filter_size(
    spark, keep, keeper, filter_words
):
    boundary_text = "\n".join(["é" * 19, "é" * 20, f"\u00a0{BOILERPLATE_LINE}", ""])
    long_text = "\n".join(f"line number {i} of very many" for i in range(40_000))
    below_threshold_text = "only two documents have this\n" * 3
    texts = [
        *EDGE_CASE_TEXTS * 3,
        BOILERPLATE_LINE,
        f" {BOILERPLATE_LINE.upper()}\r\n\n{BOILERPLATE_LINE}\x0b",
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\nown",
        "É" * 20,
    ]
    texts += [boundary_text, long_text] * 3 + [below_threshold_text] * 2

    result_df = drop_repeated_lines(
        make_documents_df(spark, texts), keep=keep, max_broadcast_words=filter_words
    )

    assert collect_sorted_rows(result_df) == reference_dedup(
        dict(enumerate(texts)), keeper
    )


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (2, f"own\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
    ]
    colliding_columns = {"lines": lit(1), "gone": lit(2), "n_lines": lit(3)}

    def deduplicate(rows: list) -> list[tuple]:
        return collect_sorted_rows(
            drop_repeated_lines(
                make_documents_df(spark, rows).withColumns(colliding_columns),
                counts=False,
            )
        )

    assert [row[1] for row in deduplicate(rows)] == [BOILERPLATE_LINE] * 4 + [
        f"own\n{BOILERPLATE_LINE}"
    ]
    assert deduplicate([*rows, (3, BOILERPLATE_LINE)]) == [
        (*row, 1, 2, 3) for row in [rows[4], *rows[:2], (2, ""), (2, "own"), (3, "")]
    ]
    assert deduplicate([]) == []


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    ids_df = spark.range(50_000, numPartitions=5).union(spark.range(1000))
    lines_df = ids_df.select(
        "id",
        unhex(sha2(col("id").cast("string"), 256)).alias("key"),
        lit(True).alias("first_in_text"),
    )

    true_positives, false_positives = (
        find_duplicate_candidates(lines_df)
        .agg(count_if(col("id") < 1000), count_if(col("id") >= 1000))
        .first()
    )

    assert true_positives == 2000
    assert false_positives < 500

"""Label leakage tests: queries that train a model must not use labels from the held-out fold."""

import pytest
from pyspark.sql.functions import col, lit, when

from rxtally.llm import queries
from rxtally.llm.frames import in_fold
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "fold"),
    [
        (queries.toxicity_scores, (4, 2)),
        (queries.quality_scores, (3, 1)),
        (queries.document_languages, (4, 2)),
    ],
)
def test_corrupting_held_out_labels_does_not_change_results(
    spark, sample_dir, tmp_path, query, fold
):
    corrupted_labels = {
        "documents": {"lang": lit("zz")},
        "labels": {name: 1 - col(name) for name in ("quality", "toxic")},
    }
    for table_name, labels in corrupted_labels.items():
        column_updates = {
            label_col: when(in_fold(*fold), corrupted).otherwise(col(label_col))
            for label_col, corrupted in labels.items()
        }
        queries.read_table(spark, sample_dir, table_name).withColumns(
            column_updates
        ).write.parquet(f"{tmp_path}/{table_name}.parquet")

    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, sample_dir)
    )

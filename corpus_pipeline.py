"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output and the directory of the input tables.
Every stage except the last preserves the ``documents`` schema.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from rxtally.llm.decontamination import drop_contaminated
from rxtally.llm.frames import in_fold
from rxtally.llm.jaccard import drop_near_duplicates
from rxtally.llm.language import filter_by_language_score, train_language_model
from rxtally.llm.line_dedup import drop_repeated_lines
from rxtally.llm.packing import (
    tokenize_and_split,
    coalesce_for_tokenization,
    pack_pieces,
    estimate_shard_count,
)
from rxtally.llm.queries import load_tokenizer, read_table
from rxtally.session import start_session
from rxtally.storage import filesystem
from rxtally.storage.scratch import cleanup_scratch, new_scratch_path


def identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with no letters or no confident prediction."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~in_fold(4, 2)))
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last one, and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs, keep="last", counts=False)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a passage from one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its tokens and position in a sequence."""
    num_shards = estimate_shard_count(docs)
    pieces_df = tokenize_and_split(
        coalesce_for_tokenization(docs, num_shards), load_tokenizer()
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("tokens")), num_shards)


STAGES = [
    ("language_id", identified_languages),
    ("line_dedup", without_repeated_lines),
    ("ngram_jaccard_join", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage is written to ``<output_dir>/<name>``, by default in the shared checkpoint directory, and read back.
    Passing the output directory of an interrupted run resumes it after the last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not filesystem.exists(spark, path):
            staging_path = f"{output_dir}/_unfinished/{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            filesystem.move(spark, staging_path, path)
        docs = spark.read.parquet(filesystem.escape_glob(path))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder that gets one Parquet table per stage"
    )
    args = parser.parse_args()
    spark = start_session("corpus-pipeline")
    try:
        run(spark, args.data_dir, args.output_dir)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()

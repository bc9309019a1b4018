"""Queries that run the operators on Parquet tables. Each query takes a Spark session and a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url,
html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). Queries that train a model exclude one
fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    col,
    collect_set,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from rxtally.llm.decontamination import find_leaks
from rxtally.llm.embedding_dedup import find_near_duplicate_vectors
from rxtally.llm.extraction import (
    extract_main_text,
    load_seed_blocks,
    train_block_classifier,
)
from rxtally.llm.frames import in_fold
from rxtally.llm.jaccard import near_duplicate_classes
from rxtally.llm.language import identify_language, train_language_model
from rxtally.llm.line_dedup import drop_repeated_lines
from rxtally.llm.packing import tokenize_and_split, pack_pieces, estimate_shard_count
from rxtally.llm.quality import fit_rule_ensemble, score_quality
from rxtally.llm.secret_scan import BASE_RULES, BlobLedger, find_secrets
from rxtally.llm.tokenizing import BatchTokenizer
from rxtally.llm.toxicity import learn_lexicon, score_toxicity
from rxtally.storage.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> BatchTokenizer:
    """Load the byte-level tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return BatchTokenizer(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched terms, using a lexicon fit on three quarters of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    lexicon = learn_lexicon(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, lexicon).select(
        *_prediction_columns(held_out, 0.3), "toxic_terms"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, using a rule ensemble fit on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_rule_ensemble(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(*_prediction_columns(held_out, 0.5))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_classifier(load_seed_blocks(spark)),
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's match count per base rule, a digest of those matches' spans, and all secret spans.

    Reuse ``ledger_dir`` across runs to scan incrementally. By default, a new ledger is created.
    """
    ledger = BlobLedger(spark, ledger_dir or new_scratch_path(spark, "ledger"))
    findings = find_secrets(read_table(spark, data_dir, "documents"), ledger)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matched benchmark items, and match spans."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    spans = array_sort(collect_set(concat_ws(":", "item_id", "start", "end", "edits")))
    joined = documents.select("doc_id").join(
        leaks.groupBy("doc_id").agg(spans.alias("leaks")), "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        zeroifnull(array_size("leaks")).cast("long").alias("n_items"),
        concat_ws(",", "leaks").alias("leaks"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained on three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token IDs."""
    documents = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(documents, load_tokenizer(tokenizer_dir))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"),
        estimate_shard_count(documents),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster, using cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the last document's copies, and return line counts and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), keep="last"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]

import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, shiftright, spark_partition_id
from tokenizers import Tokenizer

from rxtally.llm import packing, tokenizing
from rxtally.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    coalesce_for_tokenization,
    pack_pieces,
)
from rxtally.llm.queries import (
    TOKENIZER_FILE,
    load_tokenizer,
    packed_pieces,
    read_table,
)
from rxtally.llm.tokenizing import BatchTokenizer
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    table,
)

WHITESPACE = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c"]
FRAGMENTS = [*WHITESPACE, "a", "the", "'s", "7", "!", "é", "東", "<|endoftext|>"]


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_tokenizers(request):
    return BatchTokenizer(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_batch_tokenization_matches_per_text_encoding(both_tokenizers, texts):
    batch_tokenizer, reference_tokenizer = both_tokenizers

    token_ids, offsets = batch_tokenizer(pa.array(texts))

    assert [text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, *".,;?'×я\u0301", " a", " é", " да", " the"]),
        max_size=60,
    ).map("".join)
)
def test_punctuation_and_non_ascii_tokenization_matches_reference(
    both_tokenizers, text
):
    batch_tokenizer, reference_tokenizer = both_tokenizers

    assert (
        batch_tokenizer(pa.array([text]))[0].tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_alphabetic_words_skip_redundant_pre_tokenization(monkeypatch, plain_ids):
    original_encode = BatchTokenizer._encode
    encoded_texts = []
    text = "It is déjà vu, да, in 2 ways."
    monkeypatch.setattr(
        BatchTokenizer,
        "_encode",
        lambda self, texts: encoded_texts.extend(texts) or original_encode(self, texts),
    )

    assert load_tokenizer()(pa.array([text]))[0].tolist() == plain_ids(text)[:-1]
    assert sorted("".join(map(str, encoded_texts))) == sorted("It, 2.")


def test_bpe_merges_do_not_cross_word_boundaries(tmp_path):
    tokenizer_config = json.loads(Tokenizer.from_file(tokenizer_path()).to_str())
    tokenizer_config["added_tokens"] = []
    tokenizer_config["model"] |= {
        "vocab": {"a": 0, "b": 1, "Ġ": 2, "aĠ": 3},
        "merges": [["a", "Ġ"]],
    }
    (tmp_path / "tiny.json").write_text(json.dumps(tokenizer_config))

    assert BatchTokenizer(tmp_path / "tiny.json")(pa.array([" a b"]))[0].tolist() == [
        2,
        0,
        2,
        1,
    ]


def test_frequent_word_is_encoded_once_despite_trailing_punctuation_and_cache_eviction(
    monkeypatch, plain_ids
):
    original_cache_words = BatchTokenizer._learn_words
    cached_words = []

    def record_cached_words(tokenizer: BatchTokenizer, words: pa.Array, *args) -> None:
        cached_words.extend(words.to_pylist())
        original_cache_words(tokenizer, words, *args)

    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(BatchTokenizer, "_learn_words", record_cached_words)
    tokenizer = load_tokenizer()

    for batch in range(30):
        text = (
            "".join(f" rare{batch}x{n}" for n in range(20)) + " common common, common."
        )
        assert tokenizer(pa.array([text]))[0].tolist() == plain_ids(text)[:-1]
        assert tokenizer._words.nbytes < 2500

    assert [word for word in cached_words if b"common" in word] == [b" common"]


def test_packs_each_shard_in_separate_partition(spark):
    pieces_df = table(
        spark, [(n, 0, 1) for n in range(500)], "doc_id long, piece int, length long"
    )

    partition_shards_df = pack_pieces(pieces_df, shards=9).select(
        spark_partition_id(), shiftright("sequence_id", 32)
    )

    assert collect_sorted_rows(partition_shards_df.distinct()) == [
        (shard, shard) for shard in range(9)
    ]


def test_tokenization_partitions_use_all_cores_and_scale_with_shards(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(1000, numPartitions=50 * num_cores)

    assert [
        coalesce_for_tokenization(df, num_shards).rdd.getNumPartitions()
        for num_shards in (1, 30 * num_cores)
    ] == [num_cores, 10 * num_cores]


@pytest.mark.parametrize("open_bins", [1, 2, 10])
def test_best_fit_matches_linear_scan_of_open_bins(open_bins):
    packer, rng, free_capacities = (
        BestFitPacker(100, open_bins),
        random.Random(open_bins),
        [],
    )

    for length in rng.choices(range(1, 101), k=3000):
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=100,
        )
        if capacity < 100:
            free_capacities.remove(capacity)
        elif length < 100 and len(free_capacities) == open_bins:
            free_capacities.remove(min(free_capacities))
        free_capacities += [capacity - length] * (capacity > length)

        assert packer.place(length)[1] == 100 - capacity
        assert packer.open == len(free_capacities) <= open_bins


def test_document_tokens_round_trip_through_packed_sequences(spark, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n, n) for n in range(80)],
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    pieces_df = tokenize_and_split(
        make_documents_df(spark, texts).withColumn("length", lit(1)),
        load_tokenizer(),
        sequence_length=64,
    )

    packed_df = pack_pieces(pieces_df, shards=3, sequence_length=64, open_bins=4)
    sequences = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = defaultdict(list)
    for piece in sorted(packed_df.drop("tokens").collect()):
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert reconstructed == dict(enumerate(map(plain_ids, texts)))
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))


def test_packing_is_independent_of_partitioning_and_handles_edge_case_rows(spark):
    rows = [
        *[(n, generate_text(n, n)) for n in range(200)],
        (7, "again"),
        (7, "again"),
        (None, "no id"),
    ]

    def pack(rows: list, num_partitions: int) -> list[tuple]:
        return collect_sorted_rows(
            pack_pieces(
                tokenize_and_split(
                    make_documents_df(spark, rows, num_partitions), load_tokenizer()
                ),
                shards=2,
            )
        )

    assert len(pack(rows, 1)) == len(rows)
    assert pack(rows, 1) == pack(rows[::-1], 5)
    assert pack([], 1) == []


@pytest.mark.parametrize(("lookahead", "sequences"), [(1, 3), (4, 2)])
def test_lookahead_defers_short_pieces_to_fill_gaps(lookahead, sequences):
    batch = pa.record_batch(
        {"length": [4, 4, 6, 6], "sequence_id": [0] * 4, "offset": [0] * 4}
    )

    packed_batch = pa.concat_batches(
        list(
            packing._pack_batches(10, 2, lookahead, [batch[:1], batch[1:1], batch[1:]])
        )
    )

    assert len(packed_batch["sequence_id"].unique()) == sequences


def test_packing_is_independent_of_arrow_batch_size(spark, settings):
    pieces_df = table(
        spark,
        [(n, 0, 1 + n * 37 % 64) for n in range(500)],
        "doc_id long, piece int, length long",
    )

    def pack(rows_per_batch: int) -> list[tuple]:
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
        return collect_sorted_rows(
            pack_pieces(
                pieces_df, shards=9, sequence_length=64, open_bins=8, lookahead=16
            )
        )

    assert pack(7) == pack(10_000)


def test_sample_packs_efficiently_with_correct_token_ids(spark, sample_dir, plain_ids):
    token_ids_by_doc = {
        doc_id: plain_ids(text)
        for doc_id, text in by_id(
            read_table(spark, sample_dir, "documents"), "text"
        ).items()
    }

    pieces = packed_pieces(spark, sample_dir).collect()

    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][
                    piece.start : piece.start + piece.length
                ],
                "<u4",
            )
        )
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.005 * sum(map(len, token_ids_by_doc.values())) / 2048
    )

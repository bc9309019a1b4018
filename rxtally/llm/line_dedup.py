"""Corpus-level line deduplication.

Each line is normalized and hashed with SHA-256. Two Bloom filters track the keys seen at least once and at least
twice. Only lines that match the second filter are shuffled, to compute exact document counts and select the document
that retains them. Bloom filter false positives therefore add work but never cause a line to be dropped.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sequence,
    size,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from rxtally.frames import with_columns_once
from rxtally.llm.arrays import (
    get_byte_buffers,
    unpack_column,
    coalesce_batches,
    concat_ranges,
    run_offsets,
    pack_by_bucket,
)
from rxtally.llm.frames import unique_column_name, workspace
from rxtally.llm.texts import slice_by_bytes, sanitized_text
from rxtally.operators.joins import lookup_join
from rxtally.storage.scratch import materialize

MAX_BROADCAST_WORDS = 2**23

# Each key sets four bits in a single 64-bit word. The filters are sized at one word per two to four lines.
_BITS_PER_KEY = 4
_LINES_PER_WORD = 4
_WORDS_PER_TASK = 2**16
_LINES_PER_MERGE = 2**18

_LINES_SCHEMA = (
    "doc_id long, text_hash long, line int, key binary, first_in_text boolean"
)


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    counts: bool = True,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Remove duplicate lines from ``text``. If ``counts`` is set, add ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on ``\\n``. The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, its lines are
    removed from every document except the one with the smallest ``doc_id`` (the largest with ``keep="last"``).

    All input rows are preserved. Null text counts as one empty line and is returned as an empty string. Rows that
    share an ID count as one document. Rows with a null ID are not counted and keep all their lines.
    ``max_broadcast_words`` caps the size of the broadcast filter in 8-byte words and does not affect the result.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            "min_documents must be 2 or more, and keep either 'first' or 'last'"
        )
    spark = documents.sparkSession
    key_exprs = [col("doc_id").cast("long"), xxhash64("text")]
    texts = (
        documents.filter("doc_id IS NOT NULL")
        .select(*key_exprs, sanitized_text())
        .toDF("doc_id", "text_hash", "text")
    )

    with workspace(spark, "lines") as scratch:
        lines = scratch.save(
            texts.mapInArrow(partial(_hash_lines, min_length), _LINES_SCHEMA)
        )
        candidates = scratch.save(find_duplicate_candidates(lines, max_broadcast_words))
        docs_by_key = candidates.select("key", "doc_id").distinct().groupBy("key")
        retained_doc_id = F.min("doc_id") if keep == "first" else F.max("doc_id")
        key_stats = docs_by_key.agg(
            count("*").alias("holders"), retained_doc_id.alias("keeper")
        )
        duplicates = lookup_join(
            candidates, key_stats.filter(col("holders") >= min_documents), "key"
        ).filter("doc_id != keeper")
        duplicates = duplicates.groupBy("doc_id", "text_hash").agg(
            collect_set("line").alias("lines")
        )
        duplicates = materialize(duplicates, "dropped-lines")

    *join_keys, dropped_col, lines = [
        unique_column_name(documents, name)
        for name in ("dropped_from", "text_hash", "gone", "lines")
    ]
    joined = documents.join(
        duplicates.toDF(*join_keys, dropped_col),
        [expr == col(key) for expr, key in zip(key_exprs, join_keys)],
        "left",
    )
    joined = with_columns_once(joined, {lines: split(sanitized_text(), "\n")})
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_col)
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col(lines)[index]), "\n"
    )
    output_columns = {"text": coalesce(deduplicated_text, sanitized_text())}
    if counts:
        output_columns |= {
            "n_lines": size(lines).cast("long"),
            "n_dropped": zeroifnull(array_size(dropped_col)).cast("long"),
        }
    return joined.withColumns(output_columns).drop(*join_keys, dropped_col, lines)


def find_duplicate_candidates(
    lines: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return all rows whose 32-byte ``key`` is marked ``first_in_text`` more than once, plus a few false positives.

    Both Bloom filters scale with the corpus and are partitioned across tasks. Only the much sparser seen-twice
    filter is folded to a bounded size and broadcast.
    """
    spark = lines.sparkSession
    keys = lines.filter("first_in_text").select("key")
    words = 1 << (keys.count() // _LINES_PER_WORD).bit_length()
    folded_words = min(words, 1 << (max_broadcast_words.bit_length() - 1))
    buckets = max(
        words // _WORDS_PER_TASK, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    partial_filters = keys.mapInArrow(
        partial(_build_partial_filters, words, buckets),
        "bucket long, word binary, once binary, twice binary",
    )
    merged = partial_filters.groupBy("bucket").applyInArrow(
        _merge_partial_filters, "word long, bits long"
    )
    folded = (
        merged.groupBy((col("word") % folded_words).alias("word"))
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    seen_twice = np.zeros(folded_words, np.int64)
    seen_twice[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return lines.mapInArrow(
        partial(_apply_bloom_filter, spark.sparkContext.broadcast(seen_twice)),
        lines.schema,
    )


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], 2**22)
    ):
        lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        keys = keys.take(eligible_indices).cast(pa.large_binary()).to_pylist()
        digests = pa.array([hashlib.sha256(key).digest() for key in keys], pa.binary())
        first_in_text = np.zeros(len(row_indices), dtype=bool)
        _, first_indices = np.unique(
            row_indices << 32 | digests.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )
        first_in_text[first_indices] = True
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "text_hash": chunk["text_hash"].take(row_indices),
                "line": concat_ranges(0, lines.value_lengths().to_numpy())[
                    eligible_indices
                ].astype(np.int32),
                "key": digests,
                "first_in_text": first_in_text,
            }
        )


def _bloom_positions(keys: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask for each key. The filter size, ``words``, must be a power of two."""
    hashes = get_byte_buffers(keys)[0].view("<i8").reshape(-1, 4)
    masks = [np.int64(1) << (hashes[:, 1] >> 6 * i & 63) for i in range(_BITS_PER_KEY)]
    return hashes[:, 0] & (words - 1), np.bitwise_or.reduce(masks)


def _merge(
    word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge filter entries by word index. Bits set in ``once`` by multiple entries are also set in ``twice``."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    once = once[order]
    twice = twice[order]
    starts = run_offsets(word_indices)[:-1]
    bit_counts = np.add.reduceat(
        np.unpackbits(once.view(np.uint8)).reshape(-1, 64), starts, dtype=np.int32
    )
    repeated_bits = np.packbits(bit_counts > 1).view(np.int64)
    return (
        word_indices[starts],
        np.bitwise_or.reduceat(once, starts),
        np.bitwise_or.reduceat(twice, starts) | repeated_bits,
    )


def _build_partial_filters(
    words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build both partial filters map-side, so a hot key is shuffled once per batch rather than once per line."""
    for batch in coalesce_batches(batches, _LINES_PER_MERGE):
        word_indices, masks = _bloom_positions(batch["key"], words)
        word_indices, once, twice = _merge(word_indices, masks, np.zeros_like(masks))
        yield pack_by_bucket(
            word_indices % buckets, word=word_indices, once=once, twice=twice
        )


def _merge_partial_filters(parcels: pa.Table) -> pa.Table:
    word_indices, _, twice = _merge(
        *[unpack_column(parcels[name], np.int64) for name in ("word", "once", "twice")]
    )
    return pa.table({"word": word_indices[twice != 0], "bits": twice[twice != 0]})


def _apply_bloom_filter(
    seen_twice: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, masks = _bloom_positions(batch["key"], len(seen_twice.value))
        yield batch.filter(seen_twice.value[word_indices] & masks == masks)

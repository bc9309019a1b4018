"""Word shingling and shingle document frequencies.

Each shingle is identified by a 64-bit hash, its *token*. A token's frequency *band* is
``ceil(log2(document frequency))``, so band 0 holds tokens that occur in a single document.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, zeroifnull

from rxtally.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    unpack_column,
    mix64,
    lengths_to_offsets,
    take_unchecked,
    concat_ranges,
    pack_by_bucket,
)
from rxtally.llm.frames import Workspace
from rxtally.llm.texts import slice_by_bytes, sanitized_text

TOKENS_PER_TASK = 1_000_000
HOT_DOCUMENTS = 1000
MAX_HOT_TOKENS = 1_000_000

_MIN_LOCAL_FREQUENCY = 4
_SETS_SCHEMA = "doc_id long, size long, digest binary, tokens array<long>, bands binary"


class ShingleSets(NamedTuple):
    """``sizes`` holds the ``doc_id`` and ``size`` of every shingle set. For sets that meet the overlap threshold,
    ``shared`` adds the shared ``tokens`` ordered by ascending frequency band, their ``bands``, and a ``digest``
    of the set if all of its tokens are shared."""

    sizes: DataFrame
    shared: DataFrame


def build_shingle_sets(
    documents: DataFrame, width: int, min_shared_percent: int, workspace: Workspace
) -> ShingleSets:
    """Compute token document frequencies and find the tokens each document shares with other documents.

    Document IDs must be unique. Tokens are packed by bucket and shuffled into enough buckets to keep each near
    ``TOKENS_PER_TASK``. A first pass sums per-task counts to find up to ``MAX_HOT_TOKENS`` hot tokens. Their bands
    are broadcast, so their occurrences need not be co-located and can be salted to avoid skew.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", sanitized_text().alias("text"))
    stats = workspace.save(
        texts.mapInArrow(
            partial(_compute_shingle_stats, width),
            "is_token boolean, id long, number long",
        )
    )
    sizes = stats.filter("NOT is_token").select(
        col("id").alias("doc_id"), col("number").alias("size")
    )
    hot = stats.filter("is_token").groupBy("id").agg(F.sum("number").alias("documents"))
    hot = (
        hot.filter(col("documents") >= HOT_DOCUMENTS)
        .orderBy(desc("documents"), "id")
        .limit(MAX_HOT_TOKENS)
    )
    hot = hot.toArrow()
    hot = spark.sparkContext.broadcast(
        (hot["id"].to_numpy(), _frequency_band(hot["documents"].to_numpy()))
    )

    num_tasks = sizes.agg(zeroifnull(F.sum("size"))).first()[0] // TOKENS_PER_TASK
    # Use a prime bucket count so that IDs with a common stride are also evenly distributed.
    buckets = _next_prime(
        max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    by_token = texts.mapInArrow(
        partial(_bucket_by_token, width, buckets, hot),
        "bucket long, doc_id binary, token binary",
    )
    by_document = by_token.groupBy("bucket").applyInArrow(
        lambda packed: _bucket_shared_by_document(packed, buckets, hot),
        "bucket long, doc_id binary, token binary, band binary",
    )
    bucketed_sizes = sizes.filter("size > 0").withColumn(
        "bucket", pmod("doc_id", buckets)
    )
    shared = by_document.groupBy("bucket").cogroup(bucketed_sizes.groupBy("bucket"))
    shared = shared.applyInArrow(
        lambda packed, sizes: _build_shared_sets(packed, sizes, min_shared_percent),
        _SETS_SCHEMA,
    )
    return ShingleSets(sizes, workspace.save(shared))


def shingle_tokens(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in one flat array, and the token count per text.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words produces
    one shingle, or none if it has no words.
    """
    hashes, word_counts = _hash_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[shift : shift + len(rolling_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    tokens = mix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]).view(
        np.int64
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_new = tokens != np.roll(tokens, 1)
    is_new[offsets[:-1][shingle_counts > 0]] = True
    return tokens[is_new], np.diff(lengths_to_offsets(is_new)[offsets])


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks. Return the hashes and the word count per text."""
    padding = pa.scalar(" " * 8, texts.type)
    data, offsets = get_byte_buffers(
        pc.binary_join_element_wise(texts, pa.scalar("", texts.type), padding)
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)[chunk_starts]
    word_bytes = chunks << 8 * (8 - np.minimum(remaining, 8))
    hashes = np.add.reduceat(
        mix64(mix64(word_bytes) + remaining * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _frequency_band(documents: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(documents)).astype(np.uint8)


def _next_prime(least: int) -> int:
    return next(
        n
        for n in count(max(least, 2))
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


def _iter_shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document IDs, tokens and set sizes in batches of about ``TOKENS_PER_TASK`` tokens."""
    buffer, buffer_size = [], 0
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        tokens, sizes = shingle_tokens(texts["text"], width)
        buffer.append((texts["doc_id"].to_numpy().copy(), tokens, sizes))
        buffer_size += len(tokens) + len(sizes)
        if buffer_size >= TOKENS_PER_TASK:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, buffer_size = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _compute_shingle_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the size of each shingle set and partial document frequencies for locally frequent tokens."""
    for doc_ids, tokens, sizes in _iter_shingle_batches(width, batches):
        yield pa.record_batch(
            {
                "is_token": np.zeros(len(sizes), dtype=bool),
                "id": doc_ids,
                "number": sizes,
            }
        )
        tokens, doc_counts = np.unique(tokens, return_counts=True)
        is_frequent = doc_counts >= _MIN_LOCAL_FREQUENCY
        yield pa.record_batch(
            {"is_token": is_frequent, "id": tokens, "number": doc_counts}
        ).filter(is_frequent)


def _lookup_hot_bands(tokens: np.ndarray, hot: Broadcast) -> np.ndarray:
    """Return each token's frequency band if it is hot, otherwise 0."""
    hot_tokens, bands = hot.value
    return np.append(bands, np.uint8(0))[_find_token_indices(tokens, hot_tokens)]


def _find_token_indices(tokens: np.ndarray, lookup_tokens: np.ndarray) -> np.ndarray:
    """Return each token's index in ``lookup_tokens``, or -1. A low-bit prefilter skips the lookup for most misses."""
    low_bits_mask = (1 << (8 * len(lookup_tokens)).bit_length()) - 1
    occupied = np.zeros(low_bits_mask + 1, dtype=bool)
    occupied[lookup_tokens & low_bits_mask] = True
    candidates = np.flatnonzero(take_unchecked(occupied, tokens & low_bits_mask))
    indices = np.full(len(tokens), -1, np.int32)
    indices[candidates] = (
        pc.index_in(tokens[candidates], pa.array(lookup_tokens))
        .fill_null(-1)
        .to_numpy()
    )
    return indices


def _bucket_by_token(
    width: int, buckets: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, tokens, sizes in _iter_shingle_batches(width, batches):
        doc_ids = np.repeat(doc_ids, sizes)
        salted = tokens + doc_ids * (_lookup_hot_bands(tokens, hot) > 0)
        yield pack_by_bucket(salted % buckets, doc_id=doc_ids, token=tokens)


def _bucket_shared_by_document(
    packed: pa.Table, buckets: int, hot: Broadcast
) -> pa.Table:
    doc_ids = unpack_column(packed["doc_id"], np.int64)
    tokens = unpack_column(packed["token"], np.int64)
    # Most tokens occur once, so sorting and looking up only the shared ones is much cheaper than ranking them all.
    distinct_tokens, doc_counts = np.unique(tokens, return_counts=True)
    hot_bands = _lookup_hot_bands(distinct_tokens, hot)
    shared = np.flatnonzero((doc_counts > 1) | (hot_bands > 0))
    bands = np.where(
        hot_bands[shared] > 0, hot_bands[shared], _frequency_band(doc_counts[shared])
    )
    token_indices = _find_token_indices(tokens, distinct_tokens[shared])
    rows = np.flatnonzero(token_indices >= 0)
    doc_ids = doc_ids[rows]
    tokens = tokens[rows]
    bands = bands[token_indices[rows]]
    return pa.table(
        pack_by_bucket(doc_ids % buckets, doc_id=doc_ids, token=tokens, band=bands)
    )


def _build_shared_sets(
    packed: pa.Table, sizes: pa.Table, min_shared_percent: int
) -> pa.Table:
    token_doc_ids = unpack_column(packed["doc_id"], np.int64)
    tokens = unpack_column(packed["token"], np.int64)
    bands = unpack_column(packed["band"], np.uint8)
    order = np.argsort(token_doc_ids)
    doc_ids = sizes["doc_id"].to_numpy()
    set_sizes = sizes["size"].to_numpy()
    starts, ends = (
        np.searchsorted(token_doc_ids[order], doc_ids, side)
        for side in ("left", "right")
    )

    sets = {"doc_id": [], "size": [], "digest": [], "tokens": [], "bands": []}
    for row in np.flatnonzero(100 * (ends - starts) >= min_shared_percent * set_sizes):
        indices = order[starts[row] : ends[row]]
        indices = indices[np.lexsort((tokens[indices], bands[indices]))]
        digest = (
            hashlib.sha256(tokens[indices]).digest()
            if len(indices) == set_sizes[row]
            else None
        )
        for column, value in zip(
            sets.values(),
            (
                doc_ids[row],
                set_sizes[row],
                digest,
                tokens[indices],
                bands[indices].tobytes(),
            ),
        ):
            column.append(value)
    types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
    return pa.table(sets, pa.schema(zip(sets, types)))

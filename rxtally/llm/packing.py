"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Only documents that exceed the sequence length are split. Token IDs are stored in binary columns as little-endian
unsigned 32-bit integers and can be decoded with ``numpy.frombuffer(tokens, "<u4")``.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rxtally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rebatch,
    run_offsets,
    to_binaries,
)
from rxtally.llm.frames import use_small_batches
from rxtally.llm.texts import slice_by_bytes, sanitized_text
from rxtally.llm.tokenizing import BatchTokenizer

SEQUENCE_LENGTH = 2048
OPEN_BINS = 1024
LOOKAHEAD = 1024
DOCUMENTS_PER_SHARD = 12_000

_TOKENIZER_BYTES = 2_500_000
_SHARDS_PER_TOKENIZER = 3


class BestFitPacker:
    """Online bin packer that assigns each item to the fullest open bin it fits in.

    If the item fits in none, a new bin is opened, first closing the fullest one if the ``open_bins`` limit is reached.
    Bins are indexed by remaining capacity, and a bitset tracks which capacities exist, so neither lookup needs a scan.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._open_bins = open_bins
        self._bins_by_space = defaultdict(list)
        self._spaces = 0
        self.open = 0
        self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        if fit_mask := self._spaces >> length << length:
            bin_id, free_space = self._take_fullest(fit_mask)
        else:
            if length < self._capacity and self.open == self._open_bins:
                self._take_fullest(self._spaces)
            bin_id, free_space = self.used, self._capacity
            self.used += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, free_space_mask: int) -> tuple[int, int]:
        free_space = (free_space_mask & -free_space_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: BatchTokenizer,
    end_id: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces, without a shuffle.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``tokens``. Every piece after a document's first has
    exactly ``sequence_length`` tokens. Null or empty text yields one piece containing only ``end_id``.
    Rows are processed independently, including those with duplicate or null IDs.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    tokenize_partition = partial(
        _tokenize_and_split_batches, tokenizer, end_id, sequence_length
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, tokens binary",
    )


def estimate_shard_count(
    documents: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Estimate a shard count that keeps tasks small while wasting little space in each shard's final, partial bins."""
    return max(1, round(documents.count() / documents_per_shard))


def coalesce_for_tokenization(documents: DataFrame, shards: int) -> DataFrame:
    """Coalesce small partitions so the task count is a multiple of the core count, without a shuffle.

    Each task must load the tokenizer and warm its word cache, which is significant overhead for short tasks.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return documents.coalesce(cores * -(-shards // (cores * _SHARDS_PER_TOKENIZER)))


def pack_pieces(
    pieces: DataFrame,
    shards: int,
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Pieces within a sequence are contiguous from offset 0. They are hash-partitioned across ``shards`` independent
    packers and processed in hash order, so the result is independent of the input partitioning and deterministic
    across task retries.

    Each packer buffers ``lookahead`` pieces and places them longest first, so that short pieces fill the gaps.
    With ``lookahead=1``, packing is fully online.
    """
    if min(shards, open_bins, lookahead) < 1:
        raise ValueError("shards, open_bins and lookahead must be 1 or more")
    piece_hash = xxhash64("doc_id", "piece", "length")
    # Until a piece is packed, sequence_id holds its shard ID and offset holds its sort key.
    sharded = pieces.withColumns(
        {"sequence_id": pmod(piece_hash, shards), "offset": piece_hash}
    )
    # Use one task per shard. Hash collisions would put several shards in one task, a skew that grows with the corpus.
    sharded = sharded.repartitionById(shards, col("sequence_id").cast("int"))
    sharded = sharded.sortWithinPartitions("sequence_id", "offset", "length")
    return sharded.mapInArrow(
        partial(_pack_batches, sequence_length, open_bins, lookahead), sharded.schema
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "tokens"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "parts.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
            ).alias("tokens"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batches(
    tokenizer: BatchTokenizer,
    end_id: int,
    sequence_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _TOKENIZER_BYTES)
    ):
        token_ids, offsets = tokenizer(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // sequence_length)
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * sequence_length
        )
        starts = np.maximum(ends - sequence_length, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "tokens": to_binaries(
                    token_ids.astype("<u4", copy=False),
                    lengths_to_offsets(ends - starts),
                ),
            }
        )


def _pack_batches(
    sequence_length: int,
    open_bins: int,
    lookahead: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_offsets(batch["sequence_id"].to_numpy()).tolist()
        )
    )
    for shard, shard_batches in groupby(
        runs, key=lambda run: run["sequence_id"][0].as_py()
    ):
        packer = BestFitPacker(sequence_length, open_bins)
        for pieces in rebatch(shard_batches, lookahead):
            lengths = pieces["length"].to_numpy()
            longest_first = np.argsort(-lengths, kind="stable")
            assignments = np.empty((len(pieces), 2), np.int64)
            assignments[longest_first] = [
                packer.place(length) for length in lengths[longest_first].tolist()
            ]
            for name, values in {
                "sequence_id": shard << 32 | assignments[:, 0],
                "offset": assignments[:, 1],
            }.items():
                pieces = pieces.set_column(
                    pieces.schema.get_field_index(name), name, pa.array(values)
                )
            yield pieces

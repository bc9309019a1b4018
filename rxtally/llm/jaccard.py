"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Candidates are generated by prefix filtering on token combinations (Wang et al., 2016). With tokens sorted by
ascending frequency, the prefixes of two similar sets must overlap. Rare tokens are indexed individually. Frequent
tokens are indexed in pairs or triples, which are far more selective, and the prefix is extended to compensate.

Near-duplicates share signatures, so comparing all pairs in a cluster would be quadratic. Each document is
therefore first compared with a pivot, a central member of its buckets. After that, only pairs in different
connected components are compared, since no other edge can change the result. Those pairs are joined on size as
well as signature, so pages generated from the same template are rarely paired unless they can match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rxtally.llm.arrays import mix64, concat_ranges, run_offsets
from rxtally.llm.components import connected_components
from rxtally.llm.frames import (
    Workspace,
    deduplicate_by_key,
    unique_column_name,
    workspace,
)
from rxtally.llm.shingles import build_shingle_sets
from rxtally.llm.texts import slice_by_bytes
from rxtally.operators.joins import lookup_join
from rxtally.storage.scratch import materialize

# Tokens in up to 2**5 documents are indexed individually, those in up to 2**10 in pairs, and the rest in triples.
CLASS_BANDS = (5, 10)

_SKETCH_WORDS = 4
_SIZE_CLASSES_PER_DOUBLING = 8
_MIN_PROGRESS_RATIO = 0.05
_ENTRIES_SCHEMA = "signature long, reach int, doc_id long, size int, centrality float, sketch array<long>"


def near_duplicate_classes(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    A document's shingle set holds the distinct word n-grams of length ``width`` in its full text, or a single
    shingle of all its words if it is shorter. Two documents are connected if their Jaccard similarity is at least
    ``percent`` percent. There are no false negatives; shingles are compared by 64-bit hash.

    A text that is null or has no words has an empty set and matches nothing. Duplicate ids collapse to one row with
    the maximum text. Rows with a null id are dropped, and other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    with workspace(documents.sparkSession, "jaccard") as space:
        sizes, sets = build_shingle_sets(
            deduplicate_by_key(documents, "doc_id", "text"), width, percent, space
        )
        exact_duplicates = space.save(_link_identical_sets(sets))
        sets = space.save(
            sets.join(exact_duplicates, "doc_id", "left_anti").drop("digest")
        )
        roots = connected_components(
            _find_spanning_edges(sets, percent, space).union(exact_duplicates), space
        )
        components = sizes.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root", "doc_id").alias("component_id"),
        )
        return materialize(components, "near-duplicate-classes")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the smallest id in each ``near_duplicate_classes`` component.

    Rows with a null id are also kept. Retained rows are unchanged.
    """
    duplicate_id_col = unique_column_name(documents, "surplus_id")
    components = near_duplicate_classes(documents, width, percent)
    duplicate_ids = components.filter("doc_id != component_id").select(
        col("doc_id").alias(duplicate_id_col)
    )
    return documents.join(
        duplicate_ids, col("doc_id") == col(duplicate_id_col), "left_anti"
    )


def prefix_signatures(
    tokens: np.ndarray, bands: np.ndarray, size: int, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's distinct signatures and the *reach* (overlap upper bound) of each.

    ``size`` is the full size of the set, while ``tokens`` holds only the tokens that also occur in other sets.

    Two matching sets share a signature whose reach in both is at least their overlap. Combinations are formed only
    within small token groups to limit their number in long documents. The group count depends on the size of the
    smaller set, rounded down to a power of two, so a set is indexed for each such size that a match could have.
    """
    widths = 1 + np.searchsorted(CLASS_BANDS, bands)
    levels = range(_min_overlap(size, percent).bit_length() - 1, size.bit_length())
    chunks = [
        chunk
        for num_groups in {_prefix_group_count(2**level, percent) for level in levels}
        for chunk in _prefix_signatures(
            tokens.view(np.uint64), widths, num_groups, _min_overlap(size, percent)
        )
    ]
    signatures, reaches = map(np.concatenate, zip(*chunks))
    by_reach_desc = np.argsort(-reaches)
    signatures, first_indices = np.unique(signatures[by_reach_desc], return_index=True)
    return signatures.view(np.int64), reaches[by_reach_desc[first_indices]]


def _min_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _prefix_group_count(size: int, percent: int) -> int:
    """Choose a group count with a few prefix tokens per group, capped so the minimum overlap forms a combination."""
    uncombined_per_group = sum(range(len(CLASS_BANDS) + 1))
    return min(
        size * (100 - percent) // 100,
        (_min_overlap(size, percent) - 1) // (2 * uncombined_per_group),
    )


def _prefix_signatures(
    tokens: np.ndarray, widths: np.ndarray, num_groups: int, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and reaches of the token combinations in the extended prefix.

    If ``num_groups`` is 0, every token is indexed individually.
    """
    if num_groups == 0:
        widths, num_groups = np.ones_like(widths), 1
    group_ids = widths * num_groups + (tokens % num_groups).astype(np.int64)
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = concat_ranges(0, np.diff(run_offsets(group_ids[order])))

    # Another set can contain the first width - 1 tokens of a group without sharing a combination. Each further token
    # either completes a combination or lowers the maximum overlap by one.
    completes_combination = np.empty(len(tokens), dtype=bool)
    completes_combination[order] = rank_in_group >= widths[order] - 1
    reaches = (len(tokens) - np.cumsum(completes_combination) + 1)[order]
    tokens, widths = tokens[order], widths[order]

    last_idx = member_idx = np.flatnonzero(
        completes_combination[order] & (reaches >= min_overlap)
    )
    hashes = tokens[last_idx]
    for width in range(1, len(CLASS_BANDS) + 2):
        is_complete = widths[last_idx] == width
        yield hashes[is_complete], reaches[last_idx[is_complete]]
        if is_complete.all():
            return
        num_choices = np.where(is_complete, 0, rank_in_group[member_idx])
        last_idx = np.repeat(last_idx, num_choices)
        member_idx = concat_ranges(member_idx - num_choices, num_choices)
        hashes = np.repeat(mix64(hashes), num_choices) + tokens[member_idx]


def _build_index_entries(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sets in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["bands"], 2**17)
    ):
        sizes = sets["size"].to_numpy()
        bands = [
            np.frombuffer(band_bytes, np.uint8)
            for band_bytes in sets["bands"].to_pylist()
        ]
        tokens = sets["tokens"].to_numpy(zero_copy_only=False)
        signatures, reaches = zip(
            *map(
                partial(prefix_signatures, percent=percent),
                tokens,
                bands,
                sizes.tolist(),
            )
        )
        entry_counts = list(map(len, signatures))
        # In a cluster of near-duplicates, the document with the fewest unique edits has the most frequent tokens.
        centrality = np.array([doc_bands.sum() for doc_bands in bands]) / sizes
        yield pa.record_batch(
            {
                "signature": np.concatenate(signatures),
                "reach": np.concatenate(reaches).astype(np.int32),
                "doc_id": np.repeat(sets["doc_id"].to_numpy(), entry_counts),
                "size": np.repeat(sizes.astype(np.int32), entry_counts),
                "centrality": np.repeat(centrality.astype(np.float32), entry_counts),
                "sketch": _build_sketches(sets["tokens"]).take(
                    np.repeat(np.arange(len(sets)), entry_counts)
                ),
            }
        )


def _link_identical_sets(sets: DataFrame) -> DataFrame:
    """Return an edge from each duplicate ``doc_id`` to its ``original``, the smallest id with the same set."""
    digests = sets.select("doc_id", "digest").dropna()
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return (
        lookup_join(digests, originals, "digest")
        .filter("doc_id != original")
        .select("doc_id", "original")
    )


def _find_spanning_edges(sets: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """Return edges that produce the same connected components as the full similarity graph."""
    entries = space.save(
        sets.mapInArrow(partial(_build_index_entries, percent), _ENTRIES_SCHEMA)
    )
    pair_budget = entries.count()
    unsettled = space.save(_with_central_pivots(entries))
    edges = _verified(
        _best_pivot_candidates(unsettled, percent).drop("at_stake"),
        sets,
        percent,
        space,
    )
    for attempt in count():
        roots = connected_components(edges, space)
        unsettled = space.save(
            _filter_cross_component_entries(
                unsettled.select(*entries.columns), roots, percent, attempt
            )
        )
        pair_count = _total(_filter_outside_pivot_component(unsettled), "members")
        if pair_count == 0:
            return roots
        if pair_count <= pair_budget:
            break
        # Keep trying new pivots while they eliminate enough of the remaining pairwise comparisons.
        edges = space.save(
            _verified(_best_pivot_candidates(unsettled, percent), sets, percent, space)
        )
        if _total(edges, "at_stake") < _MIN_PROGRESS_RATIO * pair_count:
            break
        edges = edges.drop("at_stake").union(roots)
    return roots.union(
        _verified(_all_candidate_pairs(unsettled, percent), sets, percent, space)
    )


def _total(df: DataFrame, column: str) -> int:
    return df.agg(zeroifnull(F.sum(column))).first()[0]


def _member_struct(priority: Column) -> Column:
    return struct(priority.alias("priority"), "doc_id", "component", "size", "reach")


def _with_central_pivots(entries: DataFrame) -> DataFrame:
    """Keep entries with a shared signature and add the bucket's most central member as ``pivot``.

    Each document starts in its own ``component``.
    """
    entries = entries.withColumn("component", col("doc_id"))
    buckets = entries.groupBy("signature").agg(
        F.max(_member_struct(col("centrality"))).alias("pivot"),
        F.count("*").alias("members"),
    )
    return lookup_join(entries, buckets.filter("members > 1"), "signature")


def _filter_cross_component_entries(
    entries: DataFrame, roots: DataFrame, percent: int, attempt: int
) -> DataFrame:
    """Keep entries whose signature spans multiple components, with a ``pivot`` from the bucket's largest component.

    An entry is dropped if even the smallest set with its signature is too large to match it.
    """
    entries = entries.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    entries = entries.withColumn("component", coalesce("component", "doc_id"))
    component_stats = entries.groupBy("signature", "component").agg(
        F.count("*").alias("members"),
        F.max(_member_struct(xxhash64("doc_id", lit(attempt)))).alias("pivot"),
        F.min("size").alias("smallest"),
    )
    buckets = component_stats.groupBy("signature").agg(
        F.max(struct("members", "pivot"))["pivot"].alias("pivot"),
        F.sum("members").alias("members"),
        F.count("*").alias("components"),
        F.min("smallest").alias("smallest"),
    )
    cross_component = lookup_join(
        entries, buckets.filter("components > 1").drop("components"), "signature"
    )
    return cross_component.filter(_max_candidate_size(percent) >= col("smallest")).drop(
        "smallest"
    )


def _is_outside_pivot_component() -> Column:
    return col("component") != col("pivot.component")


def _filter_outside_pivot_component(unsettled: DataFrame) -> DataFrame:
    return unsettled.filter(_is_outside_pivot_component())


def _max_candidate_size(percent: int) -> Column:
    """Return the largest set size an entry can match, assuming the sets share no rarer signature."""
    return floor(col("reach").cast("long") * (100 + percent) / percent) - col("size")


def _passes_positional_filter(other: str, percent: int) -> Column:
    """Check if an entry can match the member in column ``other``, assuming they share no rarer signature."""
    return _meets_jaccard_threshold(
        least("reach", f"{other}.reach"), col("size"), col(f"{other}.size"), percent
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (
        overlap.cast("long") * (100 + percent)
        >= (size.cast("long") + other_size) * percent
    )


def _best_pivot_candidates(unsettled: DataFrame, percent: int) -> DataFrame:
    """Return at most one candidate pair per document; ``at_stake`` counts the comparisons a match would save."""
    candidates = _filter_outside_pivot_component(unsettled).filter(
        _passes_positional_filter("pivot", percent)
    )
    best_pivot_id = F.max("pivot")["doc_id"]
    return candidates.groupBy("doc_id").agg(
        best_pivot_id.alias("other_id"), F.sum("members").alias("at_stake")
    )


def _build_sketches(sets: pa.Array) -> pa.Array:
    """Build a sketch per token list: an XOR bitmap where each token flips one bit, followed by the token count."""
    tokens = sets.flatten().to_numpy()
    counts = sets.value_lengths().to_numpy()
    sketches = np.column_stack([np.zeros((len(sets), _SKETCH_WORDS), np.int64), counts])
    row_indices = np.repeat(np.arange(len(sets)), counts)
    np.bitwise_xor.at(
        sketches,
        (row_indices, (tokens >> 6) % _SKETCH_WORDS),
        np.int64(1) << (tokens & 63),
    )
    return pa.FixedSizeListArray.from_arrays(sketches.ravel(), _SKETCH_WORDS + 1).cast(
        pa.list_(pa.int64())
    )


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on the overlap of two sets from their sketches.

    Each differing bit implies a token that is in only one of the sets (Sandes et al., 2020).
    """
    hamming_distance = sum(
        bit_count(left[word].bitwiseXOR(right[word])) for word in range(_SKETCH_WORDS)
    )
    return shiftright(left[_SKETCH_WORDS] + right[_SKETCH_WORDS] - hamming_distance, 1)


def _size_class(size: Column) -> Column:
    return floor(log2(size) * _SIZE_CLASSES_PER_DOUBLING).cast("int")


def _meetings(unsettled: DataFrame, percent: int) -> DataFrame:
    """Self-join the entries, pairing each with every ``other`` that could be the smaller set of a match.

    At least one side of each pair is outside the pivot's component. The smaller set of a match could also match a
    set of its own size, which restricts it to the start of its prefix. The larger set probes only the size classes
    that its reach allows.
    """
    size = col("size")
    max_size = _max_candidate_size(percent)
    indexed = unsettled.filter(max_size >= size).select(
        "signature",
        _size_class(size).alias("size_class"),
        explode(
            when(_is_outside_pivot_component(), lit([True, False])).otherwise(
                lit([True])
            )
        ).alias("seeker_is_outsider"),
        _member_struct(lit(0)).alias("other"),
        col("sketch").alias("other_sketch"),
    )
    size_classes = sequence(
        _size_class(ceil(size.cast("long") * percent / 100)),
        _size_class(least(size, max_size)),
    )
    probes = unsettled.select(
        "*",
        explode(size_classes).alias("size_class"),
        _is_outside_pivot_component().alias("seeker_is_outsider"),
    )
    return probes.join(indexed, ["signature", "size_class", "seeker_is_outsider"])


def _all_candidate_pairs(unsettled: DataFrame, percent: int) -> DataFrame:
    """Return all cross-component candidate pairs. At least one side is outside its bucket's largest component.

    Pairs of documents that only share a passage are pruned using their ``sketch``.
    """
    max_overlap = _overlap_upper_bound(col("sketch"), col("other_sketch"))
    pairs = (
        _meetings(unsettled, percent)
        .filter(
            (col("component") != col("other.component"))
            & _passes_positional_filter("other", percent)
        )
        .filter(
            _meets_jaccard_threshold(
                max_overlap, col("size"), col("other.size"), percent
            )
        )
    )
    id_cols = ("doc_id", "other.doc_id")
    return pairs.select(
        least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id")
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, percent: int, space: Workspace
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold.

    Tokens unique to one document cannot contribute to an overlap, so comparing the shared tokens is sufficient.
    """
    sets = sets.select("doc_id", "size", "tokens")
    joined = (
        space.save(pairs)
        .join(sets, "doc_id")
        .join(sets.toDF("other_id", "other_size", "other_tokens"), "other_id")
    )
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    return joined.filter(
        _meets_jaccard_threshold(overlap, col("size"), col("other_size"), percent)
    ).select(*pairs.columns)

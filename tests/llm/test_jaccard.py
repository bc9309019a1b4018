import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rxtally.llm import jaccard, shingles
from rxtally.llm.components import connected_components
from rxtally.llm.frames import workspace
from rxtally.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_classes,
    prefix_signatures,
)
from rxtally.llm.queries import near_duplicate_documents, read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    reference_connected_components,
    table,
    words,
)


def brute_force_clusters(
    texts: dict[int, str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_connected_components(shingle_sets, edges).items()
    )


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + 1] = rng.choice(
            [
                [] if len(edited) > 1 else edited,
                ["the"],
                [f"w{rng.random()}"],
                [edited[i], "and"],
            ]
        )
    return edited


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = by_id(read_table(spark, sample_dir, "documents"), "text")

    assert collect_sorted_rows(
        near_duplicate_documents(spark, sample_dir)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 50), (1, 90)])
def test_clusters_of_incrementally_edited_documents_match_brute_force(
    spark, monkeypatch, width, percent
):
    # Lower the thresholds so this small corpus covers every token class and includes hot tokens.
    monkeypatch.setattr(jaccard, "CLASS_BANDS", (1, 3))
    monkeypatch.setattr(shingles, "HOT_DOCUMENTS", 20)
    rng = random.Random(width)
    texts = []
    for seed, length in enumerate([3, 8, 15, 40, 40, 120, 300]):
        variants = [words(seed, length)]
        for _ in range(50):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng.randint(0, 2 + length // 25), rng
                )
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)

    result_df = near_duplicate_classes(make_documents_df(spark, texts), width, percent)

    assert collect_sorted_rows(result_df) == brute_force_clusters(
        dict(enumerate(texts)), width, percent
    )


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(percent):
    rng = np.random.default_rng(percent)
    for union_size in rng.integers(1, 400, size=300).tolist():
        overlap = -(-union_size * percent // 100)
        tokens, bands = rng.integers(2**63, size=union_size), np.sort(
            rng.integers(rng.integers(1, 14), 14, size=union_size)
        )
        # The worst case for prefix filtering is when the differing tokens come first.
        differing_indices = (
            rng.permutation(union_size) if union_size % 2 else np.arange(union_size)
        )[: union_size - overlap]
        sides = [
            np.delete(np.arange(union_size), excluded)
            for excluded in np.split(
                differing_indices, [rng.integers(len(differing_indices) + 1)]
            )
        ]
        index_entries = [
            prefix_signatures(tokens[side], bands[side], len(side), percent)
            for side in sides
        ]

        assert set.intersection(
            *[
                set(signatures[overlap_bounds >= overlap].tolist())
                for signatures, overlap_bounds in index_entries
            ]
        )


def test_single_shared_frequent_token_yields_no_candidate_pair():
    left, right = np.random.default_rng(0).integers(2**63, size=(2, 200))
    right[0] = left[0]

    def count_shared_signatures(band: int) -> int:
        return len(
            np.intersect1d(
                *[
                    prefix_signatures(side, np.full(200, band), 200, 75)[0]
                    for side in (left, right)
                ]
            )
        )

    assert [count_shared_signatures(band) for band in (2, 8, 12)] == [1, 0, 0]


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(1)
    original_verify = jaccard._verified
    pair_counts = []
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    texts = [
        " ".join(apply_random_edits(words(1, 150), rng.randint(0, 3), rng))
        for _ in range(3000)
    ]

    clusters_df = near_duplicate_classes(make_documents_df(spark, texts))

    assert Counter(by_id(clusters_df, "component_id").values()) == {0: 3000}
    assert sum(pair_counts) < 2 * 3000


def test_templated_pages_avoid_all_pairs_candidate_generation(spark, monkeypatch):
    generate_candidates = jaccard._meetings
    candidate_counts = []
    monkeypatch.setattr(
        jaccard,
        "_meetings",
        lambda *args: candidate_counts.append(generate_candidates(*args).count())
        or generate_candidates(*args),
    )
    # The template has 120 shingles, so two pages match if they have at most 40 page-specific shingles combined.
    unique_counts = [15 + i % 25 for i in range(3000)]
    texts = [
        " ".join([generate_text(1, 124), *[f"{doc_id}x{n}" for n in range(count)]])
        for doc_id, count in enumerate(unique_counts)
    ]

    component_ids = by_id(
        near_duplicate_classes(make_documents_df(spark, texts)), "component_id"
    )

    assert component_ids == {
        doc_id: 0 if count <= 25 else doc_id
        for doc_id, count in enumerate(unique_counts)
    }
    assert sum(candidate_counts) < len(texts)


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_candidates_include_all_feasible_pairs_with_few_false_positives(spark, percent):
    rng = random.Random(percent)
    sizes = [rng.choice([1, 2, 3, 64, rng.randint(1, 130)]) for _ in range(300)]
    overlap_bounds = [rng.randint(-(-size * percent // 100), size) for size in sizes]
    rows = [
        (0, overlap_bounds[n], n, sizes[n], [], n % 2 * n, {"component": 0})
        for n in range(len(sizes))
    ]
    schema = "signature long, reach int, doc_id long, size int, sketch array<long>, component long"

    candidates_df = jaccard._meetings(
        table(spark, rows, f"{schema}, pivot struct<component:long>"), percent
    )

    candidate_pairs = {
        tuple(sorted(pair))
        for pair in candidates_df.select("doc_id", "other.doc_id").collect()
    }
    feasible_pairs = {
        (a, b)
        for a, b in combinations(range(len(sizes)), 2)
        if (a % 2 or b % 2)
        and min(overlap_bounds[a], overlap_bounds[b]) * (100 + percent)
        >= (sizes[a] + sizes[b]) * percent
    }
    assert feasible_pairs <= candidate_pairs and len(candidate_pairs) < 1.3 * len(
        feasible_pairs
    )


def test_sketch_bound_never_underestimates_overlap_and_is_tight_for_short_texts(spark):
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, size=4000).tolist()
    cases = [
        (size, overlap) for size in (1, 20, 2000) for overlap in (0, size // 2, size)
    ]
    token_sets = [tokens[:size] for size, _ in cases] + [
        tokens[size - overlap :][:size] for size, overlap in cases
    ]
    sketches = jaccard._build_sketches(pa.array(token_sets)).to_pylist()
    pairs_df = table(
        spark,
        zip(sketches, sketches[len(cases) :]),
        "one array<long>, other array<long>",
    )

    bounds = [
        row[0]
        for row in pairs_df.select(
            jaccard._overlap_upper_bound(pairs_df.one, pairs_df.other)
        ).collect()
    ]

    assert all(
        overlap <= bound <= (size if size > 20 else overlap + 4)
        for (size, overlap), bound in zip(cases, bounds)
    )


def test_handles_edge_case_texts_and_exact_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a  B\nc ",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
    ]
    texts += [
        generate_text(1, 100_000),
        generate_text(1, 99_000) + " " + generate_text(2, 1000),
        "a" * 299_999 + "b",
    ]

    assert collect_sorted_rows(
        near_duplicate_classes(make_documents_df(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))
    assert near_duplicate_classes(make_documents_df(spark, [])).isEmpty()


def test_deduplication_preserves_rows_and_columns_of_first_document(spark):
    docs_df = make_documents_df(
        spark,
        [
            (-5, generate_text(1)),
            (-5, generate_text(1)),
            (2, generate_text(1)),
            (3, "a"),
            (3, generate_text(1)),
            (None, generate_text(1)),
            (4, None),
        ],
    )

    deduplicated_df = drop_near_duplicates(
        docs_df.withColumns({"surplus_id": lit(1), "size": lit(2)})
    )

    assert collect_sorted_rows(deduplicated_df.drop("text")) == [
        (None, 1, 2),
        (-5, 1, 2),
        (-5, 1, 2),
        (4, 1, 2),
    ]


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(3000), 3000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(9000, node) for node in range(5000, 9001)],
    ]

    with workspace(spark, "test") as temp_workspace:
        edges_df = table(spark, edges * 2, "a long, b long").repartition(7)
        roots = dict(
            connected_components(
                edges_df, temp_workspace, links_per_task=1500
            ).collect()
        )

    assert roots == dict.fromkeys(range(1, 3000), 0) | dict.fromkeys(
        range(5001, 9001), 5000
    )

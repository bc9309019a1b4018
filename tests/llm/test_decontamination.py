"""Tests for benchmark decontamination. The benchmark items and their corrupted copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, lower

from rxtally.llm import decontamination
from rxtally.llm.decontamination import (
    ItemIndex,
    Tape,
    MatchTolerance,
    Walk,
    drop_contaminated,
    find_leaks,
)
from rxtally.llm.edit_distance import find_closest_substring
from rxtally.llm.queries import benchmark_leaks, read_table
from rxtally.llm.texts import Words
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
PROMPT = "the following are multiple choice questions with answers about the subject "


def edit_matrix_last_row(pattern: str, text: str, free_start: bool) -> list[int]:
    """Return the last row of the edit distance matrix, computed with standard dynamic programming."""
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=70), st.text("abé", max_size=90))
def test_closest_substring_matches_reference_edit_distance(pattern, text):
    edits, start, end = find_closest_substring(pattern, text, len(pattern))

    assert (
        edits
        == min(edit_matrix_last_row(pattern, text, True))
        == edit_matrix_last_row(pattern, text[start:end], False)[-1]
    )
    assert find_closest_substring(pattern, text, edits) == (edits, start, end)
    assert edits == 0 or find_closest_substring(pattern, text, edits - 1) is None


def test_strided_walk_matches_stepwise_reference():
    random_bits = np.random.default_rng(0).integers(2, size=(30, 2))
    sampled_steps = np.array([0, 8, 12, 19, 27, 30])
    tape = Tape.of(Words.of([generate_text(1)], lambda code_points: code_points))
    positions_by_step = [tape.starts]
    for step_bits in random_bits:
        positions_by_step.append(
            positions_by_step[-1] + step_bits[tape.ahead[positions_by_step[-1]] & 1]
        )

    actual_positions = [
        positions.copy()
        for _, positions in Walk.of(random_bits, sampled_steps).hashes(tape)
    ]

    assert np.array_equal(actual_positions, np.array(positions_by_step)[sampled_steps])


@pytest.mark.parametrize("prompt", ["", PROMPT])
def test_recall_on_copies_with_max_allowed_edits(prompt):
    rng = random.Random(5)
    items = [prompt + generate_text(seed, rng.randint(12, 70)) for seed in range(400)]
    contaminated_texts = []
    for seed, item in enumerate(items):
        for _ in range(len(item) // 10):
            pos = rng.randrange(len(item))
            item = item[:pos] + rng.choice(["", "x", "x" + item[pos]]) + item[pos + 1 :]
        contaminated_texts.append(
            f"{generate_text(1000 + seed)} {item} {generate_text(2000 + seed)}"
        )

    index = ItemIndex(list(enumerate(items)), MatchTolerance())
    leaks = index(pa.array(contaminated_texts)).to_pylist()

    assert all(
        leak["item_id"] == item_id
        for item_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    )
    assert sum(map(len, leaks)) >= 0.98 * len(items)
    assert len(
        ItemIndex(list(enumerate(items)), MatchTolerance(recall=0.6)).tables
    ) < len(index.tables)


def max_collisions_per_table(index: ItemIndex, text: str) -> int:
    tape = Tape.of(Words.of([text], lambda code_points: code_points))
    return max(len(hash_table.collisions(tape)) for hash_table in index.tables)


def test_early_window_pruning_preserves_collisions(monkeypatch):
    items = [generate_text(n, 4 + n) for n in range(30)]
    hash_tables = ItemIndex(list(enumerate(items)), MatchTolerance()).tables
    tape = Tape.of(
        Words.of([generate_text(99, 2000), *items], lambda code_points: code_points)
    )

    collisions = [hash_table.collisions(tape).tolist() for hash_table in hash_tables]
    monkeypatch.setattr(decontamination, "_EARLY_SAMPLES", 0)

    assert any(collisions) and collisions == [
        hash_table.collisions(tape).tolist() for hash_table in hash_tables
    ]


def test_shared_prompt_yields_few_candidates():
    items = [PROMPT + generate_text(seed, 40) for seed in range(500)]

    index = ItemIndex(list(enumerate(items)), MatchTolerance())

    assert max_collisions_per_table(index, PROMPT + generate_text(999)) < 25
    assert [
        [leak["item_id"] for leak in leaks]
        for leaks in index(pa.array(items)).to_pylist()
    ] == [[item_id] for item_id in range(len(items))]


def test_repetitive_item_collides_at_most_once_per_window():
    index = ItemIndex([(1, "rank of " + "0 " * 200)], MatchTolerance())
    text = "0 " * 50_000 + "rank of " + "0 " * 200

    assert max_collisions_per_table(index, text) <= len(text.split())
    assert index(pa.array([text])).to_pylist() == [
        [{"item_id": 1, "edits": 0, "start": 100_000, "end": len(text) - 1}]
    ]


@pytest.mark.parametrize("prompt", ["", PROMPT])
def test_finds_passage_at_any_offset_in_item(prompt):
    index = ItemIndex(
        [(seed, prompt + generate_text(seed, 80)) for seed in range(20)],
        MatchTolerance(),
    )
    item_words = generate_text(7, 80).split()
    passages = [
        " ".join(item_words[start : start + size])
        for size in (13, 40)
        for start in range(len(item_words) - size + 1)
    ]

    leaks = index(
        pa.array([f"Quiz: {passage}, etc." for passage in passages])
    ).to_pylist()

    assert leaks == [
        [{"item_id": 7, "edits": 0, "start": 6, "end": 6 + len(passage)}]
        for passage in passages
    ]


def test_recall_on_passages_with_max_allowed_edits():
    rng = random.Random(6)
    items = [generate_text(seed, 60) for seed in range(400)]
    contaminated_texts = []
    for seed, item in enumerate(items):
        passage = " ".join(item.split()[20:33])
        for _ in range(len(passage) // 10):
            pos = rng.randrange(len(passage))
            passage = (
                passage[:pos]
                + rng.choice(["", "x", "x" + passage[pos]])
                + passage[pos + 1 :]
            )
        contaminated_texts.append(
            f"{generate_text(1000 + seed)} {passage} {generate_text(2000 + seed)}"
        )

    leaks = ItemIndex(list(enumerate(items)), MatchTolerance())(
        pa.array(contaminated_texts)
    ).to_pylist()

    assert all(
        leak["item_id"] == item_id
        for item_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    )
    assert sum(map(len, leaks)) >= 0.98 * len(items)


def test_finds_passage_without_spaces():
    item = "".join(map(chr, range(0x4E00, 0x4E00 + 200)))

    leaks = ItemIndex([(1, item)], MatchTolerance())(
        pa.array([f"ところで{item[70:130]}ね"])
    ).to_pylist()

    assert leaks == [[{"item_id": 1, "edits": 0, "start": 4, "end": 64}]]


def test_ignores_shared_prompt_short_phrase_and_repeated_zeros():
    items = [PROMPT + generate_text(seed, 40) for seed in range(20)] + [
        f"{generate_text(20, 20)} {'0 ' * 100}"
    ]
    texts = [
        PROMPT + generate_text(999),
        f"{generate_text(998)} {generate_text(3, 6)} {generate_text(997)}",
        "0 " * 100,
    ]

    assert ItemIndex(list(enumerate(items)), MatchTolerance())(
        pa.array(texts)
    ).to_pylist() == [[], [], []]


def test_short_items_require_exact_whole_word_match():
    index = ItemIndex(
        [(1, "Who wrote Hamlet?"), (2, "日本の首都はどこですか"), (3, "DNAとは何か")],
        MatchTolerance(),
    )
    cases = {
        "Quiz: WHO wrote  Hamlet? Who wrote Hamlet?": [(1, 0, 6, 23)],
        "who wrote hamlets": [],
        "anywho wrote hamlet": [],
        "who wrote hamlot": [],
        "ends with who wrote": [],
        "hamlet begins the next text": [],
        "では日本の首都はどこですかね": [(2, 0, 2, 13)],
        "ではDNAとは何か": [(3, 0, 2, 9)],
    }

    leaks = index(pa.array(list(cases))).to_pylist()

    assert {
        text: [tuple(leak.values()) for leak in doc_leaks]
        for text, doc_leaks in zip(cases, leaks)
    } == cases


def test_skips_single_word_items_with_warning_unless_enabled(spark, caplog):
    benchmark_df = table(
        spark,
        [
            (1, "yes"),
            (2, "don't"),
            (3, "?!"),
            (4, "define entropy"),
            (5, generate_text(1)),
        ],
        ITEMS_SCHEMA,
    )
    docs_df = make_documents_df(spark, ["Yes, don't define entropy."])

    assert sorted(by_id(find_leaks(docs_df, benchmark_df), "edits", "item_id")) == [4]
    assert "3 of 5 benchmark items" in caplog.text
    assert sorted(
        by_id(
            find_leaks(docs_df, benchmark_df, MatchTolerance(min_words=1)),
            "edits",
            "item_id",
        )
    ) == [1, 2, 4]


def test_reports_offsets_and_edit_counts_within_tolerance(spark):
    item = "what is the tallest mountain on the moon"
    cjk_item = "東京は日本の首都であり世界で最も人口の多い都市の一つです"
    benchmark_df = table(
        spark,
        [
            (1, item),
            (1, item),
            (2, item.title() + "?"),
            (3, "yes"),
            (4, None),
            (5, cjk_item),
        ],
        ITEMS_SCHEMA,
    )
    texts = [
        f"🙂  Quiz: {item.upper()}!",
        "so, what is the tallest mountain on the XXXX and more",
        "so, what is the tallest mountain on thX XXXX and more",
        f"yes ところで{cjk_item}ね",
        f"{generate_text(1, 100_000)} {item}",
    ]
    end = len(texts[4])

    for block_characters in (10_000, 50):
        leaks = collect_sorted_rows(
            find_leaks(
                make_documents_df(spark, texts),
                benchmark_df,
                block_characters=block_characters,
            )
        )

        assert [leak for leak in leaks if leak[1] != 2] == [
            (0, 1, 0, 9, 49),
            (1, 1, 4, 4, 40),
            (3, 5, 0, 8, 36),
            (4, 1, 0, end - 40, end),
        ]
        assert [leak[0] for leak in leaks if leak[1] == 2] == [0, 1, 4]


def test_handles_edge_case_rows_and_empty_tables(spark):
    benchmark_df = table(spark, [(None, generate_text(1, 20)), (2, "")], ITEMS_SCHEMA)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (50, generate_text(1)),
            (50, generate_text(1)),
            (None, generate_text(1)),
        ],
    ).withColumn("leaking_id", lit(0))

    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df).drop("text")
    ) == [(doc_id, 0) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()


def test_sample_leaks_match_naive_substring_search(spark, sample_dir):
    items = [
        row.text.lower() for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = by_id(
        read_table(spark, sample_dir, "documents").withColumn("text", lower("text")),
        "text",
    )

    leak_counts = by_id(benchmark_leaks(spark, sample_dir), "n_items")

    assert leak_counts == {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }

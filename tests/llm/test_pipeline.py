import pytest

import corpus_pipeline
from rxtally.llm import queries
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import by_id, generate_text, table
from tests.test_executor_loss import losing_shuffle_output

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
BOILERPLATE_LINE = "this notice is on very many pages"


def write_tables(
    spark, data_dir, texts: list, benchmark_text: str = generate_text(9, 20)
) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, len(text or ""), "mine")
        for doc_id, text in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    texts = [
        f"{generate_text(1)}\n{BOILERPLATE_LINE}",
        None,
        "1234",
        f"{BOILERPLATE_LINE}\n{generate_text(1)} more",
    ]
    texts += [
        f"{generate_text(2)} {generate_text(9, 20)}",
        f"{generate_text(3)}\n{BOILERPLATE_LINE}",
    ]
    input_dir = write_tables(spark, tmp_path, texts)
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES

    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.filter("raise_error('stopped')")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[(name, fail_stage) for name, _ in stages[:2]], *stages[2:]],
    )
    pieces_df = corpus_pipeline.run(spark, input_dir, output_dir)

    stage_outputs = [
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in stages[:-1]
    ]
    assert [sorted(by_id(docs_df, "text")) for docs_df in stage_outputs] == [
        [0, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 5],
    ]
    assert all(
        docs_df.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        for docs_df in stage_outputs
    )
    assert collect_sorted_rows(
        stage_outputs[-1].select("doc_id", "text", "n_chars", "score")
    ) == [
        (0, generate_text(1), len(generate_text(1)), "mine"),
        (5, texts[5], len(texts[5]), "mine"),
    ]
    assert by_id(pieces_df, "sequence_id") == {0: 0, 5: 0}


def test_detects_benchmark_contamination_after_line_dedup_removes_middle_line(
    spark, tmp_path, monkeypatch
):
    lines = [generate_text(10, 30), generate_text(11, 15), generate_text(12, 3)]
    benchmark_text = "\n".join(lines)
    texts = [
        generate_text(0),
        *[
            f"{generate_text(seed)} {benchmark_text} {generate_text(20 + seed)}"
            for seed in (1, 2, 3)
        ],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])

    decontaminated_df = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path, texts, benchmark_text),
        str(tmp_path / "out"),
    )

    deduplicated_texts = by_id(
        spark.read.parquet(str(tmp_path / "out" / "ngram_jaccard_join")), "text"
    )
    assert [
        (lines[0] in deduplicated_texts[doc_id], lines[1] in deduplicated_texts[doc_id])
        for doc_id in (1, 2, 3)
    ] == [(True, False), (True, False), (True, True)]
    assert by_id(decontaminated_df, "text") == {0: texts[0]}


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.deduplicated_lines,
        queries.packed_pieces,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    expected = collect_sorted_rows(query(spark, sample_dir))

    with losing_shuffle_output(spark):
        assert collect_sorted_rows(query(spark, sample_dir)) == expected

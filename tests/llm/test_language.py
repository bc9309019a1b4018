"""Tests for language identification. The two languages defined in this module are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rxtally.llm.language import (
    Network,
    split_into_windows,
    identify_language,
    filter_by_language_score,
    init_network,
    train_language_model,
)
from rxtally.llm.queries import document_languages, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Both languages use the same letters in different combinations, so byte unigrams cannot distinguish them.
SYLLABLES = {"aa": ["ka", "tö", "mi"], "bb": ["ki", "ta", "mö"]}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    rows += [
        (90, None, "aa"),
        (91, "123", "cc"),
        (92, "text", None),
        (None, "text", "dd"),
        rows[0],
    ]
    return train_language_model(table(spark, rows, LABELLED_SCHEMA), steps=100)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*[weight.astype(float) for weight in init_network(3, rng)])
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss(param_name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(
            **{param_name: getattr(network, param_name) + delta}
        )
        return -np.log(perturbed.chances(windows)[np.arange(6), labels]).mean()

    for param_name, gradient in network.gradient(windows, labels)._asdict().items():
        delta = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (network.filters != 0 if param_name == "filters" else 1)
        )
        assert (
            compute_loss(param_name, delta) - compute_loss(param_name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_lookup_inference_matches_direct_convolution():
    rng = np.random.default_rng(0)
    network = init_network(3, rng)
    windows = rng.integers(256, size=(250, 96), dtype=np.uint8)

    _, expected = network.classify(
        (network.patches(windows) @ network.filters).max(axis=1)
    )

    assert network.chances(windows) == pytest.approx(expected, abs=1e-5)
    assert network.chances(windows[:0]).shape == (0, 3)


def test_windows_cover_every_byte_exactly_once():
    texts = ["", "é" * 48, generate_text(1, 500), "x"]

    windows, row_indices, _ = split_into_windows(pa.array(texts))

    assert [
        windows[row_indices == i].tobytes().rstrip(b"\0").decode() for i in range(4)
    ] == texts


def test_prediction_uses_entire_text(spark, model):
    texts = [
        generate_text(1, 9, SYLLABLES["aa"]),
        generate_text(2, 20_000, SYLLABLES["aa"])
        + generate_text(3, 60_000, SYLLABLES["bb"]),
    ]

    [short_doc, long_doc] = (
        identify_language(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )

    assert model.languages == ("aa", "bb")
    assert (short_doc.lang_pred, long_doc.lang_pred) == ("aa", "bb")
    assert long_doc.score == pytest.approx(0.75, abs=0.02)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, (4, "x")]).withColumn(
        "score", lit("mine")
    )

    predictions = identify_language(docs_df, model).collect()

    assert sorted(
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ) == [(n, 0) for n in (0, 1, 2, 3, 5, 6)]
    assert sorted(filter_by_language_score(docs_df, model).drop("text").collect()) == [
        (n, "mine") for n in (4, 4, 7, 8)
    ]


def test_handles_empty_training_set(spark):
    untrained_model = train_language_model(table(spark, [], LABELLED_SCHEMA))

    assert identify_language(
        make_documents_df(spark, ["text"]), untrained_model
    ).first()[2:] == ("und", 0)
    assert identify_language(make_documents_df(spark, []), untrained_model).isEmpty()


def test_keeps_texts_with_letters_when_corpus_is_unlabelled(spark):
    docs_df = table(
        spark,
        [(0, "some text", None), (1, "123", None), (2, None, None), (3, "東京", None)],
        LABELLED_SCHEMA,
    )

    assert sorted(
        row.doc_id
        for row in filter_by_language_score(
            docs_df, train_language_model(docs_df)
        ).collect()
    ) == [0, 3]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).where("held_out")

    eval_pdf = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()

    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() > 0.97

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rxtally.llm.frames import sample_labelled_documents
from rxtally.llm.quality import (
    STATISTICS,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    text_statistics,
)
from rxtally.llm.queries import quality_scores, read_table
from rxtally.llm.trees import Condition, grow_tree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    statistics_df = make_documents_df(
        spark, ["Go go go, 42 ##\nab ab\n\nab ab", None]
    ).withColumn("all", text_statistics())

    statistics = by_id(statistics_df, "all")

    assert list(statistics[0]) == pytest.approx(
        [
            9,
            19 / 9,
            1,
            6 / 9,
            4 / 9,
            3 / 9,
            3,
            2 / 3,
            14 / 19,
            1 / 14,
            2 / 19,
            1 / 19,
            2 / 19,
        ]
    )
    assert list(statistics[1]) == [0] * len(STATISTICS)


def test_decision_tree_learns_conjunction():
    features = np.random.default_rng(0).integers(10, size=(400, 3)).astype(float)
    targets = ((features[:, 0] > 3) & (features[:, 2] <= 6)).astype(float)

    tree = grow_tree(features, targets, depth=2)

    assert (tree.predict(features) == targets).all()
    assert {Condition(0, 3.5, True), Condition(2, 6.5, False)} in map(set, tree.paths())


def test_rules_compile_to_column_expression(spark):
    is_long = Condition(STATISTICS.index("words"), 2, True)
    has_low_uppercase_ratio = Condition(
        STATISTICS.index("upper_case_share"), 0.5, False
    )
    model = RuleEnsemble(
        -1.0, {(is_long,): 1.0, (is_long, has_low_uppercase_ratio): 2.0}
    )

    scores = by_id(
        score_quality(make_documents_df(spark, ["a b", "A B C", "a b c"]), model),
        "score",
    )

    assert scores == pytest.approx({0: 1 / (1 + np.e), 1: 0.5, 2: 1 / (1 + np.e**-2)})
    assert "+2.00 if words > 2 and upper_case_share <= 0.5" in str(model)


def test_lasso_selects_few_rules_and_training_sample_is_capped(spark):
    texts = [
        (generate_text(n, 30 + n % 40), generate_text(n).upper(), "spam " * (20 + n))[
            n % 3
        ]
        for n in range(300)
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = table(spark, [(n, int(n % 3 == 0)) for n in range(240)], LABELS_SCHEMA)

    model = fit_rule_ensemble(docs_df, labels_df, max_documents=150)
    scores = by_id(score_quality(docs_df, model), "score")

    assert sample_labelled_documents(docs_df, labels_df, "quality", 150).count() == 150
    assert 0 < len(model.weights) < 10
    assert all((scores[n] >= 0.5) == (n % 3 == 0) for n in range(240, 300))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(0, 1), (1, None), (None, 0)], 2 / 3), ([(0, 1), (1, 0)], 1 / 2)],
)
def test_edge_case_rows_get_constant_score_without_training_signal(
    spark, labels, score
):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, (None, "a"), (0, None)]
    ).withColumns({"statistics": lit(1), "label": lit(2)})

    scored_df = score_quality(
        docs_df, fit_rule_ensemble(docs_df, table(spark, labels, LABELS_SCHEMA))
    )

    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * (len(EDGE_CASE_TEXTS) + 2)
    )
    assert scored_df.columns == [*docs_df.columns, "score"]


def test_held_out_accuracy(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).where("held_out")

    eval_pdf = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()

    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() > 0.9

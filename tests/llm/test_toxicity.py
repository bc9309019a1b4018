"""Tests for toxicity scoring. The insults in this module are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from rxtally.llm.queries import read_table, toxicity_scores
from rxtally.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    table,
)

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser": 0.5,
        "trash": 1.0,
        "moron*": 1.0,
        "moronic plan": 0.2,
        "ass": 1.0,
    }
)
LABELS_SCHEMA = "doc_id long, toxic int"


def test_normalizes_obfuscated_terms_and_respects_exceptions(spark):
    cases = {
        "You IDIOT!": ["idiot"],
        "you 1d10t, you 1o$3r": ["idiot", "loser"],
        "іdіоt": ["idiot"],
        "ｉｄｉｏｔ and 𝐥𝐨𝐬𝐞𝐫": ["idiot", "loser"],
        "id\u200biot": ["idiot"],
        "idiot$$$ a$$": ["ass", "idiot"],
        "morons": ["moron*"],
        "a moronic\n plan": ["moronic plan"],
        "closer to the oxymoron class, ioser": [],
        "room 455": [],
        "a trash can": [],
        "a trash can is trash": ["trash"],
        "ends with trash": ["trash"],
        "can begins the next text": [],
    }

    matched_terms = by_id(
        score_toxicity(make_documents_df(spark, list(cases), partitions=1), LEXICON),
        "toxic_terms",
    )

    assert {text: matched_terms[doc_id] for doc_id, text in enumerate(cases)} == cases


def test_score_depends_on_term_weight_and_text_length(spark):
    texts = [
        "idiot" + " word" * 49,
        "loser" + " word" * 49,
        "idiot" + " word" * 349,
        "word " * 200_000 + "idiot",
    ]

    scores = by_id(score_toxicity(make_documents_df(spark, texts), LEXICON), "score")

    assert [scores[doc_id] for doc_id in range(3)] == pytest.approx(
        [1 / 2, 1 / 3, 1 / 5]
    )
    assert 0 < scores[3] < 0.001


def test_repeating_toxic_text_does_not_lower_score(spark):
    text = "idiot" + " word" * 59 + "\n"

    scores = by_id(
        score_toxicity(
            make_documents_df(spark, [text, text * 100, text * 2000]), LEXICON
        ),
        "score",
    )

    assert 0.3 < scores[0] <= scores[1] <= scores[2]
    assert scores[1] == pytest.approx(scores[2], abs=0.01)


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, (None, "idiot"), (50, "idiot"), (50, "idiot")]
    )

    scored_rows = score_toxicity(
        docs_df.withColumns({"score": lit("old"), "density": lit(7)}), LEXICON
    ).collect()

    assert (
        sorted(row.score > 0 for row in scored_rows)
        == [False] * len(EDGE_CASE_TEXTS) + [True] * 3
    )
    assert {row.density for row in scored_rows} == {7}
    assert score_toxicity(make_documents_df(spark, []), LEXICON).isEmpty()


def test_learn_lexicon_finds_stems_and_exceptions_and_is_robust_to_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 20)} zorx{generate_text(n + 99, 1)} {generate_text(n + 50, 20)}"
        for n in range(20)
    ]
    duplicate_texts = [
        f"{generate_text(7, 20)} zorxa quiet meadow {generate_text(8, 20)}"
    ] * 30
    non_toxic_texts = [generate_text(n, 40) for n in range(100, 400)] + [
        "the zorxwood tree",
        None,
    ]
    labels_df = table(
        spark,
        [(n, int(n < 50)) for n in range(352)] + [(0, None), (None, 1)],
        LABELS_SCHEMA,
    )

    lexicon = learn_lexicon(
        make_documents_df(spark, toxic_texts + duplicate_texts + non_toxic_texts),
        labels_df,
    )
    scores = by_id(
        score_toxicity(
            make_documents_df(spark, ["zorxunseen", "a zorxwood", "a quiet meadow"]),
            lexicon,
        ),
        "score",
    )

    assert scores[0] > 0.5
    assert scores[1] == scores[2] == 0


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, 1), (1, 0)]], ids=str)
def test_insufficient_labels_yield_empty_lexicon(spark, labels):
    docs_df = make_documents_df(spark, ["one text", "another text"])

    lexicon = learn_lexicon(docs_df, table(spark, labels, LABELS_SCHEMA))

    assert by_id(score_toxicity(docs_df, lexicon), "score") == {0: 0, 1: 0}


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")

    eval_pdf = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )

    assert eval_pdf[eval_pdf.toxic == 1].predicted.mean() > 0.9
    assert eval_pdf[eval_pdf.predicted == 1].toxic.mean() > 0.9

"""Quality scoring with a sparse rule ensemble over text statistics (RuleFit; Friedman and Popescu, 2008).

Boosted trees generate candidate rules, and lasso logistic regression selects and weights a small subset. The
resulting model compiles to a single Spark column expression and can be printed as a human-readable list of rules.
"""

import operator
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from rxtally.llm.arrays import sigmoid
from rxtally.llm.frames import sample_labelled_documents, unique_column_name
from rxtally.llm.texts import CharacterTable, code_points, map_texts
from rxtally.llm.trees import Condition, grow_tree

STATISTICS = (
    "words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "words_per_line",
    "distinct_line_share",
    "letter_share",
    "upper_case_share",
    "digit_share",
    "sentence_mark_share",
    "symbol_share",
)
MAX_TRAINING_DOCUMENTS = 20_000

_LOWER, _UPPER, _DIGIT, _SENTENCE_MARK, _SYMBOL, _BLANK = _KINDS = range(6)
_SHORT_WORD = 3
_LEARNING_RATE = 0.1
_LASSO_STEPS = 1500

Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model where the log-odds of good quality equal the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Compile the model into native Spark expressions over a ``text_statistics`` column."""
        features = [statistics[name] for name in STATISTICS]
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = [
                f"{STATISTICS[feature]} {'>' if above else '<='} {threshold:.4g}"
                for feature, threshold, above in rule
            ]
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full text is of good quality, without a shuffle.

    Null or empty text is scored with all statistics set to 0. Rows are scored independently, including duplicates.
    """
    stats_col = unique_column_name(documents, "statistics")
    with_stats = documents.withColumn(stats_col, text_statistics())
    return with_stats.withColumn("score", model.score(col(stats_col))).drop(stats_col)


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    num_trees: int = 60,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit the model on up to ``max_documents`` documents with a ``quality`` of 0 or 1 in ``labels``.

    Statistics are collected to the driver, but the text is not. A higher ``l1_penalty`` selects fewer rules. With
    fewer than two classes, the model has no rules and predicts the smoothed positive rate (0.5 without any labels).
    """
    sample = sample_labelled_documents(documents, labels, "quality", max_documents)
    sample = sample.select("doc_id", "label", text_statistics().alias("statistics"))
    table = sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    targets = (table["label"].to_numpy() == 1).astype(float)

    rules = (
        _generate_candidate_rules(
            features, targets, num_trees, max_depth, np.random.default_rng(seed)
        )
        if 0 < targets.sum() < len(targets)
        else []
    )
    if not rules:
        return RuleEnsemble(
            float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))), {}
        )
    intercept, weights = _fit_lasso_logistic(
        np.column_stack([_evaluate_rule(rule, features.T) for rule in rules]),
        targets,
        l1_penalty,
    )
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def text_statistics(column: Column | str = "text") -> Column:
    """Return a struct of language-agnostic ``STATISTICS`` for the full text. Ratios with a zero denominator are 0."""
    return map_texts(
        _compute_statistics,
        f"struct<{','.join(f'{name}:double' for name in STATISTICS)}>",
        column,
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, [condition.holds(features) for condition in rule])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_candidate_rules(
    features: np.ndarray,
    targets: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> list[Rule]:
    """Extract paths from boosted trees with 50% row and feature subsampling, keeping the shortest equivalent rule."""
    residuals = targets - targets.mean()
    paths = []
    for _ in range(num_trees):
        row_indices = rng.permutation(len(features))[: max(len(features) // 2, 20)]
        feature_indices = rng.permutation(len(STATISTICS))[: len(STATISTICS) // 2]
        tree = grow_tree(
            features[row_indices],
            residuals[row_indices],
            max_depth,
            min_leaf=2,
            features=feature_indices,
        )
        residuals = residuals - _LEARNING_RATE * tree.predict(features)
        paths.extend(tree.paths())
    rules_by_coverage = {}
    for rule in sorted(paths, key=len):
        rules_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features.T)).tobytes(), rule
        )
    return list(rules_by_coverage.values())


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, targets: np.ndarray, l1_penalty: float
) -> tuple[float, np.ndarray]:
    """Minimise mean log loss plus ``l1_penalty`` times the weights' L1 norm by accelerated proximal gradient descent."""
    _, unique_indices, counts = np.unique(
        np.packbits(np.column_stack([rule_matrix, targets == 1]), axis=1),
        axis=0,
        return_index=True,
        return_counts=True,
    )
    means = rule_matrix.mean(axis=0)
    targets = targets[unique_indices]
    sample_weights = counts / counts.sum()
    design = np.column_stack(
        [np.ones(len(unique_indices)), rule_matrix[unique_indices] - means]
    )
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = step_size * l1_penalty * (np.arange(design.shape[1]) > 0)
    weights = extrapolated = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        new_weights = extrapolated - step_size * (
            ((sigmoid(design @ extrapolated) - targets) * sample_weights) @ design
        )
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - shrinkage, 0
        )
        weights, extrapolated = new_weights, new_weights + iteration / (
            iteration + 3
        ) * (new_weights - weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isspace():
        return _BLANK
    if character.isdigit():
        return _DIGIT
    return _SENTENCE_MARK if character in ".,;:?'’。、，" else _SYMBOL


_CHARACTER_CLASSES = CharacterTable(_classify_character)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(float)

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    char_codes, offsets = code_points(texts.to_pylist())
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_KINDS), np.diff(offsets)
    ) + _CHARACTER_CLASSES(char_codes)
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_KINDS))
        .reshape(len(texts), -1)
        .T
    )
    non_space_counts = class_counts[:_BLANK].sum(axis=0)
    letter_counts = class_counts[_LOWER] + class_counts[_UPPER]

    word_rows, word_keys, word_lengths = _encode_parts(pc.utf8_split_whitespace(texts))
    line_rows, line_keys, _ = _encode_parts(pc.split_pattern(texts, "\n"))
    word_counts = count_per_text(word_rows)
    line_counts = count_per_text(line_rows)
    distinct_words, frequencies = np.unique(word_keys, return_counts=True)
    max_frequencies = np.zeros(len(texts), dtype=frequencies.dtype)
    np.maximum.at(max_frequencies, distinct_words >> 32, frequencies)

    statistics = {
        "words": word_counts,
        "mean_word_length": safe_ratio(non_space_counts, word_counts),
        "short_word_share": safe_ratio(
            count_per_text(word_rows, word_lengths <= _SHORT_WORD), word_counts
        ),
        "distinct_word_share": safe_ratio(
            count_per_text(distinct_words >> 32), word_counts
        ),
        "top_word_share": safe_ratio(max_frequencies, word_counts),
        "echoed_word_share": safe_ratio(
            count_per_text(word_rows[1:], word_keys[1:] == word_keys[:-1]), word_counts
        ),
        "words_per_line": safe_ratio(word_counts, line_counts),
        "distinct_line_share": safe_ratio(
            count_per_text(np.unique(line_keys) >> 32), line_counts
        ),
        "letter_share": safe_ratio(letter_counts, non_space_counts),
        "upper_case_share": safe_ratio(class_counts[_UPPER], letter_counts),
        "digit_share": safe_ratio(class_counts[_DIGIT], non_space_counts),
        "sentence_mark_share": safe_ratio(
            class_counts[_SENTENCE_MARK], non_space_counts
        ),
        "symbol_share": safe_ratio(class_counts[_SYMBOL], non_space_counts),
    }
    return pa.StructArray.from_arrays(
        [pa.array(statistics[name], pa.float64()) for name in STATISTICS], STATISTICS
    )


def _encode_parts(split_texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, key and length of each non-empty part.

    Identical parts within a row share a key, whose upper 32 bits hold the row index.
    """
    encoded = split_texts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = pc.list_parent_indices(split_texts).to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    non_empty = lengths > 0
    return (
        row_indices[non_empty],
        (row_indices << 32 | codes)[non_empty],
        lengths[non_empty],
    )

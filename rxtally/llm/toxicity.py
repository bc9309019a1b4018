"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on text normalized to undo obfuscation.

Terms and texts are normalized the same way, so ``1d10t`` and a spelling with Cyrillic homoglyphs both match ``idiot``.
A lexicon can be written by hand or learned from labelled documents in any language.
"""

import math
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    col,
    concat,
    count_distinct,
    desc,
    exp,
    explode,
    inline,
    least,
    left,
    lit,
    median,
    nullifzero,
    octet_length,
    size,
    split,
    when,
)

from rxtally.llm.frames import sample_labelled_documents, workspace
from rxtally.llm.texts import CharacterTable, Words, map_texts

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "h": "һн",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak substitutions. The digit 1 is ambiguous (i or l), so it is resolved by the lexicon's spelling variants.
SUBSTITUTIONS = {
    "0": "o",
    "1": "1",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
# Benign phrases containing words that are insults in other contexts.
BENIGN_PHRASES = (
    "clown fish",
    "circus clown",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

MAX_TRAINING_DOCUMENTS = 20_000
MAX_ENTRIES = 50_000

# Smoothing term added to the word count so that a single match does not dominate a very short text.
_LENGTH_PRIOR = 50
_STEM_LENGTHS = range(4, 13)
_MIN_PRECISION = 0.6
_MIN_WEIGHT = 0.1
_MAX_AMBIGUOUS_LETTERS = 5
# Priors: one term in a thousand is toxic, and 95% of a toxic term's occurrences are in toxic documents.
_PRIOR_LOG_ODDS = math.log(1 / 1000)
_TOXIC_USAGE_RATE = 0.95

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_MATCHES_TYPE = "struct<density:double,terms:array<string>>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases within which matches are ignored.

    A term is a word or a phrase; a trailing ``*`` makes it a stem that matches any suffix. If several terms start
    at the same word, the longest match is used. ``half_density`` is the weight per word that scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = BENIGN_PHRASES
    half_density: float = 0.01


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_terms`` (the sorted matched terms) without a shuffle.

    The score increases with the matched weight per word of the whole text. Every occurrence counts in full, so
    a constant rate of abuse is not diluted in longer texts. Null and empty texts score 0. Rows are scored
    independently, including duplicates.
    """
    matches = _matches(lexicon)
    score = matches["density"] / (matches["density"] + lexicon.half_density)
    return documents.withColumns({"score": score, "toxic_terms": matches["terms"]})


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = BENIGN_PHRASES,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_entries: int = MAX_ENTRIES,
) -> Lexicon:
    """Learn words and stems from up to ``max_documents`` documents with a 0/1 ``toxic`` label in ``labels``.

    A term's weight reflects the probability that its association with toxic documents is not due to chance. Words
    that match a toxic stem but occur mostly in clean documents are added to ``exceptions``. Learned terms and
    exceptions are each capped at ``max_entries``. Unless the sample has both toxic and clean text, the lexicon is
    empty and scores everything 0.
    """
    with workspace(documents.sparkSession, "lexicon") as scratch:
        sample = sample_labelled_documents(documents, labels, "toxic", max_documents)
        normalized = map_texts(
            lambda texts: pa.array(
                normalize_words(texts.to_pylist()).texts(), pa.string()
            ),
            "string",
        )
        sample = scratch.save(
            sample.select(
                "doc_id", (col("label") == 1).alias("toxic"), normalized.alias("text")
            )
        )
        bytes_by_label = dict(
            sample.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
        )
        if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
            return Lexicon({}, exceptions)

        usage_counts = scratch.save(_count_word_usage(sample))
        terms = _compute_term_weights(
            usage_counts,
            toxic_share=bytes_by_label[True]
            / (bytes_by_label[True] + bytes_by_label[False]),
        )
        weights = dict(
            terms.orderBy(desc("weight"), "term").limit(max_entries).collect()
        )
        lexicon = Lexicon(weights, exceptions)
        benign_words = usage_counts.filter("clean > toxic").filter(
            _matches(lexicon, "word")["density"] > 0
        )
        benign_words = benign_words.orderBy(desc("clean"), "word").limit(max_entries)
        lexicon = replace(
            lexicon,
            exceptions=(*exceptions, *[row.word for row in benign_words.collect()]),
        )

        densities = sample.filter("toxic").select(
            _matches(lexicon)["density"].alias("density")
        )
        median_density = densities.agg(median(nullifzero("density"))).first()[0]
        return (
            replace(lexicon, half_density=median_density / 2)
            if median_density
            else lexicon
        )


def normalize_words(texts: list[str]) -> Words:
    """Split texts into lowercase words, replacing homoglyphs and leetspeak with the letters they represent.

    Digits and symbols are substituted only next to a letter, so numbers are preserved. Invisible characters and
    uncomposed combining accents are removed; letters such as ``é`` are kept because they distinguish words.
    """
    return Words.of(
        [unicodedata.normalize("NFKC", text) for text in texts], _normalize_code_points
    )


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
        return 0
    if unicodedata.category(character)[0] not in "LMN":
        return ord(" ")
    lower = character.lower()[0]
    return ord(_HOMOGLYPH_TO_LATIN.get(lower, lower))


_NORMALIZATION_TABLE = CharacterTable(_normalize_character)
_SUBSTITUTION_TABLE = CharacterTable(
    lambda character: ord(SUBSTITUTIONS.get(character, "\0"))
)
_IS_LETTER = CharacterTable(str.isalpha)


def _normalize_code_points(points: np.ndarray) -> np.ndarray:
    normalized = _NORMALIZATION_TABLE(points)
    replacements = _SUBSTITUTION_TABLE(points)
    positions = np.flatnonzero(replacements != 0)
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = positions[is_run_start]
    run_ends = positions[np.roll(is_run_start, -1)]
    adjacent_letters = _IS_LETTER(points[run_starts - 1]) + _IS_LETTER(
        points[run_ends + 1]
    )
    # A run of three or more at the edge of a word, as in "idiot$$$", is not treated as leetspeak.
    in_word = (adjacent_letters == 2) | (
        (adjacent_letters == 1) & (run_ends - run_starts < 2)
    )
    positions = positions[np.repeat(in_word, run_ends - run_starts + 1)]
    normalized[positions] = replacements[positions]
    return normalized


class _Matcher:
    """Finds a lexicon's terms in batches of texts. Each task builds its own automaton."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = normalize_words(texts.to_pylist())
        matches = self._terms_by_place(words.joined) if len(self._automaton) else {}
        total_weights = np.zeros(len(texts))
        terms = [[] for _ in range(len(texts))]
        for (row, term), count in sorted(
            Counter(
                zip(words.rows_at(list(matches)).tolist(), matches.values())
            ).items()
        ):
            total_weights[row] += self._lexicon.weights[term] * count
            terms[row].append(term)
        columns = [
            pa.array(total_weights / (words.counts() + _LENGTH_PRIOR)),
            pa.array(terms, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["density", "terms"])

    def _terms_by_place(self, text: str) -> dict[int, str]:
        longest_matches = {}
        exception_mask = np.zeros(len(text), dtype=bool)
        # Matches are ordered by end position, so a longer term overwrites a shorter one with the same start.
        for end_index, (length, term) in self._automaton.iter(text):
            span = slice(end_index + 1 - length, end_index + 1)
            if term is None:
                exception_mask[span] = True
            else:
                longest_matches[span.start] = (span, term)
        return {
            start: term
            for start, (span, term) in longest_matches.items()
            if not exception_mask[span].all()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each spelling variant to ``(length, term)``. The term is ``None`` for exceptions."""
        entries = {term: term for term in self._lexicon.weights} | dict.fromkeys(
            self._lexicon.exceptions
        )
        automaton = ahocorasick.Automaton()
        for (entry, term), normalized in zip(
            entries.items(), normalize_words(list(entries)).texts()
        ):
            for variant in filter(None, _spelling_variants(normalized)):
                pattern = f" {variant}" if entry.endswith("*") else f" {variant} "
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton


def _spelling_variants(entry: str) -> list[str]:
    """Return the entry and its variants with ``1`` for ``i`` or ``l``, as normalized text keeps the ambiguous ``1``."""
    positions = [position for position, letter in enumerate(entry) if letter in "il"]
    variants = [entry]
    for position in positions[:_MAX_AMBIGUOUS_LETTERS]:
        variants += [
            f"{variant[:position]}1{variant[position + 1 :]}" for variant in variants
        ]
    return [
        *variants,
        entry.replace("i", "1"),
        entry.replace("l", "1"),
        entry.replace("i", "1").replace("l", "1"),
    ]


def _matches(lexicon: Lexicon, column: str = "text") -> Column:
    return map_texts(_Matcher(lexicon), _MATCHES_TYPE, column)


def _count_word_usage(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents containing each ``word``.

    Duplicate documents repeat a word in the same context and add no evidence of toxicity, so the toxic count is
    capped by the number of distinct neighbouring words on each side.
    """
    words = split("text", " ")
    trigrams = arrays_zip(
        array_prepend(words, ""), words, F.slice(words, 2, size(words))
    )
    contexts = (
        sample.filter("toxic")
        .select("doc_id", inline(trigrams))
        .toDF("doc_id", "left", "word", "right")
    )
    capped_count = least(
        *[count_distinct(column) for column in ("doc_id", "left", "right")]
    )
    toxic = (
        contexts.fillna("")
        .groupBy("word")
        .agg(capped_count.alias("toxic"), lit(0).alias("clean"))
    )
    clean = sample.filter("NOT toxic").select(
        explode(array_distinct(words)), lit(0), lit(1)
    )
    return _sum_usage_counts(toxic.union(clean).filter("word != ''"), "word")


def _compute_term_weights(usage_counts: DataFrame, toxic_share: float) -> DataFrame:
    """Compute a ``weight`` per ``term``. ``toxic_share`` is the fraction of all text that is in toxic documents."""
    stems = [
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    ]
    terms = _sum_usage_counts(
        usage_counts.withColumn("term", explode(array("word", *stems))).dropna(), "term"
    )
    log_odds = (
        _PRIOR_LOG_ODDS
        + col("toxic") * math.log(_TOXIC_USAGE_RATE / toxic_share)
        + col("clean") * math.log((1 - _TOXIC_USAGE_RATE) / (1 - toxic_share))
    )
    precision = col("toxic") / (col("toxic") + col("clean"))
    weight = precision / (1 + exp(-log_odds))
    return terms.filter((precision >= _MIN_PRECISION) & (weight >= _MIN_WEIGHT)).select(
        "term", weight.alias("weight")
    )


def _sum_usage_counts(usage_counts: DataFrame, key: str) -> DataFrame:
    return usage_counts.groupBy(key).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxtally.llm.arrays import (
    get_byte_buffers,
    lengths_to_offsets,
    take_unchecked,
    concat_ranges,
    to_binaries,
)

MAX_REMEMBERED_BYTES = 2**23

_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 64
_OFFSET_BYTES = 4
_PUNCTUATION_MARKS = ".,;:!?"
# The bytes that a white-space character can begin with in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class BatchTokenizer:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for many texts at once.

    The file is read where this object is made and travels with it, so executors need no copy.
    """

    def __init__(self, path: str | os.PathLike):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._by_word = _splits_before_words(definition)
        self._only_merges = definition["model"].get("type") == "BPE" and not definition[
            "model"
        ].get("ignore_merges")
        self._reserved = set(
            "".join(token["content"] for token in definition.get("added_tokens") or [])
        )
        self._words = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)
        self._id_offsets = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and their offsets."""
        return (
            self._encode_distinct_words(texts) if self._by_word else self._encode(texts)
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_strings(self._tokenizer, texts.to_pylist())

    def _encode_distinct_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words repeat, so encoding each distinct one once is several times faster."""
        data, text_offsets = get_byte_buffers(texts)
        is_cut = _word_start_mask(data, text_offsets)
        is_cut[text_offsets] = True
        is_cut[self._closing_stops(data, np.flatnonzero(is_cut))] = True
        cuts = np.flatnonzero(is_cut)
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget_rare_words()
        words = to_binaries(data, cuts).dictionary_encode()
        numbers = self._number_words(words.dictionary)
        uses = words.indices.to_numpy()
        starts = self._id_offsets[numbers]
        lengths = take_unchecked(self._id_offsets[numbers + 1] - starts, uses)
        ids = take_unchecked(
            self._ids, concat_ranges(take_unchecked(starts, uses), lengths)
        )
        return ids, lengths_to_offsets(lengths)[np.searchsorted(cuts, text_offsets)]

    def _closing_stops(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The stops that end a word after a letter. Cut off, they do not make a new word of a known one."""
        lasts = ends[ends >= 3] - 1
        lasts = lasts[
            np.isin(
                data[lasts],
                [
                    ord(stop)
                    for stop in _PUNCTUATION_MARKS
                    if stop not in self._reserved
                ],
            )
        ]
        return lasts[self._ends_in_letter[data[lasts - 2], data[lasts - 1]]]

    def _forget_rare_words(self) -> None:
        """Keep the words that the most batches have used, in half the space. Earlier uses fade."""
        sizes = np.diff(get_byte_buffers(self._words)[1]) + _OFFSET_BYTES
        order = np.argsort(-self._uses, kind="stable")
        kept = np.sort(order[np.cumsum(sizes[order]) <= MAX_REMEMBERED_BYTES // 2])
        lengths = np.diff(self._id_offsets)[kept]
        self._words, self._uses = self._words.take(kept), self._uses[kept] // 2
        self._ids, self._id_offsets = take_unchecked(
            self._ids, concat_ranges(self._id_offsets[kept], lengths)
        ), lengths_to_offsets(lengths)

    def _number_words(self, distinct: pa.Array) -> np.ndarray:
        """The place of each word among the known ones, to which the new ones are added."""
        # Looking the many known words up among these few needs a far smaller hash table than the reverse.
        places = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        numbers = np.full(len(distinct), -1)
        numbers[places[places >= 0]] = np.flatnonzero(places >= 0)
        new = np.flatnonzero(numbers < 0)
        is_plain = self._is_plain(distinct.take(new))
        for chosen, encode in (
            (new[is_plain], self._encode_plain_words),
            (new[~is_plain], self._encode_words),
        ):
            numbers[chosen] = len(self._words) + np.arange(len(chosen))
            words = distinct.take(chosen)
            self._learn_words(words, encode(*get_byte_buffers(words)))
        self._uses[numbers] += 1
        return numbers

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        """Whether each word is just a space and letters, and the model can take a run of such words as it is."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.string()), f"^ [{self._letters}]+$"
        )
        return is_plain.to_numpy(zero_copy_only=False) & self._merges_by_word

    def _encode_plain_words(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """They need no splitting, which is over half of the tokenizer's work, and go straight to its model."""
        spelled = self._spelled(data)
        cuts = [*word_offsets[:-1:_WORDS_PER_STRING].tolist(), len(data)]
        return _encode_strings(
            self._model, [spelled[first:last] for first, last in pairwise(cuts)]
        )[0]

    def _spelled(self, data: np.ndarray) -> str:
        return take_unchecked(self._spelling, data).tobytes().decode("utf-32-le")

    def _encode_words(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        # Words that bring their own space can be joined into longer strings without changing their tokens.
        apart = ~_word_start_mask(data, word_offsets)[word_offsets]
        apart[::_WORDS_PER_STRING] = True
        return self._encode(to_binaries(data, word_offsets[apart]).cast(pa.string()))[0]

    def _learn_words(self, words: pa.Array, ids: np.ndarray) -> None:
        _, word_offsets = get_byte_buffers(words)
        ends = len(self._ids) + np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets[1:]
        )
        self._words, self._uses = pa.concat_arrays([self._words, words]), np.pad(
            self._uses, (0, len(words))
        )
        self._ids, self._id_offsets = np.append(self._ids, ids), np.append(
            self._id_offsets, ends
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Tokenizer:
        return Tokenizer(self._tokenizer.model)

    @cached_property
    def _letters(self) -> str:
        """The characters of one or two bytes that the tokenizer takes for letters, unless an added token begins so."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        firsts = {
            token.content[:1]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        return "".join(
            one
            for one in map(chr, range(0x800))
            if len(split(f"a{one}")) == 1 and one not in firsts
        )

    @cached_property
    def _ends_in_letter(self) -> np.ndarray:
        """For any two bytes in a row, whether they end in one of the letters."""
        table = np.zeros((256, 256), dtype=bool)
        for *lead, last in map(str.encode, self._letters):
            table[lead[0] if lead else slice(None), last] = True
        return table

    @cached_property
    def _spelling(self) -> np.ndarray:
        """The code point that stands in the vocabulary for each byte of a plain word."""
        word = f" {self._letters}"
        [(spelled, _)] = self._tokenizer.pre_tokenizer.pre_tokenize_str(word)
        points = np.zeros(256, "<u4")
        points[list(word.encode())] = list(map(ord, spelled))
        return points

    @cached_property
    def _merges_by_word(self) -> bool:
        """Whether the model only merges pairs, and never a word's last letter with the space before the next."""
        space, *letters = (
            self._spelled(np.frombuffer(one.encode(), np.uint8))
            for one in f" {self._letters}"
        )
        spaced = (token for token in self._vocabulary if space in token[1:])
        ends = {part for token in spaced for part in token.split(space)[:-1] if part}
        return self._only_merges and not any(
            end.endswith(one) or one.endswith(end) for end in ends for one in letters
        )

    @cached_property
    def _vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for. A byte-level vocabulary has a character for each byte."""
        ordinary = ((number, len(token)) for token, number in self._vocabulary.items())
        added = self._tokenizer.get_added_tokens_decoder().items()
        lengths = dict(
            chain(
                ordinary,
                ((number, len(token.content.encode())) for number, token in added),
            )
        )
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _encode_strings(
    tokenizer: Tokenizer, strings: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = []
    for first in range(0, len(strings), _STRINGS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            strings[first : first + _STRINGS_PER_CALL], add_special_tokens=False
        )
        ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
        np.array(list(map(len, ids)))
    )


def _splits_before_words(definition: dict) -> bool:
    """Whether the tokens spell the text byte for byte, and none reaches across the space before a word."""
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens") or []
    departures = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(definition["model"].get(key) for key in departures)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added
        )
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte and for the end: whether it is a space that something visible follows in the same string."""
    visible = np.append(~_IS_WHITESPACE_LEAD_BYTE[data], False)
    visible[offsets] = False
    return np.append((data == ord(" ")) & visible[1:], False)

"""Utilities for vectorised text processing in size-bounded batches."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from rxtally.llm.arrays import lengths_to_offsets, take_unchecked, run_offsets
from rxtally.llm.frames import use_small_batches

SLICE_BYTES = 2**19

_SPACE = ord(" ")
_BYTES_PER_ROW = 64
_UNCACHED = np.uint32(2**32 - 1)


def sanitized_text(column: Column | str = "text") -> Column:
    """Sanitize text for all operators: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``size`` bytes. Oversized texts are not split."""
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)[
        :-1
    ]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // size).tolist())
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column | str = "text",
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``sanitized_text(column)`` in an Arrow UDF. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, size):
                yield func(texts[row_slice])

    use_small_batches(SparkSession.active())
    return arrow_udf(apply, result_type)(sanitized_text(column))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts in one flat array, and the offsets of each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        np.array(list(map(len, texts)))
    )


class CharacterTable:
    """Lookup table that applies a per-character function to code point arrays, caching each character's result."""

    def __init__(self, char_func: Callable[[str], int]):
        self._value_of = char_func

    def __reduce__(self):
        return type(self), (self._value_of,)

    def __call__(self, points: np.ndarray) -> np.ndarray:
        values = take_unchecked(self._values, points)
        if values.max(initial=0) != _UNCACHED:
            return values
        uncached_points = np.unique(points[values == _UNCACHED])
        self._values[uncached_points] = [
            self._value_of(chr(point)) for point in uncached_points
        ]
        return self._values.take(points)

    @cached_property
    def _values(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNCACHED)


@dataclass(frozen=True)
class Words:
    """Normalized texts in a flat code point array. Each text has one space before, between and after its words.

    ``origins`` maps each code point to its position in the padded source texts, which start at ``origin_offsets``.
    """

    points: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    origin_offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: list[str], normalize: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Build from texts. ``normalize`` maps code points one to one: to a space for separators, or 0 to drop them."""
        points, origin_offsets = code_points([f" {text} " for text in texts])
        points = normalize(points)
        origins = np.flatnonzero(points != 0)
        points = take_unchecked(points, origins)
        in_word = points != _SPACE
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[np.searchsorted(origins, origin_offsets[:-1])] = True
        origins = origins[keep_mask]
        return cls(
            points[keep_mask],
            np.searchsorted(origins, origin_offsets),
            origins,
            origin_offsets,
        )

    @cached_property
    def joined(self) -> str:
        return self.points.astype("<u4", copy=False).tobytes().decode("utf-32-le")

    def texts(self) -> list[str]:
        """Return each normalized text without its leading and trailing spaces."""
        return [
            self.joined[start + 1 : end - 1]
            for start, end in pairwise(self.offsets.tolist())
        ]

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(self.points == _SPACE), self.offsets)
            )
            - 1
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def origin(self, row: int, position: int) -> int:
        """Map ``position`` back to a character offset in the source text at ``row``."""
        return int(self.origins[position] - self.origin_offsets[row]) - 1

"""SWAR rank and select over units of UTF-8 text, eight bytes at a time (Warren, 2012; Vigna, 2008).

The text is viewed as little-endian 64-bit words. Word-level arithmetic sets the high bit of each byte that ends
a unit (line, word or character), without carries between bytes. Any unit can then be located by binary search over the
cumulative popcounts, which need one integer per eight bytes regardless of unit length.
"""

from collections.abc import Callable

import numpy as np

_ONES = np.uint64(0x0101010101010101)
_HIGH_BITS = _ONES * 0x80
_LOW_BITS = _ONES * 0x7F


def _less_than_mask(words: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask with the high bit set for each byte less than ``limit``, which must be at most 128."""
    return ~((words & _LOW_BITS) + _ONES * (0x80 - limit) | words) & _HIGH_BITS


def _equal_mask(words: np.ndarray, byte: int) -> np.ndarray:
    return _less_than_mask(words ^ _ONES * byte, 1)


def _whitespace_mask(words: np.ndarray) -> np.ndarray:
    return _equal_mask(words, 0x20) | _less_than_mask(words, 0x0E) & ~_less_than_mask(
        words, 0x09
    )


def _line_end_mask(words: np.ndarray, _following: np.ndarray) -> np.ndarray:
    return _equal_mask(words, 0x0A)


def _word_end_mask(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    return _whitespace_mask(words) & ~_whitespace_mask(following)


def _character_end_mask(_words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not followed by a UTF-8 continuation byte (``10xxxxxx``)."""
    return (~following | following << 1) & _HIGH_BITS


# Each detector takes the text as 64-bit words, and the same view offset by one byte.
UNIT_END_DETECTORS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "line": _line_end_mask,
    "word": _word_end_mask,
    "character": _character_end_mask,
}


class TextUnits:
    """Rank/select index over the units of texts concatenated in ``data`` and delimited by ``offsets``.

    The end of a text always ends a unit.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        num_words = len(data) // 8 + 1
        padded = np.zeros(8 * num_words + 1, np.uint8)
        padded[: len(data)] = data
        self._marks = UNIT_END_DETECTORS[unit](
            padded[:-1].view("<u8"), padded[1:].view("<u8")
        )
        word_index, byte_index = np.divmod(offsets[offsets > 0] - 1, 8)
        np.bitwise_or.at(
            self._marks, word_index, np.uint64(0x80) << 8 * byte_index.astype(np.uint64)
        )
        self._before = np.zeros(num_words + 1, np.int64)
        np.cumsum(np.bitwise_count(self._marks), dtype=np.int64, out=self._before[1:])

    def rank(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the number of units that end within the first ``byte_offsets`` bytes."""
        word_index, byte_index = np.divmod(byte_offsets, 8)
        prefix_mask = (np.uint64(1) << 8 * byte_index.astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._marks[word_index] & prefix_mask
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the total length in bytes of the first ``counts`` units."""
        word_index = (np.searchsorted(self._before, counts) - 1).clip(min=0)
        rank_in_word = (counts - self._before[word_index]).astype(np.uint64)
        # The multiplication gives a per-byte prefix sum of the unit-end bits. After the subtraction, a byte keeps its high
        # bit if its sum is at least the target rank, which holds for the unit's last byte and all bytes after it.
        prefix_sums = (self._marks[word_index] >> 7) * _ONES
        num_trailing_bytes = np.bitwise_count(
            (prefix_sums | _HIGH_BITS) - rank_in_word * _ONES & _HIGH_BITS
        )
        return np.where(counts > 0, 8 * word_index + 9 - num_trailing_bytes, 0)

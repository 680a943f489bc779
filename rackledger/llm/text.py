"""Split texts into words and characters inside a task. Long texts are processed in slices to limit memory use."""

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import regex
import xxhash

ALPHABET_SIZE = sys.maxunicode + 1
SPACE = ord(" ")
SLICE_BYTES = 2**20

_WHITESPACE_PATTERN = regex.compile(rb"[\x20\x09-\x0D]")


def iter_text_slices(text: bytes) -> Iterator[bytes]:
    """Yield slices of the text that end on word boundaries; all but the last have at least ``SLICE_BYTES`` bytes."""
    start = 0
    while len(text) - start > SLICE_BYTES and (
        separator := _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES)
    ):
        yield text[start : separator.end()]
        start = separator.end()
    yield text[start:]


def iter_word_blocks(text: bytes, step: int, overlap: int) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield word blocks that start ``step`` words apart and share ``overlap`` words.

    Every sequence of ``overlap + 1`` words falls in exactly one block. Always yields at least one block, possibly empty.
    """
    words = []
    for text_slice in iter_text_slices(text):
        words += text_slice.split()
        start = 0
        while len(words) - start > step + overlap:
            yield words[start : start + step + overlap]
            start += step
        del words[:start]
    yield words


def word_start_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == SPACE) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    return np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def iter_code_point_ranges(character_class: str) -> Iterator[regex.Match]:
    """Return one match per contiguous code point range in a character class; the match's span is that range."""
    alphabet = (
        np.arange(ALPHABET_SIZE, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    return regex.finditer(f"{character_class}+", alphabet)


@cache
def folding_table(kept: str) -> np.ndarray:
    """Build a lookup table mapping code points in the character class ``kept`` to lowercase and all others to a space."""
    table = np.full(ALPHABET_SIZE, SPACE, "<u4")
    for match in iter_code_point_ranges(kept):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


def ragged_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row for each element of a flattened ragged array."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )

"""Vectorized pre-tokenization for byte-level vocabularies, using array operations instead of regex matching."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from rackledger.llm.text import (
    ALPHABET_SIZE,
    SPACE,
    iter_code_point_ranges,
    to_code_points,
)

# Split regex of the public byte-level vocabularies. The pre-tokens are exactly its matches under Unicode 16.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [
    option[1:].encode() for option in SPLIT_PATTERN.split("|") if option.startswith("'")
]
_WHITESPACE_CATEGORY = 1
_CHAR_CATEGORIES = {r"\s": _WHITESPACE_CATEGORY, r"\p{L}": 2, r"\p{N}": 3}
_LOOKAHEAD_PADDING = bytes(4)

# Letters and digits added after Unicode 16. The tokenizer libraries treat them as unassigned, so they count as neither.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def split_pretokens(texts: Sequence[bytes]) -> pa.ListArray:
    """Split each UTF-8 text into pre-tokens. Invalid UTF-8 bytes become replacement characters."""
    texts = [text.decode(errors="replace").encode() for text in texts]
    content = b"".join([*texts, _LOOKAHEAD_PADDING])
    byte_values = np.frombuffer(content, np.uint8)
    categories = _classify_bytes(content)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_interior = np.ones(len(byte_values), bool)
    is_interior[text_starts] = False

    # Start a new pre-token at each text boundary and wherever the character category changes.
    is_start = ~is_interior
    is_start[1:] |= categories[1:] != categories[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next pre-token.
    last_whitespace = np.flatnonzero(
        (categories[:-1] == _WHITESPACE_CATEGORY) & is_start[1:] & is_interior[1:]
    )
    is_start[last_whitespace + 1] = byte_values[last_whitespace] != SPACE
    while (
        is_continuation := _is_continuation_byte(byte_values[last_whitespace])
    ).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    # A pre-token that starts with an apostrophe and a contraction suffix ends right after the suffix.
    apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[
                (byte_values[matches + shift] == letter) & is_interior[matches + shift]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    offsets = np.flatnonzero(is_start).astype(np.int32)
    pretokens = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_starts), pretokens)


def _classify_bytes(content: bytes) -> np.ndarray:
    """Return the category of the character that each byte belongs to."""
    table = _build_category_table()
    byte_values = np.frombuffer(content, np.uint8)
    categories = np.frombuffer(
        content.translate(table[:256].tobytes()), np.uint8
    ).copy()
    non_ascii = np.flatnonzero(byte_values >= 0x80)
    code_points = to_code_points(byte_values[non_ascii].tobytes().decode())
    categories[non_ascii] = table[code_points][
        np.cumsum(~_is_continuation_byte(byte_values[non_ascii])) - 1
    ]
    return categories


def _is_continuation_byte(byte_values: np.ndarray) -> np.ndarray:
    return byte_values & 0xC0 == 0x80


@cache
def _build_category_table() -> np.ndarray:
    table = np.zeros(ALPHABET_SIZE, np.uint8)
    for character_class, category in _CHAR_CATEGORIES.items():
        for match in iter_code_point_ranges(character_class):
            table[match.start() : match.end()] = category
    for hex_range in _NEWER_UNICODE_CODE_POINTS.split():
        bounds = [int(bound, 16) for bound in hex_range.split("-")]
        table[bounds[0] : bounds[-1] + 1] = 0
    return table

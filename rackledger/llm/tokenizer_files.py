"""A common interface for pretrained tokenizers: encode texts to token ids and look up the bytes of each token.

Each tokenizer is sent to the executors as raw file content and loaded once per Python worker.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rackledger.llm.splitting import SPLIT_PATTERN

_SPACE_MARKER = "\u2581"
# The tiktoken encoder is four times as fast on words, but its regex engine fails on very long character runs.
_MAX_WORD_LENGTH = 256


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer in the ``tokenizers`` JSON format. Special token strings are encoded as plain text."""

    content: bytes

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text, encoded with a leading space."""
        return _to_list_array([self._ids(f" {text}") for text in texts])

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by id. The vocabulary remaps non-printable bytes to U+0100 and up."""
        alphabet = sorted(ByteLevel.alphabet())
        remapped_chars = (char for char in alphabet if ord(char) > 0xFF)
        byte_decoder = {
            ord(chr(byte) if chr(byte) in alphabet else next(remapped_chars)): byte
            for byte in range(256)
        }
        entries = map(
            self._library.id_to_token,
            range(self._library.get_vocab_size(with_added_tokens=False)),
        )
        return pa.array(
            entry.translate(byte_decoder).encode("latin-1", "replace")
            for entry in entries
        )

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether tokens never cross the boundary between a word and the following space."""
        return self._library.pre_tokenizer.use_regex

    def _ids(self, text: str) -> list[int]:
        if len(text) <= _MAX_WORD_LENGTH and self._rank_encoder:
            return self._rank_encoder.encode_ordinary(text)
        return self._library.encode(text, add_special_tokens=False).ids

    @cached_property
    def _rank_encoder(self) -> Encoding | None:
        """A tiktoken encoder that merges by the resulting token's rank, or None if it may differ from the merge list.

        The two are equivalent if the merges are ordered by token id and each merged token encodes to itself. Adjacent
        symbols that form a token have then been merged just as that token is in isolation, so they are its listed pair.
        """
        definition = json.loads(self._library.to_str())
        model = self._library.model
        if (
            definition["normalizer"]
            or definition["model"]["type"] != "BPE"
            or not self.keeps_words_apart
        ):
            return None
        entries = [*ByteLevel.alphabet(), *map("".join, definition["model"]["merges"])]
        ids = [model.token_to_id(entry) for entry in entries]
        round_trips = all(
            [token.id for token in model.tokenize(entry)] == [entry_id]
            for entry, entry_id in zip(entries, ids)
        )
        if model.ignore_merges or not round_trips or ids[256:] != sorted(ids[256:]):
            return None
        ranks = dict(zip(self.token_bytes.take(ids).to_pylist(), ids))
        return Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        has_non_special_added_tokens = not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        if has_non_special_added_tokens or not isinstance(
            tokenizer.pre_tokenizer, ByteLevel
        ):
            raise ValueError(
                "only byte-level tokenizers whose added tokens are all special are supported"
            )
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece model that prepends a space to each text."""

    content: bytes

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text, encoded with a leading space. An empty text has no tokens."""
        return _to_list_array(self._library.encode(list(texts), num_threads=1))

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by id. Byte-fallback pieces such as ``<0x0A>`` map to a single byte."""
        return pa.array(
            (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(self._pieces())
        )

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether tokens never cross the boundary between a word and the following space."""
        return not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._pieces()
        )

    def _pieces(self) -> list[str]:
        return self._library.id_to_piece(list(range(len(self._library))))

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, ids)]), np.fromiter(chain.from_iterable(ids), np.int32)
    )

"""Token alignment between two tokenizers, for cross-tokenizer distillation and embedding transfer.

A is a byte-level tokenizer and B is a SentencePiece model. Both encode the text with a leading space. Tokens are split
into *groups* at the byte offsets where both tokenizers have a token boundary. The last A token and the last B token of
a group form a *link*.

A group never spans a word and the space after it. Each task therefore splits its texts into *segments* at those
positions, aligns each distinct segment once, and reassembles the results.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackledger.llm.corpus import prepare_keyed_texts
from rackledger.llm.pointer_jumping import find_overlap_groups
from rackledger.llm.pretokens import read_vocabulary
from rackledger.llm.staging import staged
from rackledger.llm.tasks import Columns, map_batches
from rackledger.llm.text import SPACE
from rackledger.llm.tokenizer_files import ByteLevelTokenizer, PieceTokenizer

ALIGNMENT_COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_sizes": "array<int>",
    "b_sizes": "array<int>",
    "byte_sizes": "array<int>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, count: int>>",
}
ID_PAIR_COLUMNS = ["a_id", "b_id"]

_BATCH_BYTES = 4 * 2**20
# U+3000 is the highest whitespace code point.
_IS_WHITESPACE_END_BYTE = np.isin(
    range(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


def align_documents(
    documents: DataFrame,
    columns: Sequence[str] = tuple(ALIGNMENT_COLUMNS),
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align both tokenizations of each row and return its ``doc_id`` with the requested ``columns``.

    Only the requested columns are computed, and the alignment itself requires no shuffle.

    ``a_ids`` and ``b_ids`` are the token IDs, and ``a_sizes`` and ``b_sizes`` are the token counts per group. ``n_a``,
    ``n_b`` and ``n_groups`` are the lengths of these arrays. ``groups`` serializes the alignment as
    ``a1,a2|b1;a3|b2,b3``. ``byte_sizes`` is the UTF-8 length of each group, including the leading space. ``links``
    lists each distinct linked ID pair with its ``count`` in the text.

    The paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``. No special tokens are
    added, and special token strings are treated as plain text. A text yields no tokens if it is null or empty, or if
    either tokenization does not round-trip exactly. Long texts are not truncated. Duplicate rows and rows with null or
    duplicate IDs are aligned normally. Other columns are ignored, and empty input produces empty output.
    """
    a = ByteLevelTokenizer(read_vocabulary(a_path, "byte_bpe_50k.json"))
    b = PieceTokenizer(read_vocabulary(b_path, "piece_bpe_32k.model"))
    tokenizers = documents.sparkSession.sparkContext.broadcast((a, b))

    def align_batch(batch: pa.RecordBatch) -> Columns:
        alignment = _BatchAlignment(batch["text"].to_pylist(), *tokenizers.value)
        return [batch["doc_id"], *(getattr(alignment, name) for name in columns)]

    schema = ", ".join(
        ["doc_id long", *(f"{name} {ALIGNMENT_COLUMNS[name]}" for name in columns)]
    )
    return map_batches(
        prepare_keyed_texts(documents).drop("text_hash"),
        align_batch,
        schema,
        _BATCH_BYTES,
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the total ``count`` of each linked (``a_id``, ``b_id``) pair and an ``is_best`` flag.

    ``is_best`` marks the most frequent pair for each ``b_id``, including ties. When two tokens end at the same offset,
    one is a suffix of the other, so the number of pairs is roughly bounded by the combined byte size of the two
    vocabularies, regardless of the corpus.
    """
    counts_df = (
        aligned_df.select(F.inline("links"))
        .groupBy(ID_PAIR_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
    return counts_df.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_support(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with support metrics based on the corpus-wide totals from ``count_links``.

    ``n_links`` is the row's number of links, ``n_best`` is the number whose pair is flagged ``is_best``, and
    ``count_sum`` is the sum of the corpus-wide pair counts over its links. All three are 0 for rows without links.
    Duplicate rows are counted separately.
    """
    passthrough_struct = F.struct(
        *(f"`{name}`" for name in aligned_df.columns if name != "links")
    ).alias("row")
    numbered_df = staged(
        aligned_df.select(
            F.monotonically_increasing_id().alias("row_no"), passthrough_struct, "links"
        )
    )
    totals_df = F.broadcast(
        count_links(numbered_df).withColumnRenamed("count", "total")
    )
    metrics = {
        "n_links": F.sum("count"),
        "n_best": F.sum(F.when(F.col("is_best"), F.col("count"))),
        "count_sum": F.sum(F.col("count") * F.col("total")),
    }
    links_df = numbered_df.select("row_no", F.inline("links")).join(
        totals_df, ID_PAIR_COLUMNS
    )
    support_df = links_df.groupBy("row_no").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return numbered_df.join(support_df, "row_no", "left").select(
        "row.*", *(F.zeroifnull(name).alias(name) for name in metrics)
    )


class _BatchAlignment:
    """Token alignment for a batch of texts, with one property per column in ``ALIGNMENT_COLUMNS``."""

    def __init__(
        self, texts: Sequence[bytes], a: ByteLevelTokenizer, b: PieceTokenizer
    ):
        segments = _split_segments(
            texts, by_word=a.keeps_words_apart and b.keeps_words_apart
        )
        dict_encoded = segments.values.dictionary_encode()
        segment_texts = [
            segment[1:].decode(errors="replace")
            for segment in dict_encoded.dictionary.to_pylist()
        ]
        ids = {tokenizer: tokenizer.encode(segment_texts) for tokenizer in (a, b)}
        is_lossless = pc.and_(
            *(
                pc.equal(
                    _decode_token_ids(ids[tokenizer], tokenizer.token_bytes),
                    dict_encoded.dictionary,
                )
                for tokenizer in ids
            )
        )
        is_lossless = is_lossless.to_numpy(zero_copy_only=False)
        is_text_lossless = np.logical_and.reduceat(
            is_lossless[dict_encoded.indices], segments.offsets[:-1]
        )

        self._parts = _clear_masked_lists(
            pa.ListArray.from_arrays(segments.offsets, dict_encoded.indices),
            ~is_text_lossless,
        )
        self._a, self._b = (
            _clear_masked_lists(ids[tokenizer], ~is_lossless) for tokenizer in ids
        )
        self._a_ends = _token_end_offsets(self._a, a.token_bytes)
        self._groups = find_overlap_groups(
            self._a_ends, _token_end_offsets(self._b, b.token_bytes)
        )
        self._first_groups = np.searchsorted(self._groups.last_a, self._a.offsets)

    @property
    def n_a(self) -> np.ndarray:
        return np.diff(self._text_offsets(self._a.offsets))

    @property
    def n_b(self) -> np.ndarray:
        return np.diff(self._text_offsets(self._b.offsets))

    @cached_property
    def n_groups(self) -> np.ndarray:
        return np.diff(self._text_offsets(self._first_groups))

    @property
    def a_ids(self) -> pa.ListArray:
        return self._by_text(self._a)

    @property
    def b_ids(self) -> pa.ListArray:
        return self._by_text(self._b)

    @property
    def a_sizes(self) -> pa.ListArray:
        return self._by_text(
            self._by_stretch(np.bincount(self._groups.of_a).astype(np.int32))
        )

    @property
    def b_sizes(self) -> pa.ListArray:
        return self._by_text(
            self._by_stretch(np.bincount(self._groups.of_b).astype(np.int32))
        )

    @property
    def byte_sizes(self) -> pa.ListArray:
        return self._by_text(
            self._by_stretch(
                np.diff(self._a_ends[self._groups.last_a], prepend=0).astype(np.int32)
            )
        )

    @property
    def groups(self) -> pa.StringArray:
        def format_group_ids(
            ids: pa.ListArray, group_labels: np.ndarray
        ) -> pa.StringArray:
            return pc.binary_join(
                _build_list_array(
                    np.bincount(group_labels), ids.values.cast(pa.string())
                ),
                ",",
            )

        id_strings = format_group_ids(self._a, self._groups.of_a), format_group_ids(
            self._b, self._groups.of_b
        )
        segment_strings = pc.binary_join(
            self._by_stretch(pc.binary_join_element_wise(*id_strings, "|")), ";"
        ).take(self._parts.values)
        return pc.binary_join(
            pa.ListArray.from_arrays(self._parts.offsets, segment_strings), ";"
        )

    @property
    def links(self) -> pa.ListArray:
        a_ids = self._a.values.to_numpy()[self._groups.last_a]
        b_ids = self._b.values.to_numpy()[self._groups.last_b]
        shape = len(self._parts), a_ids.max(initial=0) + 1, b_ids.max(initial=0) + 1
        group_indices = self._by_text(
            self._by_stretch(np.arange(len(a_ids)))
        ).values.to_numpy()
        text_indices = np.repeat(np.arange(len(self._parts)), self.n_groups)
        flat_indices = np.ravel_multi_index(
            (text_indices, a_ids[group_indices], b_ids[group_indices]), shape
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, *id_pair = np.unravel_index(flat_indices, shape)
        links = pa.StructArray.from_arrays(
            [values.astype(np.int32) for values in (*id_pair, counts)],
            [*ID_PAIR_COLUMNS, "count"],
        )
        return _build_list_array(
            np.bincount(text_indices, minlength=len(self._parts)), links
        )

    def _by_stretch(self, group_values: np.ndarray | pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(self._first_groups, group_values)

    def _by_text(self, segment_values: pa.ListArray) -> pa.ListArray:
        values = segment_values.take(self._parts.values).flatten()
        return pa.ListArray.from_arrays(
            self._text_offsets(segment_values.offsets), values
        )

    def _text_offsets(self, segment_offsets: np.ndarray | pa.Array) -> np.ndarray:
        return np.append(0, np.diff(segment_offsets)[self._parts.values].cumsum())[
            self._parts.offsets
        ]


def _split_segments(texts: Sequence[bytes], by_word: bool) -> pa.ListArray:
    """Prefix each text with a space and split it into segments.

    With ``by_word``, split before every space that follows a word and is not the text's last byte. Otherwise, each
    text is a single segment.
    """
    content = b" ".join([b"", *texts])
    byte_values = np.frombuffer(content, np.uint8)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    is_boundary = np.zeros(len(content) + 1, bool)
    if by_word:
        is_boundary[1:-1] = (byte_values[1:] == SPACE) & ~_IS_WHITESPACE_END_BYTE[
            byte_values[:-1]
        ]
        is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(content)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, text_offsets), segments)


def _decode_token_ids(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)),
        pa.scalar(b""),
    )


def _token_end_offsets(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(token_bytes).to_numpy()[ids.values].cumsum()


def _clear_masked_lists(lists: pa.ListArray, is_masked: np.ndarray) -> pa.ListArray:
    sizes = np.diff(lists.offsets)
    return _build_list_array(
        sizes * ~is_masked, lists.values.filter(np.repeat(~is_masked, sizes))
    )


def _build_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), values)

"""Byte-level BPE encoding and decoding of documents. Merges are applied using the segment trees in ``merge_trees``."""

import base64
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.llm.corpus import document_id, prepare_keyed_texts
from rackledger.llm.merge_trees import TreeMerger
from rackledger.llm.pretokens import TEXT_BATCH_BYTES, PretokenMapper, read_vocabulary
from rackledger.llm.tasks import Columns, map_batches


def encode_documents(
    documents: DataFrame, ranks_path: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and ``token_ids``. Null or empty text yields no tokens.

    ``ranks_path`` is a rank file in ``tiktoken`` format and defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    Each pre-token is encoded independently, and there are no special tokens. With ``round_trip``, the same task also
    decodes the IDs into an additional binary column, ``decoded``.

    Long texts are not truncated. Duplicate rows and rows with null IDs are encoded normally. Other columns are ignored,
    and empty input produces empty output.
    """
    codec = _broadcast_codec(documents, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.value.encode(batch["text"].to_pylist())
        return [
            batch["doc_id"],
            ids,
            *([codec.value.decode(ids)] if round_trip else []),
        ]

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_batches(
        prepare_keyed_texts(documents).drop("text_hash"),
        encode_batch,
        schema,
        TEXT_BATCH_BYTES,
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` and return its ``doc_id`` and ``decoded`` bytes, which may not be valid UTF-8.

    ``decoded`` is null if the array is null or contains a null or out-of-vocabulary ID.
    """
    codec = _broadcast_codec(encoded_df, ranks_path)
    return map_batches(
        encoded_df.select(document_id(), F.col("token_ids").try_cast("array<int>")),
        lambda batch: [batch["doc_id"], codec.value.decode(batch["token_ids"])],
        "doc_id long, decoded binary",
    )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file whose lines each hold a Base64-encoded token, a space and its rank."""
    lines = map(
        bytes.split, read_vocabulary(path, "byte_bpe_50k.tiktoken").splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Codec:
    """Encodes texts to token IDs and decodes them back. A token's ID is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._mapper = PretokenMapper(TreeMerger(ranks).encode, pa.binary())
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token IDs."""
        packed_ids = pc.binary_join(
            self._mapper.results(texts), pa.scalar(b"")
        ).to_pylist()
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize, ids
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()),
            pa.scalar(b""),
        )


def _broadcast_codec(df: DataFrame, ranks_path: str | None) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Codec(read_ranks(ranks_path)))

"""Document scoring with a log-bilinear neural language model trained on the corpus itself.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token. The model is class-based:
the network predicts a token's class, or *unit*. The most frequent tokens each have a dedicated unit, and the rest are
bucketed by suffix hash (``ending``). Within a unit, a token's probability is proportional to its smoothed count, and
each bucket's out-of-vocabulary tokens are treated as a single token with count 0. Probabilities therefore sum to 1 for
any vocabulary size, while the vocabulary remains a Spark table and the network stays small.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.llm.corpus import ROW_KEY, prepare_keyed_texts
from rackledger.llm.heaviest import top_k_by_weight
from rackledger.llm.log_bilinear import LogBilinearModel
from rackledger.llm.staging import staged
from rackledger.llm.tasks import Columns, map_batches, map_partitions
from rackledger.operators.skew import salted_join

SMOOTHING = 0.5
# Bounds memory use: scoring builds a units-by-units matrix for each context position.
MAX_UNITS = 4096

_BATCH_BYTES = 4 * 2**20
_SUFFIX_BYTES = 3
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNIT_DTYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``tokens``, sorted by descending ``counts``. The first ``own_units`` have dedicated units."""

    tokens: pa.BinaryArray
    counts: np.ndarray
    own_units: int
    endings: int

    def look_up(self, tokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. The count is 0 for tokens that are not in the lexicon."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        units = np.where(
            ranks < self.own_units,
            self.endings + ranks,
            _hash_suffixes(tokens, self.endings),
        )
        return units.astype(np.int32), np.append(self.counts, 0)[ranks]

    def units_only(self) -> "Lexicon":
        """Return a lexicon trimmed to the entries needed to map tokens to units."""
        tokens = self.tokens.take(np.arange(self.own_units))
        return replace(self, tokens=tokens, counts=self.counts[: self.own_units])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and a ``vocabulary`` table with the ``count`` of every training ``token``."""

    network: LogBilinearModel
    lexicon: Lexicon
    unit_masses: np.ndarray
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame,
    context: int = 4,
    dimensions: int = 16,
    own_units: int = 128,
    endings: int = 256,
    listed_tokens: int = 2**17,
    averagings: int = 4,
    epochs: int = 1,
    shard_tokens: int = 2**19,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and train the network on every token in ``documents``. Null texts are treated as empty.

    Documents are hash-partitioned into ``averagings`` parts, and each part into shards of about ``shard_tokens``
    tokens, sorted by row hash. For each part in turn, a replica of the network is trained on every shard, and Spark
    averages the replicas, weighted by token count. This repeats for ``epochs`` epochs. The weights therefore do not
    depend on input order or partitioning. Only the network and the ``listed_tokens`` most frequent tokens are
    collected or broadcast. Rows are not deduplicated. If the input is empty, every token is out of vocabulary.
    """
    if own_units + endings > MAX_UNITS:
        raise ValueError(f"the network can have at most {MAX_UNITS} units")
    texts = prepare_keyed_texts(documents)
    vocabulary = staged(_count_tokens(texts.select("text"), endings))
    top_tokens = top_k_by_weight(
        vocabulary, F.col("count"), max(listed_tokens, own_units), "token"
    )
    counts = top_tokens["count"].to_numpy()
    lexicon = Lexicon(
        top_tokens["token"].combine_chunks(),
        counts,
        min(own_units, len(counts)),
        endings,
    )

    suffix_stats = (
        vocabulary.groupBy("ending")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds"))
        .collect()
    )
    dedicated_masses = counts[:own_units] + SMOOTHING
    masses = np.append(np.full(endings, SMOOTHING), dedicated_masses)
    for row in suffix_stats:
        masses[row.ending] += row.tokens + SMOOTHING * row.kinds
    np.subtract.at(
        masses, top_tokens["ending"].to_numpy()[:own_units], dedicated_masses
    )
    total_tokens = sum(row.tokens for row in suffix_stats)

    network = LogBilinearModel.untrained(
        masses / masses.sum(), context, dimensions, seed
    )
    streams = _encode_unit_streams(texts, lexicon.units_only(), averagings)
    n_shards = max(1, math.ceil(total_tokens / (averagings * shard_tokens)))
    for epoch, part in product(range(epochs), range(averagings)):
        network = _train_and_average(
            streams.where(F.col("part") == part), network, n_shards, (seed, epoch, part)
        )
    return LanguageModel(
        network,
        lexicon,
        masses,
        vocabulary,
        total_tokens,
        sum(row.kinds for row in suffix_stats),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under a smoothed
    unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text consists of only the end
    token. Long texts are not truncated. Duplicate rows and rows with null or duplicate ids are scored like any other.
    Other columns are ignored, and empty input produces no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.network, model.lexicon, model.unit_masses)
    )
    scored = map_batches(
        prepare_keyed_texts(documents).drop("text_hash"),
        lambda batch: _score_batch(broadcast_model, batch),
        "doc_id long, n_tokens long, unit_score double, log_counts double, n_unlisted long, "
        "unlisted array<struct<token: binary, times: int>>",
        _BATCH_BYTES,
    )
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()))
    # Tokens missing from the lexicon were scored as out of vocabulary, so correct them from the full vocabulary.
    # Salt the join, because a token that is rare in training may still appear in most of these texts.
    occurrences = scored.select("row", F.inline("unlisted"))
    correction = F.col("times") * F.log10(F.col("count") / SMOOTHING + 1)
    corrections = (
        salted_join(
            occurrences, model.vocabulary.drop("ending"), ["token"], spread="row"
        )
        .groupBy("row")
        .agg(F.sum("times").alias("found"), F.sum(correction).alias("correction"))
    )
    log_counts = F.col("log_counts") + F.coalesce("correction", F.lit(0))
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    score = log_counts + F.col("unit_score")
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_unlisted") + F.coalesce("found", F.lit(0))).alias(
            "n_known"
        ),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(texts: DataFrame, endings: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens, token_ids, _ = _tokenize(batch["text"])
        return [tokens, _hash_suffixes(tokens, endings), np.bincount(token_ids)]

    counts = map_batches(
        texts, count_batch, "token binary, ending int, count long", _BATCH_BYTES
    )
    return counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _encode_unit_streams(texts: DataFrame, lexicon: Lexicon, n_parts: int) -> DataFrame:
    """Encode each text as packed ``units`` with its row hash (``place``), and stage it partitioned by ``part``."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokens, token_ids, lengths = _tokenize(batch["text"])
        units = lexicon.look_up(tokens)[0].astype(_UNIT_DTYPE)[token_ids]
        return [
            batch["place"],
            [
                text_units.tobytes()
                for text_units in np.split(units, np.cumsum(lengths)[:-1])
            ],
        ]

    hashed = texts.select(F.xxhash64(*ROW_KEY).alias("place"), "text")
    encoded = map_batches(
        hashed, encode_batch, "place long, units binary", _BATCH_BYTES
    )
    return staged(encoded.withColumn("part", F.pmod("place", F.lit(n_parts))), "part")


def _train_and_average(
    streams: DataFrame, network: LogBilinearModel, n_shards: int, seed: tuple[int, ...]
) -> LogBilinearModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["shard"],
        ):
            replica = replace(network, state=network.state.copy())
            rng = np.random.default_rng([*seed, shard])
            n_tokens = 0
            for units, lengths in _iter_training_chunks(row["units"] for row in rows):
                replica.train(replica.stream(units, lengths), rng)
                n_tokens += len(units)
            yield [
                np.arange(replica.state.size),
                replica.state.ravel(),
                np.full(replica.state.size, n_tokens),
            ]

    spark = streams.sparkSession
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    sharded = streams.select(
        F.pmod(F.xxhash64("place"), n_shards).cast("int").alias("shard"),
        "place",
        "units",
    )
    ordered = sharded.repartitionById(
        min(n_shards, max_partitions), "shard"
    ).sortWithinPartitions("shard", "place")
    weighted_means = (
        map_partitions(
            ordered,
            train_partition,
            "cell int, value double, tokens long",
            _BATCH_BYTES,
        )
        .groupBy("cell")
        .agg((F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")).alias("value"))
        .toArrow()
    )
    state = network.state.copy()
    state.ravel()[weighted_means["cell"].to_numpy()] = weighted_means[
        "value"
    ].to_numpy()
    return replace(network, state=state)


def _iter_training_chunks(
    encoded_texts: Iterable[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the units and lengths of consecutive texts, in chunks that are independent of input batch boundaries."""
    chunk, chunk_bytes = [], 0
    for text in chain(encoded_texts, [None]):
        if text is None or chunk_bytes >= _BATCH_BYTES:
            lengths = (
                np.array([len(encoded) for encoded in chunk]) // _UNIT_DTYPE.itemsize
            )
            yield np.frombuffer(b"".join(chunk), _UNIT_DTYPE).astype(np.int32), lengths
            chunk, chunk_bytes = [], 0
        chunk.append(text)
        chunk_bytes += len(text or b"")


def _score_batch(broadcast_model: Broadcast, batch: pa.RecordBatch) -> Columns:
    network, lexicon, unit_masses = broadcast_model.value
    tokens, token_ids, lengths = _tokenize(batch["text"])
    units, counts = lexicon.look_up(tokens)
    starts = np.cumsum(lengths) - lengths
    unit_log_probs = network.log_probabilities(
        network.stream(units[token_ids], lengths)
    ) / math.log(10)
    unit_scores = np.add.reduceat(
        unit_log_probs - np.log10(unit_masses)[units][token_ids], starts
    )
    log_counts = np.add.reduceat(np.log10(counts + SMOOTHING)[token_ids], starts)
    unlisted_positions = np.flatnonzero((counts == 0)[token_ids])
    rows = np.searchsorted(starts, unlisted_positions, "right") - 1
    row_token_keys, occurrences = np.unique(
        rows * len(tokens) + token_ids[unlisted_positions], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [tokens.take(row_token_keys % len(tokens)), occurrences.astype(np.int32)],
        ["token", "times"],
    )
    unlisted = pa.ListArray.from_arrays(
        np.searchsorted(row_token_keys, np.arange(len(starts) + 1) * len(tokens)),
        entries,
    )
    return [
        batch["doc_id"],
        lengths,
        unit_scores,
        log_counts,
        np.bincount(rows, minlength=len(starts)),
        unlisted,
    ]


def _tokenize(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the token id at each position, and the token count of each text.

    The end token is the empty string, produced by appending a space to each text before splitting.
    """
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())), "", " "
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = words.flatten().view(pa.binary()).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(words).to_numpy(),
    )


def _hash_suffixes(tokens: pa.BinaryArray, endings: int) -> np.ndarray:
    """Hash each token's suffix to a bucket. Suffixes are a good signal of language, part of speech and punctuation."""
    suffixes = pc.binary_slice(tokens, -_SUFFIX_BYTES, 2**31 - 1).dictionary_encode()
    suffix_ints = np.fromiter(
        map(int.from_bytes, suffixes.dictionary.to_pylist()), np.uint64
    )
    return ((suffix_ints * _HASH_BASE >> np.uint64(32)) % np.uint64(endings)).astype(
        np.int32
    )[suffixes.indices.to_numpy()]

"""Language identification with one Kneser-Ney character model per language.

Texts are normalized to lowercase words, each followed by one space; digits and punctuation act only as separators. The
predicted language is the one with the lowest cross-entropy, in bits per character. A text is rejected if that value is
far above the baseline for the language. The rejection threshold is calibrated on held-out texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackledger.llm.corpus import prepare_keyed_texts, text_or_empty
from rackledger.llm.kneser_ney import CharacterModel, hash_ngrams, compute_probabilities
from rackledger.llm.staging import staged
from rackledger.llm.tasks import Columns, map_batches, map_partitions, prepare_workers
from rackledger.llm.text import (
    SLICE_BYTES,
    SPACE,
    to_code_points,
    folding_table,
    iter_text_slices,
)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000

_LETTER = regex.compile(r"\p{L}")
_WORD_CHARACTERS = r"[\p{L}\p{M}]"
_CALIBRATION_FOLDS = 5
# Below roughly this many characters, sampling noise affects a text's cross-entropy more than its content does.
_SHORT_TEXT_LENGTH = 100
# In bits per character. Prevents a small, homogeneous sample from producing a threshold that rejects ordinary texts.
_MIN_MARGIN = 1.5


class Predictions(NamedTuple):
    """Prediction arrays, each with one element per text."""

    lang_pred: np.ndarray
    score: np.ndarray
    cross_entropy: np.ndarray
    n_characters: np.ndarray
    rejected: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their baseline cross-entropies (``usual``), and the ``margin`` allowed above baseline."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual: np.ndarray
    margin: float = np.inf

    def predict(self, texts: Sequence[bytes]) -> Predictions:
        """Predict the language of each UTF-8 text, without truncation."""
        has_letter = np.array(
            [
                _LETTER.search(text.decode(errors="replace")) is not None
                for text in texts
            ],
            bool,
        )
        bits, lengths = self._bits(texts)
        if not self.languages:
            zeros = np.zeros(len(texts))
            return Predictions(
                np.full(len(texts), UNDETERMINED_LANGUAGE),
                zeros,
                zeros + np.nan,
                lengths,
                ~has_letter,
            )
        entropies = bits / np.maximum(lengths, 1)
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        # Characters are strongly correlated, so scale the evidence by the square root of the text length.
        confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(
            axis=0
        )
        return Predictions(
            np.where(
                has_letter,
                np.array(self.languages, object)[best_index],
                UNDETERMINED_LANGUAGE,
            ),
            np.where(has_letter, confidence, 0),
            np.where(has_letter, min_entropy, np.nan),
            lengths,
            ~has_letter
            | (
                _excess_entropy(min_entropy, self.usual[best_index], lengths)
                > self.margin
            ),
        )

    def _bits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log2-likelihood of each text under each model, and each text's character count."""
        bits = np.zeros((len(self.models), len(texts)))
        lengths = np.zeros(len(texts), np.int64)
        for rows, counts, ngrams, ngram_ids in _iter_character_ngrams(
            texts, self.order
        ):
            lengths[rows] += counts
            for model_index, probs in enumerate(
                compute_probabilities(self.models, ngrams, _alphabet_size())
            ):
                bits[model_index, rows] -= np.add.reduceat(
                    np.log2(probs).take(ngram_ids), np.cumsum(counts) - counts
                )
        return bits, lengths


def train_identifier(
    documents: DataFrame,
    order: int = 4,
    sample_documents: int = 40_000,
    max_ngrams: int = 8_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on the documents that have both ``text`` and ``lang``.

    Up to roughly ``sample_documents`` whole texts are sampled by hash, split evenly across languages. The models keep
    every n-gram in the sample and are broadcast, so exceeding ``max_ngrams`` raises an error; use a smaller sample in
    that case. The threshold is calibrated to reject at most ``false_rejection_rate`` of the held-out texts. A language
    with too few texts to calibrate is never rejected.
    """
    sample = staged(_sample_labelled_texts(documents, sample_documents))
    is_calibration = (
        F.pmod(F.xxhash64("text", F.lit("calibration")), _CALIBRATION_FOLDS) == 0
    )
    counts = _collect_ngram_counts(
        sample.withColumn("is_calibration", is_calibration), order, max_ngrams
    )
    identifier = _fit_identifier(counts, "count", order)

    predictions = _predict_languages(
        sample.where(is_calibration),
        _fit_identifier(counts, "count_without_calibration", order),
        "lang",
    )
    holdout = (
        predictions.where(F.col("lang") == F.col("lang_pred"))
        .select("lang", "cross_entropy", "n_characters")
        .dropna()
    )
    holdout = holdout.toArrow().to_pandas()
    if holdout.empty:
        return identifier
    baseline = holdout.groupby("lang")["cross_entropy"].median()
    excess = _excess_entropy(
        holdout["cross_entropy"], holdout["lang"].map(baseline), holdout["n_characters"]
    )
    margin = max(
        _MIN_MARGIN, np.quantile(excess, 1 - false_rejection_rate, method="higher")
    )
    return replace(
        identifier,
        usual=baseline.reindex(identifier.languages, fill_value=np.inf).to_numpy(),
        margin=margin,
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy``, ``n_characters`` and ``rejected`` for each row.

    Predictions depend only on the text. ``score`` is the confidence in ``lang_pred`` relative to the other languages,
    from 0 to 1; ties are broken by language name. A rejected text still gets its closest language. A text that is null
    or has no letters is labelled ``und``, scores 0 and is rejected. If the identifier has no languages, all texts are
    ``und`` and only those without letters are rejected. Long texts are not truncated, and duplicate rows are scored
    independently. Other columns are ignored, and empty input produces no rows.
    """
    return _predict_languages(prepare_keyed_texts(documents), identifier, "doc_id")


def drop_rejected(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, without a shuffle."""
    prepare_workers(documents.sparkSession)
    broadcast_identifier = documents.sparkSession.sparkContext.broadcast(identifier)

    @F.arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_identifier.value.predict(texts.to_pylist()).rejected)

    return documents.where(~is_rejected(text_or_empty().cast("binary")))


def _predict_languages(
    texts: DataFrame, identifier: LanguageIdentifier, passthrough_col: str
) -> DataFrame:
    broadcast_identifier = texts.sparkSession.sparkContext.broadcast(identifier)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        predictions = broadcast_identifier.value.predict(batch["text"].to_pylist())
        return [
            batch[passthrough_col],
            *(pa.array(values, from_pandas=True) for values in predictions),
        ]

    prediction_schema = "lang_pred string, score double, cross_entropy double, n_characters long, rejected boolean"
    schema = (
        f"{passthrough_col} {dict(texts.dtypes)[passthrough_col]}, {prediction_schema}"
    )
    return map_batches(
        texts.select(passthrough_col, "text"), predict_batch, schema, 8 * SLICE_BYTES
    )


def _excess_entropy(
    entropies: np.ndarray, usual: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (entropies - usual) / np.sqrt(
        1 + _SHORT_TEXT_LENGTH / np.maximum(lengths, 1)
    )


def _sample_labelled_texts(documents: DataFrame, size: int) -> DataFrame:
    labelled = documents.select(
        F.col("lang").cast("string"), text_or_empty().cast("binary").alias("text")
    ).dropna()
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    map_entries = [
        F.lit(value)
        for lang, count in lang_counts
        for value in (lang, size / len(lang_counts) / count)
    ]
    sample_fraction = F.create_map(*map_entries).cast("map<string, double>")[
        F.col("lang")
    ]
    # Duplicates share a hash, so a large group of them would be sampled in full. Deduplicate to count each once.
    return labelled.where(
        F.pmod(F.xxhash64("text"), 2**48) < sample_fraction * 2**48
    ).distinct()


def _collect_ngram_counts(sample: DataFrame, order: int, max_ngrams: int) -> pa.Table:
    schema = "lang string, is_calibration boolean, gram string, count long"
    counts = staged(
        map_partitions(
            sample, partial(_count_partition_ngrams, order), schema, 8 * SLICE_BYTES
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            F.sum(F.when(F.col("is_calibration"), 0).otherwise(F.col("count"))).alias(
                "count_without_calibration"
            ),
        )
    )
    if (n_ngrams := counts.count()) > max_ngrams:
        raise ValueError(
            f"the sample has {n_ngrams} n-grams; lower sample_documents or raise max_ngrams"
        )
    return counts.toArrow()


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "is_calibration"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for group in groups.to_pylist():
            for _, _, ngrams, ngram_ids in _iter_character_ngrams(
                group["text_list"], order
            ):
                labels = [
                    [group[name]] * len(ngrams) for name in ("lang", "is_calibration")
                ]
                yield [
                    *labels,
                    ngrams.view(f"<U{order}").ravel(),
                    np.bincount(ngram_ids),
                ]


def _fit_identifier(counts: pa.Table, count_col: str, order: int) -> LanguageIdentifier:
    counts = counts.filter(pc.field(count_col) > 0)
    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        ngrams = to_code_points("".join(lang_counts["gram"].to_pylist())).reshape(
            -1, order
        )
        models.append(
            CharacterModel.estimate(ngrams, lang_counts[count_col].to_numpy())
        )
    return LanguageIdentifier(
        order, languages, tuple(models), np.full(len(languages), np.inf)
    )


def _iter_character_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Extract the n-gram ending at each character, processing roughly one slice of text at a time.

    Yields the text indices, their character counts, the distinct n-grams, and each character's index into those
    n-grams. Texts with no words are skipped.
    """
    for rows, slices in _batch_text_slices(texts):
        normalized = [_normalize_text(text_slice, order - 1) for text_slice in slices]
        counts = np.array([len(characters) - (order - 1) for characters in normalized])
        if not counts.any():
            continue
        windows = sliding_window_view(np.concatenate(normalized), order)
        # Each text has one window per character. Skip the trailing windows that overlap the next text's padding.
        run_lengths = np.column_stack([counts, np.full(len(counts), order - 1)]).ravel()
        window_indices = np.flatnonzero(
            np.repeat(np.tile([True, False], len(counts)), run_lengths)
        )
        encoded = pa.array(hash_ngrams(windows)[window_indices]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[ngram_ids] = window_indices
        yield np.array(rows)[counts > 0], counts[counts > 0], np.ascontiguousarray(
            windows[unique_indices]
        ), ngram_ids


def _batch_text_slices(
    texts: Sequence[bytes],
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield size-bounded batches of text indices and slices, with at most one slice per text in each batch."""
    rows, slices, batch_bytes = [], [], 0
    for row, text in enumerate(texts):
        for slice_index, text_slice in enumerate(iter_text_slices(text)):
            if slice_index or batch_bytes >= SLICE_BYTES:
                yield rows, slices
                rows, slices, batch_bytes = [], [], 0
            rows.append(row)
            slices.append(text_slice)
            batch_bytes += len(text_slice)
    yield rows, slices


def _normalize_text(text: bytes, padding: int) -> np.ndarray:
    """Return the code points of ``padding`` spaces and then the lowercased words, each followed by one space."""
    characters = folding_table(_WORD_CHARACTERS).take(
        to_code_points(f"{' ' * padding}{text.decode(errors='replace')} ")
    )
    keep_mask = characters != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[:padding] = True
    return characters[keep_mask]


@cache
def _alphabet_size() -> int:
    return int(np.count_nonzero(np.bincount(folding_table(_WORD_CHARACTERS))))

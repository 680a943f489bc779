import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rackledger.llm import lm_scoring
from rackledger.llm.lm_scoring import score_documents, train_language_model
from rackledger.llm.log_bilinear import START_ID, LogBilinearModel
from rackledger.llm.queries import language_model_scores
from rackledger.operators.skew import salted_join
from rackledger.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    read_sample_rows,
)

FREQUENCIES = np.array([0.4, 0.3, 0.2, 0.1])


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def collect_unigram_scores(
    training_rows: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    """Return sorted (doc_id, n_tokens, n_known, base_score) tuples for ``eval_rows``, with -1 for null ids."""
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_doc = (
        (-1 if doc_id is None else doc_id, np.array([counts[t] for t in tokens(text)]))
        for doc_id, text in eval_rows
    )
    return sorted(
        (
            doc_id,
            len(freqs),
            np.count_nonzero(freqs),
            np.log10((freqs + 0.5) / total).sum(),
        )
        for doc_id, freqs in counts_per_doc
    )


def assert_unigram_scores(actual: list, expected: list[tuple]) -> None:
    rows = (
        (
            -1 if row.doc_id is None else row.doc_id,
            row.n_tokens,
            row.n_known,
            row.base_score,
        )
        for row in actual
    )
    np.testing.assert_allclose(sorted(rows), expected, 1e-9)


def make_random_network() -> LogBilinearModel:
    network = LogBilinearModel.untrained(FREQUENCIES, context=2, dimensions=3, seed=1)
    return replace(
        network, state=np.random.default_rng(2).normal(size=network.state.shape)
    )


def reference_scores(network: LogBilinearModel, context) -> np.ndarray:
    context_embeddings, position_weights, target_embeddings, biases = network._parts(
        network.state[0]
    )
    return (
        target_embeddings
        @ (context_embeddings[list(context)] * position_weights).sum(axis=0)
        + biases
        + np.log(network.frequencies)
    )


@pytest.mark.parametrize(
    ("scale", "tolerance"),
    [(1, 1e-5), (3, 1e-5), (10, 1e-2)],
    ids=["usual", "large", "huge"],
)
def test_log_probabilities_match_log_softmax_and_context_resets_per_text(
    scale, tolerance
):
    network = make_random_network()
    texts = [[2, 0, 3] * 600, [1], [3, 3]]
    network.state *= scale
    expected = []
    for text in texts:
        padded = [START_ID, START_ID, *text]
        for i, unit in enumerate(text):
            logits = reference_scores(network, padded[i : i + 2])
            expected.append(logits[unit] - np.logaddexp.reduce(logits))
    stream = network.stream(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    assert network.log_probabilities(stream) == pytest.approx(expected, abs=tolerance)


def test_gradient_matches_finite_differences_of_noise_contrastive_objective():
    network = make_random_network()
    sequences = np.array([[START_ID, 1, 2, 2, 0], [3, 0, 1, START_ID, START_ID]])
    noise = [[0, 0], [3, 1]]

    def objective(delta: np.ndarray) -> float:
        perturbed = replace(network, state=network.state + delta)
        total = 0
        for sequence, noise_samples in zip(sequences, noise):
            for i in np.flatnonzero(sequence[2:] != START_ID):
                odds = np.exp(reference_scores(perturbed, sequence[i : i + 2])) / (
                    len(noise_samples) * FREQUENCIES
                )
                total += (
                    np.log(odds / (1 + odds))[sequence[i + 2]]
                    - np.log1p(odds)[noise_samples].sum()
                )
        return total

    steps = np.eye(network.state.shape[1]) * 1e-6
    expected = [(objective(step) - objective(-step)) / 2e-6 for step in steps]
    assert network.gradient(sequences, np.array(noise)) == pytest.approx(
        expected, abs=1e-6
    )


def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, sample
):
    rows = read_sample_rows(sample)
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scores = language_model_scores(spark, str(sample)).collect()
    assert_unigram_scores(scores, collect_unigram_scores(training_rows, rows))
    assert {row.doc_id for row in scores if not row.held_out} == {
        doc_id for doc_id, _ in training_rows
    }
    assert {row.train_tokens for row in scores} == {
        sum(len(tokens(text)) for _, text in training_rows)
    }
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


def test_learns_word_order(documents):
    cycle = "spring summer autumn winter".split() * 25
    model = train_language_model(
        documents([(doc_id, " ".join(cycle)) for doc_id in range(200)])
    )
    shuffled = random.Random(1).sample(cycle, len(cycle))
    scores_df = score_documents(
        documents([(1, " ".join(cycle)), (2, " ".join(shuffled))]), model
    )
    ordered_row, shuffled_row = sorted(scores_df.collect())
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert ordered_row.perplexity < 1.5 and shuffled_row.score < shuffled_row.base_score


def test_edge_cases_with_most_tokens_resolved_by_join(documents, as_if_large):
    training_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_random_text(1, 900, "abC")),
        *[(9, "a repeated row </s>")] * 2,
    ]
    eval_rows = [
        *training_rows,
        (10, make_random_text(2, 300_000, "abcd")),
        (None, "ÇAY çay unknown"),
    ]
    model = train_language_model(
        documents(training_rows), own_units=3, endings=4, listed_tokens=5
    )
    scores = score_documents(documents(eval_rows), model).collect()
    assert_unigram_scores(scores, collect_unigram_scores(training_rows, eval_rows))
    assert all(-math.inf < row.score < 0 for row in scores)

    # Each unit's mass is the sum of its known tokens' smoothed counts, plus one unknown token per suffix unit.
    vocabulary = model.vocabulary.toArrow()
    units, _ = model.lexicon.look_up(vocabulary["token"].combine_chunks())
    masses = np.bincount(units, vocabulary["count"].to_numpy() + 0.5) + [
        0.5,
        0.5,
        0.5,
        0.5,
        0,
        0,
        0,
    ]
    assert masses == pytest.approx(model.unit_masses)


def test_score_sums_token_log_probabilities_regardless_of_partitioning(
    documents, monkeypatch
):
    rows = [(doc_id, make_random_text(doc_id, 60, "abc")) for doc_id in range(60)]
    options = {
        "own_units": 6,
        "endings": 5,
        "listed_tokens": 20,
        "averagings": 2,
        "epochs": 2,
        "shard_tokens": 500,
    }
    model = train_language_model(documents(rows, files=1), **options)
    monkeypatch.setattr("rackledger.llm.corpus._SMALL_INPUT_BYTES", 0)
    repartitioned_model = train_language_model(
        documents(rows[::-1], files=5), **options
    )
    assert repartitioned_model.network.state == pytest.approx(
        model.network.state, abs=1e-5
    )

    counts = Counter(token or b"" for _, text in rows for token in tokens(text))

    def compute_expected_score(text: str | None) -> float:
        words = [token or b"" for token in tokens(text)]
        units = [START_ID] * 4 + model.lexicon.look_up(pa.array(words))[0].tolist()
        total = 0
        for i, word in enumerate(words):
            logits = reference_scores(model.network, units[i : i + 4])
            unit = units[i + 4]
            prob_given_unit = (counts[word] + 0.5) / model.unit_masses[unit]
            total += math.log10(
                np.exp(logits[unit]) / np.exp(logits).sum() * prob_given_unit
            )
        return total

    eval_rows = [*rows[:5], (100, None), (101, make_random_text(101, 200, "abcd"))]
    actual = {
        row.doc_id: row.score
        for row in score_documents(documents(eval_rows), model).collect()
    }
    assert actual == pytest.approx(
        {doc_id: compute_expected_score(text) for doc_id, text in eval_rows}, rel=1e-5
    )


def test_salts_token_that_is_skewed_only_in_scored_documents(
    spark, documents, as_if_large, monkeypatch
):
    joined_dfs = []
    monkeypatch.setattr(
        lm_scoring,
        "salted_join",
        lambda *args, **kwargs: joined_dfs.append(salted_join(*args, **kwargs))
        or joined_dfs[-1],
    )
    model = train_language_model(
        documents([(1, "usual usual rare")]), own_units=1, listed_tokens=1, averagings=1
    )
    scores_df = score_documents(
        documents([(doc_id, "rare " * 2000) for doc_id in range(100)]), model
    )
    assert count_rows(scores_df, "n_tokens", "n_known") == Counter({(2001, 2001): 100})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_partition_counts = count_rows(
            joined_dfs[0].select("token", F.spark_partition_id())
        )
    assert (
        token_partition_counts.total() == 200
        and max(token_partition_counts.values()) < 40
    )


def test_report_on_empty_input(spark, corpus):
    assert language_model_scores(spark, corpus([])).isEmpty()


def test_training_and_scoring_on_empty_input(documents):
    model = train_language_model(documents([]))
    (row,) = score_documents(documents([(1, "all unknown")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
    assert score_documents(documents([]), model).isEmpty()

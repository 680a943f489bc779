import math
from collections import Counter
from collections.abc import Callable
from itertools import product

import numpy as np
import pytest

from rackledger.llm import language_id
from rackledger.llm.kneser_ney import CharacterModel, compute_probabilities
from rackledger.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_identifier,
)
from rackledger.llm.queries import language_report
from rackledger.llm.text import to_code_points
from tests.llm.support import count_rows, make_random_text, read_sample_rows

# Two synthetic languages with disjoint alphabets.
LETTERS = {"aa": "aeklmnt", "bb": "oubdgrz"}
LABELLED_DOCS = [
    (n, make_random_text(n, 120, LETTERS[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 40)
]


def encode_ngrams(*texts: str) -> np.ndarray:
    return to_code_points("".join(texts)).reshape(len(texts), -1)


def reference_ngrams(text: str) -> list[str]:
    padded = f"   {text} "
    return [padded[i : i + 4] for i in range(len(text) + 1)]


def reference_model(texts: list[str]) -> Callable[[str], float]:
    """Build an interpolated Kneser-Ney model using the textbook recursion."""

    def build_model(counts: Counter) -> Callable[[str], float]:
        if "" in counts:
            return lambda ngram: 1 / language_id._alphabet_size()
        lower_order_model = build_model(Counter(ngram[1:] for ngram in counts))
        count_of_counts = Counter(counts.values())
        discount = (
            count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            if count_of_counts[1] and count_of_counts[2]
            else 0.75
        )
        distinct_successors = Counter(ngram[:-1] for ngram in counts)
        context_totals = Counter(ngram[:-1] for ngram in counts.elements())

        def probability(ngram: str) -> float:
            lower_order_prob = lower_order_model(ngram[1:])
            total = context_totals[ngram[:-1]]
            smoothed_count = (
                max(counts[ngram] - discount, 0)
                + discount * distinct_successors[ngram[:-1]] * lower_order_prob
            )
            return smoothed_count / total if total else lower_order_prob

        return probability

    return build_model(
        Counter(ngram for text in texts for ngram in reference_ngrams(text))
    )


def test_bigram_model_matches_hand_computed_probabilities():
    model = CharacterModel.estimate(
        encode_ngrams("ab", "ac", "bc"), np.array([2, 1, 1])
    )
    # The bigram discount is 2 / 4. "b" has continuation count 1 and "c" has 2, so the unigram discount is 1 / 3.
    prob_b = (1 - 1 / 3) / 3 + 2 / 9 / 4
    prob_unseen = 2 / 9 / 4
    (probabilities,) = compute_probabilities(
        [model], encode_ngrams("ab", "ad", "db"), alphabet_size=4
    )
    assert probabilities == pytest.approx(
        [1.5 / 3 + prob_b / 3, prob_unseen / 3, prob_b]
    )


def test_probabilities_sum_to_one_for_every_context():
    text = make_random_text(1, 60, "abc")
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = CharacterModel.estimate(
        encode_ngrams(*counts), np.array(list(counts.values()))
    )
    (probabilities,) = compute_probabilities(
        [model],
        encode_ngrams(*map("".join, product("abcd ", repeat=3))),
        alphabet_size=5,
    )
    assert probabilities.reshape(25, 5).sum(axis=1) == pytest.approx(np.ones(25))


def test_held_out_accuracy_on_sample(spark, sample):
    labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    report = language_report(spark, str(sample)).collect()
    held_out = [row for row in report if row.held_out and row.lang_pred != "und"]
    assert len(report) == len(labels) and all(0 <= row.score <= 1 for row in report)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, corpus):
    report = language_report(spark, corpus(LABELLED_DOCS)).collect()
    held_out_ids = {row.doc_id for row in report if row.held_out}
    relabelled = [
        (doc_id, text, "zz" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    assert held_out_ids and sorted(
        language_report(spark, corpus(relabelled)).collect()
    ) == sorted(report)


def test_edge_cases(documents):
    identifier = train_identifier(
        documents(
            [*LABELLED_DOCS, (90, None, "cc"), (91, "123", "cc"), (92, "xyz", None)]
        )
    )
    aa_text = make_random_text(100, 50, LETTERS["aa"])
    # Each case pairs an input row with its expected (lang_pred, rejected).
    cases = [
        ((1, aa_text, "bb"), ("aa", False)),
        ((2, aa_text.upper().replace(" ", "!! 42 "), None), ("aa", False)),
        *[((None, "burg", None), ("bb", False))] * 2,
        (
            (3, f"{aa_text} {make_random_text(101, 500_000, LETTERS['bb'])}", None),
            ("bb", False),
        ),
        (
            (
                4,
                f"{make_random_text(102, 5, LETTERS['aa'])} {make_random_text(103, 40, 'абвгдеж')}",
                "aa",
            ),
            ("aa", True),
        ),
        *(
            ((5, text, "aa"), ("und", True))
            for text in (None, "", " \n", "12 + 3 🙂", "́")
        ),
    ]
    input_df = documents([row for row, _ in cases])
    predictions_df = identify_languages(input_df, identifier)
    assert identifier.languages == ("aa", "bb")
    assert count_rows(predictions_df, "doc_id", "lang_pred", "rejected") == Counter(
        (row[0], *result) for row, result in cases
    )
    assert count_rows(
        predictions_df.where("doc_id = 5"), "score", "cross_entropy"
    ) == Counter({(0.0, None): 5})
    accepted_df = drop_rejected(input_df, identifier)
    assert accepted_df.schema == input_df.schema
    assert count_rows(accepted_df, "doc_id", "text", "lang") == Counter(
        row for row, (_, rejected) in cases if not rejected
    )


def test_breaks_ties_alphabetically_by_language(documents):
    df = documents([(1, "same words", "yy"), (2, "same words", "xx")])
    assert count_rows(
        identify_languages(df, train_identifier(df)), "lang_pred", "score"
    ) == Counter({("xx", 0.5): 2})


def test_limits_training_sample_and_rejects_oversized_model(documents):
    df = documents(LABELLED_DOCS)
    identifier = train_identifier(df, sample_documents=20)
    assert count_rows(
        identify_languages(df, identifier), "doc_id", "lang_pred"
    ) == Counter(row[::2] for row in LABELLED_DOCS)
    sampled_ngrams = sum(len(model.discounted[-1].keys) for model in identifier.models)
    with pytest.raises(ValueError, match="lower sample_documents"):
        train_identifier(df, max_ngrams=sampled_ngrams)


def test_output_columns_and_calibrated_margin_match_reference(documents, monkeypatch):
    monkeypatch.setattr(language_id, "_MIN_MARGIN", 0)
    rows = [
        (n, make_random_text(n, 10 + n, LETTERS[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 50)
    ]
    df = documents(rows)
    identifier = train_identifier(df, false_rejection_rate=0.2)

    def fit_entropy_scorer(
        training_rows: list[tuple],
    ) -> Callable[[str], dict[str, float]]:
        models = {
            lang: reference_model([row[1] for row in training_rows if row[2] == lang])
            for lang in LETTERS
        }
        return lambda text: {
            lang: -np.log2([*map(models[lang], reference_ngrams(text))]).mean()
            for lang in models
        }

    calibration_ids = {
        row.doc_id
        for row in df.where("pmod(xxhash64(text, 'calibration'), 5) = 0").collect()
    }
    calibration_scorer = fit_entropy_scorer(
        [row for row in rows if row[0] not in calibration_ids]
    )
    final_scorer = fit_entropy_scorer(rows)
    calibration_cases = [
        (lang, calibration_scorer(text)[lang], text)
        for doc_id, text, lang in rows
        if doc_id in calibration_ids
    ]
    median_entropy = {
        lang: np.median(
            [entropy for label, entropy, _ in calibration_cases if label == lang]
        )
        for lang in LETTERS
    }

    def excess_entropy(lang: str, entropy: float, text: str) -> float:
        return (entropy - median_entropy[lang]) / math.sqrt(1 + 100 / (len(text) + 1))

    margin = sorted(excess_entropy(*case) for case in calibration_cases)[
        math.ceil(0.8 * (len(calibration_cases) - 1))
    ]
    assert identifier.margin == pytest.approx(margin, rel=1e-4)

    texts = [
        make_random_text(n, 1 + n % 20, letters)
        for n, letters in enumerate([*LETTERS.values(), "aekoub"] * 10, 1000)
    ]
    predictions = identify_languages(documents(enumerate(texts)), identifier).collect()
    for row in predictions:
        text, entropy_by_lang = texts[row.doc_id], final_scorer(texts[row.doc_id])
        min_entropy, best_lang = min(zip(entropy_by_lang.values(), entropy_by_lang))
        score = 1 / sum(
            2 ** ((min_entropy - entropy) * math.sqrt(len(text) + 1))
            for entropy in entropy_by_lang.values()
        )
        assert (row.lang_pred, row.rejected) == (
            best_lang,
            excess_entropy(best_lang, min_entropy, text) > margin,
        )
        assert (row.score, row.cross_entropy, row.n_characters) == pytest.approx(
            (score, min_entropy, len(text) + 1), 1e-4
        )
    assert len(predictions) == len(texts) and {row.rejected for row in predictions} == {
        True,
        False,
    }


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark, corpus):
    report_df = language_report(spark, corpus([(1, "words"), (None, "42")]))
    assert count_rows(report_df, "doc_id", "lang_pred", "score", "rejected") == Counter(
        [(1, "und", 0.0, False), (None, "und", 0.0, True)]
    )


def test_empty_input(spark, corpus):
    assert language_report(spark, corpus([])).isEmpty()

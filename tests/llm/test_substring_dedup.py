import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackledger.jobs import load_job_sql
from rackledger.llm.queries import repeated_passage_report
from rackledger.llm.rlz import ReferenceBlock
from rackledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    run_sql,
    sha256,
)
from tests.support import assert_same_rows

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=40)


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for pos in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[pos : pos + window]), doc_id)
    result = Counter()
    for doc_id, words in tokenized_docs:
        starts = [] if doc_id is None else range(len(words) - window + 1)
        removed = {
            pos + i
            for pos in starts
            if first_doc_ids[tuple(words[pos : pos + window])] < doc_id
            for i in range(window)
        }
        result[
            doc_id,
            len(words),
            len(removed),
            sha256(b" ".join(w for pos, w in enumerate(words) if pos not in removed)),
        ] += 1
    return result


def digests(deduplicated_df) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            sha256(b" ".join(row.text.encode().split())),
        )
        for row in deduplicated_df.collect()
    )


def test_factorization_is_greedy():
    reference = ReferenceBlock(b"a b c x b c d e".split())
    assert reference.factors(b"a b c d e new c x".split()) == [
        (0, 3),
        (3, 5),
        (5, 6),
        (6, 8),
    ]


def test_finds_window_spanning_two_short_factors():
    reference = ReferenceBlock(b"a b c x b c d e".split())
    assert reference.shared_windows(b"a b c d e".split(), 4).tolist() == [False, True]


@settings(database=None, deadline=None, max_examples=300)
@given(WORDS, WORDS, st.integers(2, 7))
def test_shared_windows_match_substring_search(reference, target, window):
    expected = [
        b"".join(target[pos : pos + window]) in b"".join(reference)
        for pos in range(len(target) - window + 1)
    ]
    assert ReferenceBlock(reference).shared_windows(target, window).tolist() == expected


def test_edge_case_rows(spark, corpus):
    passage = make_random_text(1, 50)
    short_passage = make_random_text(2, 49)
    long_text = make_random_text(3, 250_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{make_random_text(4, 30)} {passage} {short_passage}"),
        (
            21,
            f"{short_passage} {make_random_text(5, 9)}\n\n{passage.replace(' ', chr(9))}\r\nend",
        ),
        (22, passage.upper()),
        (23, f"{make_random_text(6, 60)} {make_random_text(6, 60)}"),
        *[(24, make_random_text(7, 80))] * 2,
        (24, make_random_text(7, 70)),
        *[(25, make_random_text(7, 55))] * 2,
        (None, passage),
        (None, make_random_text(8, 60)),
        (26, make_random_text(8, 60)),
        (-1, "spam " * 3000),
        (27, "spam " * 2500 + "eggs"),
        (28, long_text),
        (29, " ".join(long_text.split()[200_000:203_000])),
    ]
    expected = brute_force_dedup(rows, 50)
    assert count_rows(repeated_passage_report(spark, corpus(rows))) == expected
    assert {row[0]: row[2] for row in expected if row[2]} == {
        21: 50,
        25: 55,
        27: 2500,
        29: 3000,
    }


def test_densely_overlapping_texts_in_small_blocks(documents, as_if_large):
    # With a two-word vocabulary, nearly every anchor occurs in many blocks, so most windows need the second pass.
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("xy", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    assert digests(
        remove_repeated_passages(documents(rows), window=13, block_windows=7)
    ) == brute_force_dedup(rows, 13)


def test_preserves_whitespace_in_remaining_text(documents):
    deduplicated_df = remove_repeated_passages(
        documents([(1, "a b c d"), (2, "x\n\ny  a b\tc d z\nb c d")]), window=3
    )
    (row,) = deduplicated_df.where("doc_id = 2").collect()
    assert (row.text, row.spans) == ("x\n\ny  z\n", [(2, 6), (7, 10)])


def test_empty_input(spark, corpus):
    assert repeated_passage_report(spark, corpus([])).isEmpty()


def test_rejects_window_shorter_than_two_words(documents):
    with pytest.raises(ValueError, match="two words"):
        remove_repeated_passages(documents([]), window=1)


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(load_job_sql(repeated_passage_report), sample)
    assert_same_rows(repeated_passage_report(spark, str(sample)), expected)
    assert sum(expected["n_removed"].to_pylist()) > 0

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rackledger.llm import joins
from rackledger.llm.corpus import filter_by_keys, text_hash, exclude_by_keys
from rackledger.llm.exact_dedup import drop_exact_duplicates
from tests.llm.support import count_rows


@pytest.fixture
def leaky_sieve(monkeypatch, as_if_large):
    """Shrink the Bloom filter so that it produces false positives."""
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000, numPartitions=2)
    candidates, non_matches = joins.split_by_bloom_filter(
        df, F.xxhash64("id"), df.where("id < 5000").select(F.xxhash64("id"))
    )
    candidates, non_matches = (
        [row.id for row in split_df.collect()] for split_df in (candidates, non_matches)
    )
    assert sorted(candidates + non_matches) == list(range(20_000))
    assert min(non_matches) >= 5000 and len(candidates) < 5010


def test_key_filtering_is_exact_despite_bloom_false_positives(documents, leaky_sieve):
    matched_rows = [
        (None, None),
        *((doc_id, f"listed {doc_id}") for doc_id in range(30)),
    ]
    unmatched_rows = [
        (None, "no id"),
        (99, "listed 1"),
        *((doc_id, f"other {doc_id}") for doc_id in range(60)),
    ]
    input_df = documents(matched_rows + unmatched_rows)
    keys_df = documents(matched_rows).select("doc_id", text_hash())
    unmatched_df = exclude_by_keys(input_df, keys_df)
    assert unmatched_df.schema == input_df.schema and count_rows(
        unmatched_df, "doc_id", "text"
    ) == Counter(unmatched_rows)
    assert count_rows(filter_by_keys(input_df, keys_df), "doc_id", "text") == Counter(
        matched_rows
    )


def test_deduplication_is_exact_despite_bloom_false_positives(documents, leaky_sieve):
    unique_rows = [
        (None, "no id"),
        *((doc_id, f"text {doc_id}") for doc_id in range(90)),
    ]
    input_df = documents(
        unique_rows + [(-doc_id, f"text {doc_id}") for doc_id in range(30)]
    )
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.schema == input_df.schema and count_rows(
        deduped_df, "doc_id", "text"
    ) == Counter(unique_rows)

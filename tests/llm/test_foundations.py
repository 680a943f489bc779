import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rackledger.folders import exists
from rackledger.llm import text
from rackledger.llm.components import connected_components
from rackledger.llm.heaviest import top_k_by_weight
from rackledger.llm.staging import staged, run_staged_steps
from rackledger.llm.tasks import split_batch
from rackledger.session import get_scratch_root
from tests.llm.support import count_rows, make_random_text


@pytest.mark.parametrize("words", [0, 1, 6, 7, 8, 11, 12, 100])
def test_each_ngram_appears_in_exactly_one_block(monkeypatch, words):
    monkeypatch.setattr(text, "SLICE_BYTES", 16)
    content = make_random_text(1, words).encode()
    blocks = list(text.iter_word_blocks(content, 5, 2))
    all_words = content.split()
    assert [
        ngram for block in blocks for ngram in zip(block, block[1:], block[2:])
    ] == list(zip(all_words, all_words[1:], all_words[2:]))
    assert (
        max(map(len, blocks)) <= 7
        and b"".join(text.iter_text_slices(content)) == content
    )


def test_splits_batch_by_byte_size_without_losing_rows():
    batch = pa.record_batch(
        {"text": [b"x" * size for size in (10, 10, 500, 10, 0, 90, 10)]}
    )
    chunks = list(split_batch(batch, 100))
    assert pa.Table.from_batches(chunks) == pa.table(batch)
    assert all(sum(map(len, chunk["text"].to_pylist()[:-1])) <= 100 for chunk in chunks)


def test_staged_tables_are_written_under_scratch_root(spark):
    staged_df = staged(spark.range(3))
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_staged_steps_retain_only_input_and_final_result(spark):
    input_files = []

    def increment_ids(df):
        input_files.append(df.inputFiles()[0])
        return df.selectExpr("id + 1 AS id")

    assert count_rows(
        run_staged_steps(staged(spark.range(1)), [increment_ids] * 3)
    ) == Counter([(3,)])
    assert [exists(spark, path) for path in input_files] == [True, False, False]


@pytest.mark.parametrize("limit", [1, 7, 500])
def test_top_k_matches_full_sort(spark, limit):
    df = spark.range(200).withColumn("count", F.col("id") % 50 + 1000)
    expected = sorted(range(200), key=lambda row_id: (-(row_id % 50), row_id))[:limit]
    assert (
        top_k_by_weight(df, F.col("count"), limit, "id")["id"].to_pylist() == expected
    )


def test_connected_components_of_shuffled_path_star_and_cycle(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    star = [(150, leaf) for leaf in range(100, 130)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), *star, *cycle, (300, 300)], "node long, other long"
    )
    expected = (
        dict.fromkeys(path, -20)
        | dict.fromkeys([150, *range(100, 130)], 100)
        | {200: 200, 201: 200, 202: 200}
    )
    assert count_rows(connected_components(edges_df)) == Counter(expected.items())

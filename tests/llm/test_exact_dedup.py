import random
import re
from collections import Counter

from pyspark.sql import functions as F

from rackledger.jobs import load_job_sql
from rackledger.llm import exact_dedup
from rackledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from rackledger.llm.queries import exact_duplicate_report
from rackledger.llm.staging import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    run_sql,
    sha256,
)
from tests.support import assert_same_rows

LONG_TEXT = make_random_text(1, 300_000)
# Each case pairs an input row with its expected (keep_id, group_size, kept).
CASES = [
    ((1, "same"), (3, 4, False)),
    ((3, "same"), (3, 4, True)),
    ((3, "same"), (3, 4, False)),
    ((None, "same"), (3, 4, False)),
    ((3, "Same"), (3, 1, True)),
    ((4, "same "), (4, 1, True)),
    ((5, ""), (6, 2, False)),
    ((6, None), (6, 2, True)),
    ((None, "no id"), (None, 2, True)),
    ((None, "no id"), (None, 2, False)),
    ((-8, LONG_TEXT), (-7, 2, False)),
    ((-7, LONG_TEXT), (-7, 2, True)),
]
ROWS = [row for row, _ in CASES]


def test_edge_cases(spark, corpus):
    expected = Counter(
        (doc_id, *result, sha256(text or "")) for (doc_id, text), result in CASES
    )
    assert count_rows(exact_duplicate_report(spark, corpus(ROWS))) == expected


def test_hash_collisions_do_not_merge_distinct_texts(documents, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: (F.length(content) % 2).cast("string")
    )
    marked_df = mark_exact_duplicates(documents(ROWS)).drop("text_sha256")
    assert count_rows(marked_df) == Counter(
        (doc_id, *result) for (doc_id, _), result in CASES
    )


def test_deduplicates_hot_key_across_partitions(documents, as_if_large):
    rows = [
        (doc_id, "hot" if doc_id % 3 else f"text {doc_id}") for doc_id in range(600)
    ]
    marked_df = mark_exact_duplicates(documents(rows, files=8), salts=3)
    assert count_rows(
        marked_df.where("doc_id % 3 > 0"), "keep_id", "group_size", "kept"
    ) == Counter({(599, 400, False): 399, (599, 400, True): 1})
    assert marked_df.where("kept").count() == 201


def test_drop_duplicates_preserves_schema_and_retained_rows(documents):
    input_df = documents(ROWS)
    deduped_df = drop_exact_duplicates(input_df)
    assert (
        deduped_df.schema == input_df.schema
        and deduped_df.exceptAll(input_df).isEmpty()
    )
    assert count_rows(deduped_df, "doc_id", "text") == Counter(
        row for row, (_, _, is_kept) in CASES if is_kept
    )


def test_deduplicates_on_normalized_text(documents):
    deduped_df = drop_exact_duplicates(
        documents([(1, "Same"), (2, "same "), (3, "other")]), F.lower(F.trim("text"))
    )
    assert count_rows(deduped_df, "doc_id", "text") == Counter(
        [(2, "same "), (3, "other")]
    )


def test_plans_contain_no_python_udfs_or_rdds(documents, monkeypatch):
    step_dfs = []
    monkeypatch.setattr(
        exact_dedup, "staged", lambda df: step_dfs.append(df) or staged(df)
    )
    step_dfs.append(drop_exact_duplicates(documents(ROWS[:5])))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert len(step_dfs) > 1 and not re.search("Python|Pandas|Arrow|RDD", plans)


def test_empty_input(spark, corpus):
    assert exact_duplicate_report(spark, corpus([])).isEmpty()


def test_random_duplicates_match_reference_grouping(spark, corpus):
    rng = random.Random(5)
    texts = {
        doc_id: rng.choice(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(doc_id % 70, 3),
                make_random_text(doc_id, 3),
            ]
        )
        for doc_id in range(400)
    }
    expected = Counter()
    for doc_id, text in texts.items():
        duplicate_ids = [
            other_id for other_id in texts if (texts[other_id] or "") == (text or "")
        ]
        expected[
            doc_id,
            max(duplicate_ids),
            len(duplicate_ids),
            doc_id == max(duplicate_ids),
            sha256(text or ""),
        ] += 1
    assert count_rows(exact_duplicate_report(spark, corpus(texts.items()))) == expected


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(load_job_sql(exact_duplicate_report), sample)
    assert_same_rows(exact_duplicate_report(spark, str(sample)), expected)

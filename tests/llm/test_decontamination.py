import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from rackledger.llm.corpus import read_table
from rackledger.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
)
from rackledger.llm.queries import contamination_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    read_sample_rows,
    write_benchmark,
)

BENCHMARK_ITEM = make_random_text(1, 30)
SHORT_ITEM = make_random_text(2, 9)
# Synthetic benchmark question with no spaces between words.
UNSPACED_ITEM = "哪一条河流经过最多的国家？"


def tokens(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        "changed" if i in positions else word for i, word in enumerate(text.split())
    )


def slice_words(text: str, start: int, end: int) -> str:
    return " ".join(text.split()[start:end])


def test_overlaps_match_brute_force_window_comparison(spark, corpus, as_if_large):
    # A two-token vocabulary produces windows at every Hamming distance by chance.
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.choices("xy", k=rng.randint(1, 40))))
        for doc_id in range(60)
    ]
    items = [
        (length, " ".join(rng.choices("xy", k=length)))
        for length in (*range(1, 15), 30)
    ]
    items += [(31, items[-1][1]), (32, f"x {slice_words(items[-1][1], 3, 25)} y y")]
    rows.append((60, f"y {items[-1][1]}"))
    corpus_dir = corpus(rows)
    write_benchmark(corpus_dir, items)
    expected = Counter()
    for (doc_id, text), (item_id, item) in product(rows, items):
        length = min(13, len(tokens(item)))
        if len(tokens(text)) >= length:
            doc_windows, item_windows = (
                sliding_window_view(tokens(content), length) for content in (text, item)
            )
            min_mismatches = (
                (doc_windows[:, None] != item_windows).sum(axis=2).min(axis=1)
            )
            starts = np.flatnonzero(min_mismatches <= (length >= 7) + (length == 13))
            expected.update(
                (doc_id, item_id, start, length, min_mismatches[start])
                for start in starts
            )
    overlaps_df = find_benchmark_overlaps(
        read_table(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    assert count_rows(overlaps_df.drop("text_hash")) == expected
    assert {row[3:] for row in expected} >= {
        (1, 0),
        (6, 0),
        (7, 1),
        (12, 1),
        (13, 0),
        (13, 1),
        (13, 2),
    }


def test_edge_cases(spark, corpus):
    # Each case pairs an input row with its expected (overlap_tokens, item_ids).
    cases = [
        *((row, (0, [])) for row in enumerate(EDGE_CASE_TEXTS)),
        (
            (
                20,
                f"{make_random_text(3, 5)} {BENCHMARK_ITEM.upper().replace(' ', ', ')} {make_random_text(4, 5)}",
            ),
            (30, [1, 2]),
        ),
        ((21, replace_words(slice_words(BENCHMARK_ITEM, 5, 18), 4, 8)), (13, [1, 2])),
        ((22, replace_words(slice_words(BENCHMARK_ITEM, 5, 18), 3, 6, 9)), (0, [])),
        ((23, slice_words(BENCHMARK_ITEM, 0, 12)), (0, [])),
        ((24, f"before {SHORT_ITEM} after"), (9, [3])),
        (
            (
                25,
                f"{make_random_text(5, 9)} {replace_words(SHORT_ITEM, 8)} {make_random_text(6, 9)}",
            ),
            (9, [3]),
        ),
        (
            (
                25,
                f"{make_random_text(5, 9)} {replace_words(SHORT_ITEM, 0, 8)} {make_random_text(6, 9)}",
            ),
            (0, []),
        ),
        ((26, f"{make_random_text(7, 250_000)} {BENCHMARK_ITEM}"), (30, [1, 2])),
        ((27, make_random_text(8, 20)), (20, [])),
        *[((28, BENCHMARK_ITEM), (30, [1, 2]))] * 2,
        ((28, "the same id, but very short"), (2, [4])),
        ((29, f"请问{UNSPACED_ITEM}答案如下"), (12, [6])),
        ((30, UNSPACED_ITEM.replace("河", "江")), (12, [6])),
        ((31, UNSPACED_ITEM[::-1]), (0, [])),
        ((None, BENCHMARK_ITEM), (30, [1, 2])),
        ((None, make_random_text(9, 40)), (0, [])),
    ]
    corpus_dir = corpus([row for row, _ in cases])
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, SHORT_ITEM),
        (4, "very short"),
        (5, None),
        (None, make_random_text(8, 20)),
    ]
    write_benchmark(corpus_dir, [*items, (6, UNSPACED_ITEM)])
    report = Counter(
        (*row[:3], tuple(row.item_ids))
        for row in contamination_report(spark, corpus_dir).collect()
    )
    assert report == Counter(
        (doc_id, overlap_tokens > 0, overlap_tokens, tuple(item_ids))
        for (doc_id, _), (overlap_tokens, item_ids) in cases
    )

    documents_df = read_table(spark, corpus_dir)
    clean_df = drop_contaminated(
        documents_df, read_table(spark, corpus_dir, "benchmark")
    )
    assert clean_df.schema == documents_df.schema
    assert count_rows(clean_df, "doc_id", "text") == Counter(
        row for row, (overlap_tokens, _) in cases if not overlap_tokens
    )


def test_flags_only_contaminated_documents_in_sample(spark, sample):
    def extract_ngrams(text: str, n: int) -> set[tuple]:
        words = tokens(text)
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(text, n)
                for _, text in read_sample_rows(sample, "benchmark")
            )
        )
        return {
            doc_id
            for doc_id, text in read_sample_rows(sample)
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged_ids = {
        row.doc_id
        for row in contamination_report(spark, str(sample))
        .where("contaminated")
        .collect()
    }
    assert flagged_ids and find_overlapping_doc_ids(
        13
    ) <= flagged_ids <= find_overlapping_doc_ids(6)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_empty_corpus_or_benchmark(spark, corpus, rows, items):
    corpus_dir = corpus(rows)
    write_benchmark(corpus_dir, items)
    assert [
        row.contaminated for row in contamination_report(spark, corpus_dir).collect()
    ] == [False] * len(rows)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapRule(masks=("#######",))

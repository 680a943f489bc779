from collections import Counter

import corpus_pipeline
from rackledger.llm.corpus import read_table
from rackledger.llm.staging import staged
from tests.llm.support import count_rows, make_random_text, sha256, write_benchmark

BENCHMARK_ITEM = make_random_text(1, 30)
LONG_TEXT = make_random_text(2, 5000)
CLEAN_DOCS = [
    *((doc_id, make_random_text(doc_id, 400), "aa") for doc_id in range(100, 160)),
    (None, make_random_text(3, 250_000), None),
]
RETAINED_DOCS = [
    (11, make_random_text(4, 80), "aa"),
    (12, make_random_text(5, 80), "aa"),
    (20, LONG_TEXT, "aa"),
]
# Rows that each filter stage is expected to drop.
DROPPED_DOCS_BY_STAGE = {
    "language_id": [
        (1, None, "aa"),
        (2, "", None),
        (3, "12 + 3", "aa"),
        (4, make_random_text(6, 60, "абвгдеж"), None),
    ],
    "exact_dedup": [
        (10, make_random_text(4, 80), "aa"),
        (12, make_random_text(5, 80), "aa"),
    ],
    "simhash_near_dedup": [
        (21, f"{LONG_TEXT} more", "aa"),
        (22, LONG_TEXT.upper(), None),
    ],
    "benchmark_decontamination": [
        (30, f"{make_random_text(7, 50)} {BENCHMARK_ITEM}", "aa"),
        (None, f"{BENCHMARK_ITEM} {make_random_text(8, 50)}", "aa"),
    ],
}
ROWS = [
    *CLEAN_DOCS,
    *RETAINED_DOCS,
    *(row for rows in DROPPED_DOCS_BY_STAGE.values() for row in rows),
]


def test_each_filter_drops_expected_rows_and_preserves_the_rest(spark, corpus):
    corpus_dir = corpus(ROWS)
    write_benchmark(corpus_dir, [(1, BENCHMARK_ITEM)])
    documents_df = read_table(spark, corpus_dir)
    expected = Counter(ROWS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = staged(stage(spark, documents_df, corpus_dir))
        expected -= Counter(DROPPED_DOCS_BY_STAGE[name])
        assert documents_df.schema == read_table(spark, corpus_dir).schema
        assert count_rows(documents_df, "doc_id", "text", "lang") == expected, name


def test_end_to_end_run_tokenizes_retained_documents(spark, corpus, as_if_large):
    corpus_dir = corpus(ROWS)
    write_benchmark(corpus_dir, [(1, BENCHMARK_ITEM)])
    encoded = corpus_pipeline.run(spark, corpus_dir).collect()
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (doc_id, sha256(text)) for doc_id, text, _ in CLEAN_DOCS + RETAINED_DOCS
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)


def test_downstream_stages_handle_null_and_empty_texts(spark, corpus):
    rows = [(1, None), (2, ""), (3, " \n"), (4, LONG_TEXT)]
    corpus_dir = corpus(rows)
    write_benchmark(corpus_dir, [(1, BENCHMARK_ITEM), (2, None), (3, "")])
    results = {
        name: stage(spark, read_table(spark, corpus_dir), corpus_dir)
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    retained_ids_by_stage = {
        "exact_dedup": [2, 3, 4],
        "simhash_near_dedup": [1, 4],
        "benchmark_decontamination": [1, 2, 3, 4],
    }
    for name, doc_ids in retained_ids_by_stage.items():
        assert count_rows(results[name], "doc_id", "text") == Counter(
            row for row in rows if row[0] in doc_ids
        ), name
    encoded = count_rows(
        results["byte_bpe"].where("doc_id < 3"), "n_tokens", "decoded_sha256"
    )
    assert encoded == Counter({(0, sha256("")): 2})


def test_empty_corpus(spark, corpus):
    corpus_dir = corpus([])
    write_benchmark(corpus_dir, [])
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from rackledger.llm import sharding
from rackledger.llm.queries import shard_manifest
from rackledger.llm.sharding import assign_shards, write_shards
from rackledger.session import session_settings
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    read_sample_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_balanced(assignments: list, num_shards: int) -> None:
    target_size = sum(row.size for row in assignments) / num_shards
    max_doc_size = max(row.size for row in assignments)
    assert {row.shard for row in assignments} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            max_doc_size, 0.01 * target_size
        )


def test_shards_are_split_at_equal_target_sizes(spark, documents):
    sizes = [10, 10, 5, 15, 20, 3, 17]
    df = documents(
        [(doc_id, str(doc_id) * (size - 1)) for doc_id, size in enumerate(sizes)]
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assignments = sorted(
            assign_shards(df, 4).select("doc_id", "shard", "slot").collect()
        )
    assert [row[1:] for row in assignments] == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
    ]


def test_sample_shards_are_balanced_contiguous_and_colocate_duplicates(spark, sample):
    texts = dict(read_sample_rows(sample))
    with session_settings(spark, NO_COALESCE_CONF):
        assignments = (
            shard_manifest(spark, str(sample)).orderBy("shard", "slot").collect()
        )
    assert_balanced(assignments, 16)
    assert Counter(map(tuple, assignments)) == count_rows(
        shard_manifest(spark, str(sample))
    )
    groups = defaultdict(list)
    for row in assignments:
        groups[texts[row.doc_id]].append(row)
    first_ids = [rows[0].doc_id for rows in groups.values()]
    assert first_ids == sorted(first_ids)
    max_doc_size = max(row.size for row in assignments)
    assert all(
        rows[0].shard == rows[-1].shard
        for rows in groups.values()
        if len(rows) * rows[0].size <= max_doc_size
    )


def test_skewed_text_is_distributed_across_shards(spark, documents, as_if_large):
    df = documents(
        [
            (doc_id, "hot text" if doc_id % 2 else f"{doc_id:08}")
            for doc_id in range(400)
        ]
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assert_balanced(assign_shards(df, 16).collect(), 16)


def test_edge_case_rows(spark, corpus):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        *[(9, "repeated")] * 3,
        (9, make_random_text(1, 300_000)),
    ]
    manifest = shard_manifest(spark, corpus(rows))
    assert_balanced(manifest.collect(), 16)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert count_rows(
        manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents
    )


def test_written_shards_contain_full_documents_in_slot_order(
    spark, documents, tmp_path
):
    with session_settings(spark, NO_COALESCE_CONF):
        write_shards(
            documents([(doc_id, f"{doc_id:03}") for doc_id in range(40)]),
            str(tmp_path / "shards"),
            2,
        )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [(row["slot"], row["document"]["doc_id"]) for row in written_rows] == list(
        enumerate(range(20, 40))
    )
    assert list(written_rows[0]["document"]) == [
        "doc_id",
        "text",
        "lang",
        *CLASHING_COLUMNS,
    ]


def test_heavily_duplicated_row_is_distributed_across_tasks(
    spark, documents, tmp_path, monkeypatch
):
    captured_dfs = []
    original_range_starts = sharding._range_starts
    monkeypatch.setattr(
        sharding,
        "_range_starts",
        lambda rows: captured_dfs.append(rows) or original_range_starts(rows),
    )
    df = documents(
        [(None, "hot")] * 300 + [(doc_id, f"{doc_id:03}") for doc_id in range(100)]
    )
    with session_settings(spark, NO_COALESCE_CONF):
        write_shards(df, str(tmp_path / "shards"), 4)
    assert max(count_rows(captured_dfs[0], "range").values()) < 100
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert count_rows(written_df, "shard", "slot") == Counter(
        (shard, slot) for shard in range(4) for slot in range(100)
    )
    assert count_rows(written_df, "document.*") == count_rows(df)


def test_assignments_match_running_sum_reference(spark, sample):
    groups = defaultdict(list)
    for doc_id, text in sorted(read_sample_rows(sample)):
        groups[text.encode()].append(doc_id)
    total_size = sum((len(text) + 1) * len(ids) for text, ids in groups.items())
    max_doc_size = max(map(len, groups)) + 1
    expected = Counter()
    next_slot = Counter()
    offset = 0
    for text, ids in groups.items():
        size = len(text) + 1
        for unit in (
            [ids]
            if size * len(ids) <= max(max_doc_size, total_size / 1600)
            else [[doc_id] for doc_id in ids]
        ):
            shard = (2 * offset + size * len(unit)) * 16 // (2 * total_size)
            for doc_id in unit:
                expected[
                    doc_id,
                    size,
                    zlib.crc32(text),
                    "bytes",
                    shard,
                    next_slot[shard],
                    None,
                ] += 1
                next_slot[shard] += 1
                offset += size
    assert count_rows(shard_manifest(spark, str(sample))) == expected


def test_empty_input(spark, corpus, documents, tmp_path):
    assert shard_manifest(spark, corpus([])).isEmpty()
    write_shards(documents([]), str(tmp_path / "shards"), 2)
    assert not list((tmp_path / "shards").glob("shard=*"))

import random
from collections import Counter
from itertools import combinations

import xxhash

from rackledger.llm.queries import near_duplicate_report
from rackledger.llm.simhash import find_near_duplicate_links, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    read_sample_rows,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def reachable(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if target not in components[source]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_groups(fingerprints: set[int]) -> dict[int, frozenset]:
    return reachable(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= 3
        ),
    )


def brute_force_clusters(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = find_near_duplicate_groups({value for _, value in fingerprints})
    return Counter(
        (
            doc_id,
            f"{value:016x}",
            min(
                (i for i, v in fingerprints if i is not None and v in groups[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


def test_sample_with_edited_copies_matches_brute_force(spark, corpus, sample):
    rows = read_sample_rows(sample)
    rows += [(-1 - doc_id, f"{text} edited") for doc_id, text in rows[:300]]
    expected = brute_force_clusters(rows)
    assert count_rows(near_duplicate_report(spark, corpus(rows))) == expected
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


def test_edge_case_rows(spark, corpus, as_if_large):
    text = make_random_text(1, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + number, f"{text} {number}") for number in range(8)),
        (30, text.upper().replace(" ", "\n")),
        *[(31, "repeated row")] * 2,
        (31, "the same id with another text"),
        (None, text),
        (None, "without an id"),
        (32, make_random_text(2, 70_000)),
    ]
    assert count_rows(
        near_duplicate_report(spark, corpus(rows))
    ) == brute_force_clusters(rows)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [*rng.sample(range(63), 19), 63]
    bit_flips = [rng.sample(flippable_bits, rng.randint(0, 7)) for _ in range(150)]
    fingerprints = {
        (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected = find_near_duplicate_groups(fingerprints)
    assert (
        reachable(
            fingerprints, find_near_duplicate_links(nodes_df, bucket_size=16).collect()
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_keeps_exactly_one_row_per_cluster(documents):
    text = make_random_text(1, 5000)
    other_text = make_random_text(2, 5000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, " "),
        (10, other_text),
        (10, other_text),
    ]
    df = documents(
        [*rows, (10, "own text"), (None, "no id here"), (None, "No id HERE")]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.schema == df.schema
    assert count_rows(deduplicated_df, "doc_id") == Counter(
        {(3,): 1, (7,): 1, (10,): 2, (None,): 1}
    )


def test_empty_input(spark, corpus):
    assert near_duplicate_report(spark, corpus([])).isEmpty()

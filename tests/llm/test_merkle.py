import hashlib
from collections import Counter
from functools import reduce
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rackledger.llm import midstates
from rackledger.llm.corpus import read_table
from rackledger.llm.merkle import (
    TreeLayout,
    Manifest,
    audit_documents,
    build_manifest,
    compare_manifests,
    verify_documents,
)
from rackledger.llm.queries import manifest_audit
from tests.builders import frame
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    read_sample_rows,
    sha256,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def table(spark, rows):
    documents_df = frame(
        spark,
        "doc_id long, source string, lang string, n_chars long, text string",
        rows,
    )
    return documents_df.withColumns(
        {
            name: F.lit(name)
            for name in (*CLASHING_COLUMNS, "group", "leaf", "tree", "row_no")
        }
    )


def reference_leaf_hash(row: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each node's proof: its (left, right) siblings at every level."""
    proofs, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for position, proof in enumerate(proofs):
            group_index, slot = divmod(position // width, arity)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:slot]),
                    "".join(sibling_groups[group_index][slot + 1 :]),
                )
            )
        nodes, width = [
            sha256("".join(group)) for group in sibling_groups
        ], width * arity
    return nodes[0], proofs


def reference_audit(
    rows: list[tuple], transform=lambda row: row, arity: int = 2
) -> Counter:
    """Return the expected ``manifest_audit`` result for a copy with ``transform`` applied to each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            reference_leaf_hash(row),
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        reference_tree([reference_leaf_hash(row) for row in members], arity)
        for members in groups
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    audit = Counter()
    for members, (subroot, leaf_proofs), subroot_proof in zip(
        groups, trees, subroot_proofs
    ):
        for row, leaf_proof in zip(members, leaf_proofs):
            computed_root = reduce(
                lambda node, siblings: sha256(node.join(siblings)),
                leaf_proof + subroot_proof,
                reference_leaf_hash(transform(row)),
            )
            proof_hash = sha256(
                "".join(left + right for left, right in leaf_proof + subroot_proof)
            )
            audit[
                row[0],
                reference_leaf_hash(row),
                subroot,
                root,
                proof_hash,
                computed_root,
                computed_root == root,
            ] += 1
    return audit


def test_digest_resumes_from_cached_midstate_without_rehashing_left_siblings():
    children = [sha256(str(i)) for i in range(4)]
    parent = midstates.ParentNode(children)
    parent.children[:2] = None, None
    for replacement in (children[2], sha256("other"), children[2]):
        expected = hashlib.sha256(
            "".join([*children[:2], replacement, children[3]]).encode()
        ).hexdigest()
        assert parent.digest_with(2, replacement) == expected
    assert parent.digest == expected


def test_sample_audit_matches_reference_and_only_modified_rows_fail(spark, sample):
    def modify_row(row: tuple) -> tuple:
        return (*row[:4], f"{row[4]}!") if row[0] % 9 == 0 else row

    documents_df = read_table(spark, str(sample))
    modified_df = documents_df.withColumn(
        "text", F.expr("IF(doc_id % 9 = 0, text || '!', text)")
    )
    audit = count_rows(manifest_audit(documents_df, modified_df))
    assert audit == reference_audit(
        read_sample_rows(sample, "documents", *FIELDS), modify_row
    )
    assert all(row[-1] == (row[0] % 9 != 0) for row in audit)


@pytest.mark.parametrize(("arity", "block_levels"), [(2, 2), (3, 1)])
def test_small_multi_tier_trees_match_reference(
    spark, as_if_large, arity, block_levels
):
    rows = [
        (100 * size - n, "s", f"l{size}", n, "text")
        for size in (*range(1, 11), 16, 17, 65)
        for n in range(size)
    ]
    documents_df = table(spark, rows)
    audit_df = audit_documents(
        documents_df,
        build_manifest(
            documents_df, TreeLayout(arity=arity, block_levels=block_levels)
        ),
    )
    hashed_proofs_df = audit_df.withColumn(
        "proof", F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256)
    )
    assert count_rows(hashed_proofs_df) == reference_audit(rows, arity=arity)


def test_edge_cases(spark):
    rows = [
        (doc_id, "web", "en", 0, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (-doc_id, "", lang, -1, "-")
        for doc_id, lang in enumerate([None, "", "Z", "é", "\uffff", "🙂"], 1)
    ]
    rows += [
        (None,) * 5,
        (None, "web", "en", 1, "no id"),
        (10, None, "en", None, make_random_text(1, 300_000)),
    ]
    rows += [
        *[(9, "web", "en", 3, "repeated")] * 3,
        (9, "web", "en", 3, "the same id"),
        (9, "web", "de", 3, "again"),
    ]
    assert count_rows(
        manifest_audit(table(spark, rows), table(spark, rows[::-1]))
    ) == reference_audit(rows)


def test_root_of_single_leaf_tree_equals_leaf_hash(spark):
    documents_df = table(spark, [(7, None, "en", 2, "é!")])
    leaf = sha256("1:7-2:en1:23:é!")
    assert count_rows(manifest_audit(documents_df, documents_df)) == Counter(
        [(7, leaf, leaf, leaf, sha256(""), leaf, True)]
    )


def test_persisted_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(doc_id, "web", "en", 1, str(doc_id)) for doc_id in range(5)]
    build_manifest(table(spark, rows), TreeLayout(arity=3, block_levels=4)).write(
        str(tmp_path / "manifest")
    )
    manifest = Manifest.read(spark, str(tmp_path / "manifest"))
    modified_rows = [
        rows[0],
        (1, "web", "de", 1, "1"),
        rows[3],
        rows[4],
        rows[4],
        (8, "web", "en", 1, "8"),
    ]
    audit = audit_documents(table(spark, modified_rows), manifest).collect()
    actual = Counter(
        (row.doc_id, row.leaf is not None, row.folded_root is not None, row.verified)
        for row in audit
    )
    expected_failures = [
        (1, True, True, False),
        (2, True, False, False),
        (4, False, False, False),
        (8, False, False, False),
    ]
    assert actual == Counter(
        [*expected_failures, *((doc_id, True, True, True) for doc_id in (0, 3, 4))]
    )

    def compute_parent_hash(node: str, step) -> str:
        return sha256(
            "".join([*step.siblings[: step.slot], node, *step.siblings[step.slot :]])
        )

    assert {
        reduce(compute_parent_hash, row.proof, row.leaf) for row in audit if row.leaf
    } == {manifest.root()}


def test_verifies_shard_using_only_proofs_and_root(spark):
    # The forged row and invalid proofs are synthetic test data.
    forged_row = (99, "web", "en", 1, "never published")
    embedded_hash_row = (7, "web", "en", 1, reference_leaf_hash(forged_row))
    duplicate_row = (8, None, None, None, "")
    rows = [
        *((doc_id, "web", "de", 1, "text") for doc_id in range(5)),
        (None,) * 5,
        embedded_hash_row,
        duplicate_row,
        duplicate_row,
    ]
    audit_df = audit_documents(
        table(spark, rows), build_manifest(table(spark, rows))
    ).select("leaf", "proof", "root")
    valid_claims = audit_df.collect()
    root = valid_claims[0].root
    valid_proof = next(
        row.proof
        for row in valid_claims
        if row.leaf == reference_leaf_hash(embedded_hash_row)
    )
    forged_proofs = [
        [(1, ["1:73:web2:en1:164:"]), *valid_proof],
        valid_proof,
        [],
        None,
        [None],
        [(None, [])],
        [(0, None)],
        [(0, [None])],
    ]
    out_of_range_proof = [
        (step.slot + (step.slot == len(step.siblings)), step.siblings)
        for step in valid_proof
    ]
    invalid_claims = [
        (reference_leaf_hash(embedded_hash_row), out_of_range_proof),
        (None, []),
        *((reference_leaf_hash(forged_row), proof) for proof in forged_proofs),
    ]
    proofs_df = spark.createDataFrame(
        [*valid_claims, *valid_claims, *((*claim, root) for claim in invalid_claims)],
        audit_df.schema,
    )

    shard = Counter(
        [
            rows[0],
            (1, "web", "de", 2, "text"),
            (None,) * 5,
            forged_row,
            *[embedded_hash_row, duplicate_row] * 2,
        ]
    )
    expected = [
        (row[0], reference_leaf_hash(row), n, rows.count(row), n <= rows.count(row))
        for row, n in shard.items()
    ]
    assert count_rows(
        verify_documents(table(spark, list(shard.elements())), proofs_df, root)
    ) == Counter(expected)
    assert (
        verify_documents(table(spark, rows), proofs_df, sha256("another root"))
        .where("verified")
        .isEmpty()
    )
    assert verify_documents(table(spark, []), proofs_df, root).isEmpty()


def test_compare_manifests_reports_added_removed_and_changed_rows(spark, as_if_large):
    shared_rows = [
        (doc_id, "web", lang, 1, "text")
        for doc_id, lang in enumerate(["de", "de", None, "en"])
    ]
    old = [
        *shared_rows,
        (4, "web", "en", 1, "old"),
        (5, "web", "en", 1, "moves"),
        (6, "web", "fr", 1, "goes"),
        shared_rows[3],
    ]
    new = [
        *shared_rows,
        (4, "web", "en", 1, None),
        (5, "web", "cs", 1, "moves"),
        *[(None, "web", "en", 1, "no id")] * 2,
    ]
    old, new = (build_manifest(table(spark, rows)) for rows in (old, new))
    changes = [
        (3, 0, 1, "removed"),
        (4, 1, 1, "changed"),
        (5, 1, 1, "changed"),
        (6, 0, 1, "removed"),
    ]
    assert count_rows(compare_manifests(old, new)) == Counter(
        [*changes, (None, 2, 0, "added")]
    )
    assert compare_manifests(new, new).isEmpty()
    with pytest.raises(ValueError, match="different fields"):
        compare_manifests(
            old, Manifest(TreeLayout(fields=["text"]), new.leaves, new.blocks)
        )


def test_empty_input(spark):
    manifest = build_manifest(table(spark, []))
    assert (
        manifest.root() is None
        and audit_documents(table(spark, []), manifest).isEmpty()
    )
    assert compare_manifests(manifest, manifest).isEmpty()

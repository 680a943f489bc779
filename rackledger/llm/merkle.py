"""Merkle tree manifests for datasets: one root hash that commits to every row, and a short inclusion proof per row.

Each row is a leaf. Leaves are grouped, by language by default, and sorted by id within each group. Each chunk of
``arity`` consecutive nodes, including a shorter final chunk, is hashed into a parent until one node remains: the
group's *subroot*. The subroots, ordered by group with nulls first, are hashed into the *root* in the same way.

Trees are partitioned into *blocks* with a fixed number of levels. One task builds each block, and the block roots are
the nodes of the next tier. A task therefore holds at most one block at a time, regardless of group size or count.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.folders import read_text_file, write_text_atomic
from rackledger.llm import midstates
from rackledger.llm.corpus import document_id
from rackledger.llm.joins import lookup_join
from rackledger.llm.staging import staged
from rackledger.llm.tasks import flat_map_rows
from rackledger.operators.ordering import with_row_number

_PROOF_SCHEMA = "array<struct<slot: int, siblings: array<string>>>"
_BLOCK_KEY = ["tree", "block"]
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class TreeLayout:
    """The hashed fields and the tree shape. ``block_levels`` limits task size and does not affect any digest."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 2
    block_levels: int = 7

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1 or self.block_size > 2**16:
            raise ValueError(
                "a parent needs two children, and a block one level and at most 2 ** 16 nodes"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def leaf(self) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        texts = (F.col(name).cast("string") for name in self.fields)
        parts = (
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
            for text in texts
        )
        return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """The digests of a dataset, without any of its content.

    Attributes:
        leaves: One row per leaf, with its ``digest``, source ``row`` key, ``tree``, ``block`` and ``position``.
        blocks: One row per leaf block, with its ``height``, ``subroot``, ``root`` and the ``proof`` of the block root.
    """

    layout: TreeLayout
    leaves: DataFrame
    blocks: DataFrame

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty dataset."""
        first_row = self.blocks.select("root").first()
        return first_row and first_row.root

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. It becomes readable only once the write is complete."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.blocks.write.parquet(f"{folder}/blocks")
        write_text_atomic(
            self.leaves.sparkSession,
            f"{folder}/{_LAYOUT_FILE}",
            json.dumps(asdict(self.layout)),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load the manifest stored in ``folder``."""
        layout = TreeLayout(
            **json.loads(read_text_file(spark, f"{folder}/{_LAYOUT_FILE}"))
        )
        return cls(
            layout,
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/blocks"),
        )


def build_manifest(documents: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Hash every row once and build the Merkle tree over the digests. Document text is never shuffled.

    Null and empty fields hash differently, and long texts are hashed in full. Null ids sort first within their group.
    Rows that share an id are sorted by leaf digest, and each duplicate row gets its own leaf. Columns outside the
    layout are ignored. Empty input produces an empty manifest.
    """
    ranked = staged(
        with_row_number(_build_leaves(documents, layout), ["group", "row"], "rank")
    )
    group_stats = ranked.groupBy("group").agg(
        F.min("rank").alias("first"), F.count("*").alias("count")
    )
    groups = staged(with_row_number(group_stats, ["first"], "tree"))
    joined = lookup_join(ranked, groups, ["group"], spread="rank", counts=groups)
    leaves = _assign_blocks(
        joined.selectExpr("tree", "count", "rank - first AS position", "digest", "row"),
        layout,
    )

    block_proofs = staged(
        _build_proofs(
            _compute_block_roots(_collect_block_digests(leaves), layout), layout
        )
    )
    subroots = block_proofs.where("position = 0").selectExpr(
        "0L AS tree",
        f"{groups.count()}L AS count",
        "tree - 1 AS position",
        "top AS digest",
    )
    subroot_proofs = staged(
        _build_proofs(subroots, layout).selectExpr(
            "position + 1 AS tree", "top AS root", "proof AS rest"
        )
    )
    trees = staged(
        groups.select("tree", _block_height(layout)).join(subroot_proofs, "tree")
    )
    blocks = lookup_join(block_proofs, trees, ["tree"], spread="position").selectExpr(
        "tree",
        "position AS block",
        "height",
        "top AS subroot",
        "root",
        "concat(proof, rest) AS proof",
    )
    return Manifest(
        layout, leaves.select(*_BLOCK_KEY, "position", "digest", "row"), blocks
    )


def audit_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a copy of a dataset against its manifest, row by row.

    Returns each leaf's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` (the ``slot`` and ``siblings`` at each
    level, bottom-up). ``folded_root`` is the root recomputed from the proof and the copy's row with that id, and
    ``verified`` is true if it matches ``root``. A modified row therefore fails without affecting any other row.

    Rows missing from the copy have a null ``folded_root``, and rows missing from the manifest have only their id.
    Neither is verified. Duplicate rows and rows with a null or shared id are matched in leaf digest order.
    """
    presented = _build_leaves(documents, manifest.layout).selectExpr(
        "row", "digest AS presented"
    )
    joined = manifest.leaves.join(presented, "row", "left")
    members = F.sort_array(
        F.collect_list(F.struct("position", "digest", "presented", "row.doc_id"))
    )
    blocks = (
        joined.groupBy(_BLOCK_KEY)
        .agg(members.alias("members"))
        .join(manifest.blocks, _BLOCK_KEY)
    )
    recomputed = flat_map_rows(
        blocks.select(
            "members.doc_id",
            "members.digest",
            "members.presented",
            "height",
            "subroot",
            "root",
            "proof",
        ),
        partial(_audit_block, manifest.layout.arity),
        f"doc_id long, leaf string, subroot string, root string, proof {_PROOF_SCHEMA}, folded_root string",
    )
    unmatched = presented.join(manifest.leaves, "row", "left_anti").select("row.doc_id")
    audited = recomputed.unionByName(unmatched, allowMissingColumns=True)
    return audited.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))


def verify_documents(
    documents: DataFrame,
    proofs: DataFrame,
    root: str,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Verify any subset of a dataset, such as one shard, against the published ``root`` without the manifest.

    ``proofs`` holds the ``leaf`` and ``proof`` columns from ``audit_documents`` and may be untrusted: null, malformed,
    duplicate and invalid proofs are ignored. Returns each distinct row's ``doc_id``, ``leaf``, number of ``copies``,
    number of tree positions proven to contain it (``places``), and ``verified``, which is true if ``copies <= places``.
    Fields are hashed as in ``build_manifest``. Empty input produces no rows.
    """

    def verify_proof(
        leaf: str | None, proof: list[dict | None] | None
    ) -> Iterator[tuple]:
        if (
            slots := midstates.verify_proof_path(root, leaf, proof, layout.arity)
        ) is not None:
            yield leaf, slots

    positions = flat_map_rows(
        proofs.select("leaf", "proof"), verify_proof, "leaf string, slots array<int>"
    ).distinct()
    positions = positions.groupBy("leaf").agg(F.count("*").alias("places"))
    leaves = documents.select(document_id(), layout.leaf().alias("leaf"))
    leaves = leaves.groupBy(leaves.columns).agg(F.count("*").alias("copies"))
    counts = leaves.join(positions, "leaf", "left").select(
        *leaves.columns, F.zeroifnull("places").alias("places")
    )
    return counts.withColumn("verified", F.col("copies") <= F.col("places"))


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Diff two releases of a dataset using only their digests.

    Returns each ``doc_id`` whose rows differ, with ``rows_added``, ``rows_removed`` and a ``change`` of ``added``,
    ``removed``, or ``changed`` if both apply. Null ids are treated as one id, and every duplicate row is counted.
    Groups with the same subroot in both releases are skipped.
    """
    if list(old.layout.fields) != list(new.layout.fields):
        raise ValueError("the leaves of the two manifests cover different fields")

    def get_changed_tree_leaves(
        manifest: Manifest, other: Manifest, sign: int
    ) -> DataFrame:
        subroots, other_subroots = (
            side.blocks.where("block = 0").select("tree", "subroot")
            for side in (manifest, other)
        )
        changed_trees = staged(
            subroots.join(other_subroots, "subroot", "left_anti").select("tree")
        )
        leaves = lookup_join(
            manifest.leaves, changed_trees, ["tree"], "left_semi", spread="position"
        )
        return leaves.select("row.doc_id", "digest", F.lit(sign).alias("gain"))

    signed_leaves = get_changed_tree_leaves(new, old, 1).union(
        get_changed_tree_leaves(old, new, -1)
    )
    deltas = (
        signed_leaves.groupBy("doc_id", "digest")
        .agg(F.sum("gain").alias("gain"))
        .where("gain != 0")
    )
    totals = F.expr("sum(greatest(gain, 0)) AS rows_added"), F.expr(
        "sum(greatest(-gain, 0)) AS rows_removed"
    )
    change = (
        F.when(F.col("rows_removed") == 0, "added")
        .when(F.col("rows_added") == 0, "removed")
        .otherwise("changed")
    )
    return deltas.groupBy("doc_id").agg(*totals).withColumn("change", change)


def _build_leaves(documents: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return each row's ``group``, ``digest`` and ``row`` key: its id and its row number within that id."""
    group = F.struct(
        F.col(layout.group).cast("string").cast("binary").alias("name")
    ).alias("group")
    row_no = F.monotonically_increasing_id().alias("row_no")
    leaves = staged(
        documents.select(group, document_id(), layout.leaf().alias("digest"), row_no)
    )
    if leaves.groupBy("doc_id").count().where("count > 1").isEmpty():
        leaves = leaves.withColumn("copy_no", F.lit(1).cast("long"))
    else:
        leaves = with_row_number(
            leaves, ["digest", "row_no"], "copy_no", groups=["doc_id"]
        )
    return leaves.select("group", F.struct("doc_id", "copy_no").alias("row"), "digest")


def _build_proofs(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return each node's tree root (``top``) and inclusion ``proof``, keyed by ``tree`` and ``position``.

    Input nodes also need a ``digest`` and the ``count`` of nodes in their tree. Each recursive call moves up one tier.
    """
    nodes = staged(nodes)
    singletons = nodes.where("count = 1").selectExpr(
        "tree", "position", "digest AS top", f"array()::{_PROOF_SCHEMA} AS proof"
    )
    non_root_nodes = nodes.where("count > 1")
    if non_root_nodes.isEmpty():
        return singletons
    blocks = _collect_block_digests(_assign_blocks(non_root_nodes, layout))
    block_proofs = _build_proofs(
        _compute_block_roots(blocks, layout), layout
    ).withColumnRenamed("position", "block")

    def expand_proofs(
        tree: int,
        block: int,
        digests: list[str],
        height: int,
        root: str,
        proof: list[dict],
    ) -> Iterator[tuple]:
        for slot, path in enumerate(
            midstates.build_proof_paths(digests, layout.arity, height, proof)
        ):
            yield tree, block * layout.block_size + slot, root, midstates.proof(path)

    joined = blocks.join(block_proofs, _BLOCK_KEY).select(
        *_BLOCK_KEY, "digests", "height", "top", "proof"
    )
    return singletons.union(
        flat_map_rows(
            joined,
            expand_proofs,
            f"tree long, position long, top string, proof {_PROOF_SCHEMA}",
        )
    )


def _assign_blocks(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    return nodes.select(
        "*", F.expr(f"position DIV {layout.block_size} AS block"), _block_height(layout)
    )


def _block_height(layout: TreeLayout) -> Column:
    """Return the block height for a tree of ``count`` nodes: the number of block levels with more than one node."""
    has_multiple_nodes = (
        F.col("count") > layout.arity**level for level in range(layout.block_levels)
    )
    return sum(condition.cast("int") for condition in has_multiple_nodes).alias(
        "height"
    )


def _collect_block_digests(nodes: DataFrame) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("position", "digest")))
    return nodes.groupBy(*_BLOCK_KEY, "count", "height").agg(
        members["digest"].alias("digests")
    )


def _compute_block_roots(blocks: DataFrame, layout: TreeLayout) -> DataFrame:
    """Compute the root of each block. These roots are the nodes of the next tier."""

    def compute_root(
        tree: int, block: int, count: int, height: int, digests: list[str]
    ) -> Iterator[tuple]:
        yield tree, -(-count // layout.block_size), block, midstates.build_subtree(
            digests, layout.arity, height
        )[0]

    return flat_map_rows(
        blocks, compute_root, "tree long, count long, position long, digest string"
    )


def _audit_block(
    arity: int,
    doc_ids: list[int | None],
    leaves: list[str],
    presented: list[str | None],
    height: int,
    subroot: str,
    root: str,
    proof: list[dict],
) -> Iterator[tuple]:
    for doc_id, leaf, digest, path in zip(
        doc_ids,
        leaves,
        presented,
        midstates.build_proof_paths(leaves, arity, height, proof),
    ):
        yield doc_id, leaf, subroot, root, midstates.proof(
            path
        ), digest and midstates.recompute_root(digest, path)

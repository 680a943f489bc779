"""A small SHA-256 Merkle tree whose parents cache the hash midstate before each child. Digests are lowercase hex."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

_DIGEST_PATTERN = re.compile("[0-9a-f]{64}")


class ParentNode:
    """The hash of a sequence of child digests, with cached midstates so that hashing can resume from any child."""

    def __init__(self, children: Sequence[str]):
        self.children = list(children)
        self._midstates = []
        state = hashlib.sha256()
        for child in children:
            self._midstates.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def digest_with(self, slot: int, replacement: str) -> str:
        """Return the digest with ``replacement`` as the child at ``slot``, without rehashing earlier children."""
        state = self._midstates[slot].copy()
        state.update("".join([replacement, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()


class ProofStep(NamedTuple):
    """One level of a Merkle proof: a node's ``parent``, its child index (``slot``) and its ``siblings``."""

    parent: ParentNode
    slot: int
    siblings: list[str]


def build_subtree(
    nodes: Sequence[str], arity: int, height: int
) -> tuple[str, list[list[ParentNode]]]:
    """Return the root digest of at most ``arity ** height`` nodes, and the parent nodes at each level, bottom-up."""
    levels = []
    for _ in range(height):
        levels.append(
            [
                ParentNode(nodes[start : start + arity])
                for start in range(0, len(nodes), arity)
            ]
        )
        nodes = [parent.digest for parent in levels[-1]]
    (root,) = nodes
    return root, levels


def build_proof_paths(
    nodes: Sequence[str], arity: int, height: int, subtree_proof: Iterable[dict]
) -> list[list[ProofStep]]:
    """Return each node's proof path: up to the root from ``build_subtree``, then along ``subtree_proof``."""
    digest, levels = build_subtree(nodes, arity, height)
    upper_path = []
    for slot, siblings in (
        (level["slot"], level["siblings"]) for level in subtree_proof
    ):
        upper_path.append(
            ProofStep(
                ParentNode([*siblings[:slot], digest, *siblings[slot:]]), slot, siblings
            )
        )
        digest = upper_path[-1].parent.digest
    paths = [upper_path]
    for level in reversed(levels):
        paths = [
            [step, *path]
            for parent, path in zip(level, paths)
            for step in _build_proof_steps(parent)
        ]
    return paths


def recompute_root(digest: str, path: Iterable[ProofStep]) -> str:
    """Recompute the root with the node at the start of ``path`` replaced by ``digest``."""
    for step in path:
        digest = step.parent.digest_with(step.slot, digest)
    return digest


def proof(path: Iterable[ProofStep]) -> list[tuple[int, list[str]]]:
    """Convert a proof path to one (slot, siblings) pair per level."""
    return [(step.slot, step.siblings) for step in path]


def verify_proof_path(
    root: str, leaf: str | None, levels: Sequence[dict | None] | None, arity: int
) -> list[int] | None:
    """Verify an untrusted proof from ``leaf`` to ``root``. Return its slots if it is valid, otherwise None."""
    if (
        not _is_digest(leaf)
        or levels is None
        or not all(_is_valid_level(level, arity) for level in levels)
    ):
        return None
    (path,) = build_proof_paths([leaf], arity, 0, levels)
    return [step.slot for step in path] if recompute_root(leaf, path) == root else None


def _is_valid_level(level: dict | None, arity: int) -> bool:
    if level is None or level["siblings"] is None or len(level["siblings"]) >= arity:
        return False
    # If siblings could be arbitrary text, any digest quoted in a document would verify as a child of its leaf.
    return level["slot"] in range(len(level["siblings"]) + 1) and all(
        map(_is_digest, level["siblings"])
    )


def _is_digest(text: str | None) -> bool:
    return text is not None and _DIGEST_PATTERN.fullmatch(text) is not None


def _build_proof_steps(parent: ParentNode) -> list[ProofStep]:
    children = parent.children
    return [
        ProofStep(parent, slot, children[:slot] + children[slot + 1 :])
        for slot in range(len(children))
    ]

import json
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rackledger.llm.alignment import _BatchAlignment, align_documents, count_links
from rackledger.llm.pointer_jumping import find_overlap_groups
from rackledger.llm.queries import alignment_report
from rackledger.llm.tokenizer_files import ByteLevelTokenizer, PieceTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    read_sample_rows,
    sha256,
)

TEXT_FRAGMENTS = [
    *" \n\t'.é中🙂\u00a0\u2003\u3000\x85\x1c\x00\ufeff\ufffd",
    "  ",
    "'s",
    "the",
    "Words",
    "12",
    "<s>",
    "<0x41>",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<unk>", " " * 20]
Groups = list[tuple[list[int], list[int]]]


@pytest.fixture(scope="module")
def plain_groups(tokenizer_dir):
    """Return a reference aligner that encodes a whole text with both libraries and splits at shared byte offsets."""
    tokenizer_a = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> Groups:
        if not text:
            return []
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        pieces = [
            piece_to_bytes(tokenizer_b.id_to_piece(token_id)) for token_id in b_ids
        ]
        if b"".join(pieces) != f" {text}".encode():
            return []
        # Tokenizer A's tokens have one character per byte, so their string length is their byte length.
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, tokens)), 1)}
            for tokens in (a_encoding.tokens, pieces)
        )
        a_ids = a_encoding.ids
        boundaries = [
            (0, 0),
            *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
        ]
        return [
            (a_ids[a0:a1], b_ids[b0:b1]) for (a0, b0), (a1, b1) in pairwise(boundaries)
        ]

    return align_text


@pytest.fixture(scope="module")
def tokenizers(tokenizer_dir):
    a_content, b_content = (
        (tokenizer_dir / name).read_bytes()
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    return ByteLevelTokenizer(a_content), PieceTokenizer(b_content)


def serialize_groups(groups: Groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_report(rows: list[tuple], plain_groups) -> Counter:
    aligned = [(doc_id, plain_groups(text)) for doc_id, text in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    report = Counter()
    for doc_id, groups in aligned:
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        links = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        link_stats = (
            len(links),
            sum(count == max_count for count, max_count in links),
            sum(count for count, _ in links),
        )
        report[
            doc_id,
            *token_counts,
            len(groups),
            *link_stats,
            sha256(serialize_groups(groups)) if groups else "",
        ] += 1
    return report


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_group_label_equals_number_of_preceding_shared_boundaries(
    a_boundaries, b_boundaries
):
    a_ends, b_ends = (
        np.array(sorted({*boundaries, 61}))
        for boundaries in (a_boundaries, b_boundaries)
    )
    groups = find_overlap_groups(a_ends, b_ends)
    shared_ends = sorted({*(a_boundaries & b_boundaries), 61})
    for labels, ends, last_indices in (
        (groups.of_a, a_ends, groups.last_a),
        (groups.of_b, b_ends, groups.last_b),
    ):
        assert labels.tolist() == [
            sum(boundary < end for boundary in shared_ends) for end in ends
        ]
        assert ends[last_indices].tolist() == shared_ends


def test_million_staggered_tokens_form_single_group():
    groups = find_overlap_groups(
        np.arange(2, 10**6 + 1, 2), np.append(np.arange(1, 10**6, 2), 10**6)
    )
    assert not groups.of_a.any() and not groups.of_b.any() and len(groups.last_a) == 1


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(
    tokenizers, plain_groups, texts
):
    actual = _BatchAlignment([text.encode() for text in texts], *tokenizers).groups
    assert actual.to_pylist() == [
        serialize_groups(plain_groups(text)) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "▁"]), max_size=12).map("".join),
        min_size=1,
    )
)
def test_group_byte_spans_match_token_bytes_of_both_tokenizers(
    tokenizers, plain_groups, texts
):
    byte_sizes = _BatchAlignment(
        [text.encode() for text in texts], *tokenizers
    ).byte_sizes
    for text, sizes in zip(texts, byte_sizes.to_pylist(), strict=True):
        spans = [
            f" {text}".encode()[start:end]
            for start, end in pairwise(accumulate(sizes, initial=0))
        ]
        for span, group in zip(spans, plain_groups(text), strict=True):
            assert {
                b"".join(tokenizer.token_bytes.take(ids).to_pylist())
                for tokenizer, ids in zip(tokenizers, group)
            } == {span}


def test_respects_merge_order_that_differs_from_token_id_order(tokenizers):
    original_tokenizer = tokenizers[0]
    definition = json.loads(tokenizers[0].content)
    definition["model"]["merges"].reverse()
    content = json.dumps(definition)
    words = make_random_text(1, 200).split()
    reference_tokenizer = Tokenizer.from_str(content)
    expected = [reference_tokenizer.encode(f" {word}").ids for word in words]
    assert (
        ByteLevelTokenizer(content.encode()).encode(words).to_pylist()
        == expected
        != original_tokenizer.encode(words).to_pylist()
    )
    assert original_tokenizer._rank_encoder is not None


def test_report_matches_reference_on_sample_data(spark, sample, plain_groups):
    assert count_rows(alignment_report(spark, str(sample))) == reference_report(
        read_sample_rows(sample), plain_groups
    )


def test_report_matches_reference_on_edge_cases(
    spark, corpus, plain_groups, as_if_large
):
    long_word = "".join(random.Random(1).choices("abcdé中", k=30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "a repeated row")] * 2,
        (20, "the same id"),
        (None, "no id"),
        (21, " "),
    ]
    rows += [
        (22, "the mark ▁ reads back as a space"),
        (23, make_random_text(1, 150_000, "abcde")),
        (24, long_word),
    ]
    report = count_rows(alignment_report(spark, corpus(rows)))
    assert report == reference_report(rows, plain_groups)
    assert {row[0] for row in report if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {0, 1, 22}


def test_groups_can_be_reconstructed_from_ids_and_sizes(documents, plain_groups):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "one ▁", "Tokenizers disagree about 2024."])
    )
    for row in align_documents(documents(texts.items())).collect():
        ids_and_sizes = ((row.a_ids, row.a_sizes), (row.b_ids, row.b_sizes))
        grouped_ids = (
            [ids[start:end] for start, end in pairwise(accumulate(sizes, initial=0))]
            for ids, sizes in ids_and_sizes
        )
        groups = plain_groups(texts[row.doc_id])
        assert list(zip(*grouped_ids, strict=True)) == groups
        assert (row.n_a, row.n_b) == (len(row.a_ids), len(row.b_ids))
        assert {link[:2]: link[2] for link in row.links} == Counter(
            (a[-1], b[-1]) for a, b in groups
        )


def test_count_links_marks_all_tied_pairs_as_best(spark):
    rows = [([(1, 7, 2), (2, 7, 1), (3, 7, 1)],), ([(2, 7, 1), (1, 8, 1)],)]
    aligned_df = spark.createDataFrame(
        rows, "links array<struct<a_id: int, b_id: int, count: int>>"
    )
    assert set(count_rows(count_links(aligned_df))) == {
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (1, 8, 1, True),
    }


def test_invalid_utf8_produces_no_tokens(spark):
    # Synthetic bytes that are deliberately invalid UTF-8.
    df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("6120FF62")).cast("string").alias("text"),
    )
    assert count_rows(align_documents(df, ["n_a", "n_b", "groups"])) == Counter(
        [(0, 0, 0, "")]
    )


def test_empty_input_returns_empty_report(spark, corpus):
    assert alignment_report(spark, corpus([])).isEmpty()

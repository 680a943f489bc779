import json
import random
from array import array
from collections import Counter

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rackledger.llm import merge_trees, pretokens
from rackledger.llm.byte_bpe import (
    Codec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from rackledger.llm.queries import encoding_round_trip, token_count_report
from rackledger.llm.splitting import SPLIT_PATTERN, split_pretokens
from rackledger.llm.text import iter_code_point_ranges
from rackledger.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows,
    make_random_text,
    read_sample_rows,
    sha256,
)

WHITE_SPACE = regex.findall(r"\s", "".join(map(chr, range(0x3001))))
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|> b  <|endoftext|><|endoftext|>\n<|endoftext",
    "I'll say they've   DON'T\n\n\n  x",
    *(f"a{space} b {space}\n\n{space}  c{space}\n" for space in WHITE_SPACE),
    make_random_text(2, 60_000),
    "a" * 20_001,
    "=" * 777 + "0" * 333 + " " * 99,
    make_random_text(1, 3000).replace(" ", ""),
    "word, " * 150_000,
    "x" + " x" * 511,
    "x" + " x" * 512,
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (3, "one"), (3, "the same id")]
FRAGMENTS = st.lists(
    st.sampled_from([*"aab1 \n'sé中🙂. \x1f", "the", "ing", "<|endoftext|>"]),
    max_size=30,
)


@pytest.fixture(scope="module")
def library_tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def counter(tokenizer_dir):
    return TokenCounter(json.loads((tokenizer_dir / "byte_bpe_50k.json").read_bytes()))


@pytest.fixture(scope="module")
def library_encoding():
    return build_tiktoken_encoding(read_ranks())


@pytest.fixture(scope="module")
def codec():
    return Codec(read_ranks())


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokens_match_split_pattern():
    rng = random.Random(1)
    parts = [*"   ''''stmdSrvel1²é中🙂.\0\x1c\n", "ll", "re", "ve", *WHITE_SPACE[::4]]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(50_000)]
    actual = split_pretokens([text.encode() for text in texts]).to_pylist()
    assert actual == [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split_pretokens([b"a\xc3", b"\xa9"]).to_pylist() == [
        [b"a", "\ufffd".encode()],
        ["\ufffd".encode()],
    ]


def test_character_class_boundaries_match_reference_libraries(
    counter, codec, library_tokenizer, library_encoding
):
    ranges = [
        span
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
        for span in iter_code_point_ranges(char_class)
    ]
    boundaries = {
        code
        for span in ranges
        for code in (span.start() - 1, span.start(), span.end() - 1, span.end())
    }
    # "'s" is one pretoken after a letter or digit; otherwise the apostrophe can merge with the preceding character.
    texts = [f"{chr(code)}'s" for code in sorted(boundaries)]
    contents = [text.encode() for text in texts]
    assert codec.encode(contents).to_pylist() == [
        library_encoding.encode_ordinary(text) for text in texts
    ]
    assert counter.count(contents) == list(
        map(len, library_tokenizer.encode_batch(texts, add_special_tokens=False))
    )

    all_chars_text = "".join(
        f"{character}'s " for span in ranges for character in span[0]
    )
    assert codec.encode([all_chars_text.encode()]).to_pylist() == [
        library_encoding.encode_ordinary(all_chars_text)
    ]


def test_token_counts_match_hugging_face_tokenizer(
    spark, corpus, sample, library_tokenizer
):
    rows = ROWS + read_sample_rows(sample)
    counts = map(
        len,
        library_tokenizer.encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        ),
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), n, n > 512)
        for (doc_id, text), n in zip(rows, counts)
    )
    assert count_rows(token_count_report(spark, corpus(rows))) == expected


def test_token_ids_match_tiktoken_and_round_trip(
    spark, corpus, sample, library_encoding
):
    expected = Counter()
    rows = ROWS + read_sample_rows(sample)
    for doc_id, text in rows:
        ids = library_encoding.encode_ordinary(text or "")
        expected[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or "")
        ] += 1
    assert count_rows(encoding_round_trip(spark, corpus(rows))) == expected


@settings(database=None, deadline=None, max_examples=200)
@given(texts=st.lists(FRAGMENTS.map("".join), max_size=4))
def test_random_texts_match_reference_libraries(
    counter, codec, library_tokenizer, library_encoding, texts
):
    contents = [text.encode() for text in texts]
    assert counter.count(contents) == [
        len(library_tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    ids = codec.encode(contents)
    assert ids.to_pylist() == [library_encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == contents


@pytest.mark.parametrize(
    "min_forest_size", [1, 10**6], ids=["in lockstep", "one by one"]
)
def test_tree_merger_merges_leftmost_lowest_rank_pair_first(
    monkeypatch, library_encoding, min_forest_size
):
    monkeypatch.setattr(merge_trees, "MIN_FOREST_SIZE", min_forest_size)
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aaaeothé", k=size))
        for size in range(1, 70)
        for _ in range(9)
    ]
    packed_ids = merge_trees.TreeMerger(read_ranks()).encode(
        [word.encode() for word in words]
    )
    assert [array("i", ids).tolist() for ids in packed_ids] == [
        library_encoding.encode_ordinary(word) for word in words
    ]


def test_full_cache_does_not_change_results(
    monkeypatch, counter, codec, library_encoding
):
    monkeypatch.setattr(pretokens, "MEMO_ENTRIES", 20)
    for seed in (1, 2, 1):
        ids = library_encoding.encode_ordinary(make_random_text(seed, 200))
        assert codec.encode([make_random_text(seed, 200).encode()]).to_pylist() == [ids]
        assert counter.count([make_random_text(seed, 200).encode()]) == [len(ids)]
    assert max(len(codec._mapper._known), len(counter._mapper._known)) <= 20


def test_supports_custom_vocabulary(documents, tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    rows = list(enumerate(EDGE_CASE_TEXTS))
    encoding = build_tiktoken_encoding(read_ranks(path))
    encoded_df = encode_documents(documents(rows), path)
    assert dict(encoded_df.collect()) == {
        doc_id: encoding.encode_ordinary(text or "") for doc_id, text in rows
    }
    assert dict(decode_documents(encoded_df, path).collect()) == {
        doc_id: (text or "").encode() for doc_id, text in rows
    }


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [64, None], [64, -1], [64, 50_256], [2**40], [64, 65], [127]]
    decoded_df = decode_documents(
        spark.createDataFrame(enumerate(id_lists), "doc_id long, token_ids array<long>")
    )
    assert [value for _, value in sorted(decoded_df.collect())] == [
        None,
        b"",
        None,
        None,
        None,
        None,
        b"ab",
        b"\xc3",
    ]


def test_rejects_non_byte_level_tokenizer(documents, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents([]), str(tokenizer_dir / "word_bpe_49k.json"))


def test_empty_input(spark, corpus):
    assert (
        token_count_report(spark, corpus([])).isEmpty()
        and encoding_round_trip(spark, corpus([])).isEmpty()
    )
    assert decode_documents(
        spark.createDataFrame([], "doc_id long, token_ids array<int>")
    ).isEmpty()

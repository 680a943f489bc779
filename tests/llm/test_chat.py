"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

from pyspark.sql import functions as F

from rackledger.llm.chat import format_conversations, parse_messages
from rackledger.llm.corpus import read_table
from rackledger.llm.queries import chat_round_trip
from tests.llm.support import count_rows, make_random_text, read_sample_rows, sha256

COLUMNS = ("conv_id", "turn", "role", "text")


def messages(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("message", "turns", "pieces", "formatted", "record_no")
        }
    )


def reference_format(turns: list[tuple[str, str]]) -> str:
    def escape_markers(text: str) -> str:
        return re.sub(r"<(\\*(?:/?turn|text)>)", r"<\\\1", text)

    merged = (
        (role, [escape_markers(text) for _, text in group])
        for role, group in groupby(turns, lambda turn: turn[0])
    )
    return "".join(
        f"<turn>{'<text>'.join([escape_markers(role), *texts])}</turn>\n"
        for role, texts in merged
    )


def digests(rows: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    result = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        formatted = reference_format([turn[2:] for turn in sorted(turns)])
        result[
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            len(formatted),
        ] += 1
    return result


def test_merges_consecutive_messages_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "🙂 a<b"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "?"),
        (1, 3, "assistant", "</turn>"),
    ]
    (record,) = format_conversations(messages(spark, rows)).collect()
    assert (
        record.formatted
        == "<turn>user<text>Hi<text>?</turn>\n<turn>assistant<text>🙂 a<b<text><\\/turn></turn>\n"
    )
    assert [
        record.formatted[start : start + length] for start, length in record.loss_spans
    ] == ["🙂 a<b", "<\\/turn>"]


def test_turn_numbers_only_determine_order(spark):
    turns = [("user", "Why?"), ("assistant", "Because"), ("assistant", "of this.")]
    numberings = [(0, 1, 2), (510, 511, 512), (-9000, 1000, 2**40)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, numbers in enumerate(numberings)
        for n, turn in zip(numbers, turns)
    ]
    records_df = format_conversations(messages(spark, rows))
    assert count_rows(records_df, "record_no", "formatted") == Counter(
        {(0, reference_format(turns)): 3}
    )


def test_edge_cases_round_trip(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", ""),
        (1, 2, None, "no role"),
        (1, None, "system", "no turn"),
        (2, 0, "user", "tie b"),
        (2, 0, "user", "tie a"),
        *[(2, 1, "assistant", "repeated")] * 2,
        (None, 0, "assistant", "no conversation"),
        (3, None, None, None),
        (4, 0, "assistant", make_random_text(1, 200_000)),
        *(
            (5, turn, ["user", "assistant"][turn // 3 % 2], str(turn))
            for turn in range(-5, 30_000)
        ),
    ]
    assert count_rows(chat_round_trip(messages(spark, rows))) == digests(rows)


def test_escaping_prevents_marker_injection_in_role_and_text(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\text>",
        "assistant",
        "\n",
        "$1",
    ]
    fragments.append("🙂")

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    rows = [
        (
            n // 5,
            n,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(2000)
    ]
    assert count_rows(chat_round_trip(messages(spark, rows))) == digests(rows)


def test_splits_long_conversation_into_records(spark):
    records_df = format_conversations(
        messages(spark, [(1, n**4, "user", str(n)) for n in range(5)]),
        turns_per_record=2,
    )
    texts_df = records_df.select(
        "record_no", parse_messages(F.col("formatted"))["text"]
    )
    assert dict(texts_df.collect()) == {0: ["0", "1"], 1: ["2", "3"], 2: ["4"]}


def test_sample_round_trips_and_formats_with_one_shuffle_and_no_python_udfs(
    spark, sample
):
    conversations_df = read_table(spark, str(sample), "conversations")
    result_df = chat_round_trip(conversations_df)
    plan = (
        format_conversations(conversations_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Pandas|Arrow", plan)
    assert count_rows(result_df) == digests(
        read_sample_rows(sample, "conversations", *COLUMNS)
    )


def test_empty_input(spark):
    assert chat_round_trip(messages(spark, [])).isEmpty()

"""Conversation formatting for supervised fine-tuning, using only native Spark expressions.

Consecutive messages with the same role are merged into one turn, with a ``<text>`` marker before each message::

    <turn>user<text>Hello<text>Are you there?</turn>
    <turn>assistant<text>Yes.</turn>

If a role or message contains one of the three markers, it is escaped by inserting a backslash after the ``<``. Markers
that are already escaped get one more backslash, and all other text is unchanged. This prevents marker injection and
lets the original messages be parsed back.
"""

from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackledger.functions.arrays import let_bind, running, array_range
from rackledger.llm.corpus import text_or_empty
from rackledger.operators.ordering import with_row_number

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_MARKER_SUFFIX_PATTERN = r"(?=\\*+(?:turn|text|/turn)>)"


def format_conversations(
    messages: DataFrame,
    loss_role: str = "assistant",
    turns_per_record: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training records.

    Returns ``conv_id``, ``record_no``, the ``formatted`` text, and ``loss_spans`` covering exactly the messages from
    ``loss_role``. Each span has a zero-based ``start`` and a ``length``, both in code points.

    By default, each conversation becomes one record regardless of length. Turn numbers are used only for ordering. If a
    conversation could be too large for one row, set ``turns_per_record`` to start a new record after that many
    messages. Numbering and formatting are then distributed across tasks.

    A null role or text is treated as an empty string. Rows with a null ``conv_id`` form one conversation. Messages are
    sorted by ``turn`` (nulls first), then by role and text; duplicate rows are preserved. Other columns are ignored,
    and empty input produces empty output.
    """
    message = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    messages_df = messages.select("conv_id", message.alias("message"))
    record_no = F.lit(0).cast("long")
    if turns_per_record:
        messages_df = with_row_number(
            messages_df, ["message"], "number", groups=["conv_id"]
        )
        record_no = F.floor((F.col("number") - 1) / turns_per_record)
    turns = let_bind(F.sort_array(F.collect_list("message")), _merge_turns)
    records_df = messages_df.groupBy("conv_id", record_no.alias("record_no")).agg(
        turns.alias("turns")
    )
    pieces = F.flatten(F.transform("turns", lambda turn: _pieces(turn, loss_role)))
    return records_df.select("conv_id", "record_no", pieces.alias("pieces")).select(
        "conv_id",
        "record_no",
        F.array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_messages(formatted: Column) -> Column:
    """Parse formatted text back into the original messages, as an array of (``role``, ``text``) structs."""

    def parse_turn(parts: Column) -> Column:
        role = unescaped(F.substr(parts[0], F.lit(len(TURN_START) + 1)))
        texts = F.slice(parts, 2, F.size(parts))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")),
        )

    turns = F.array_remove(F.split(formatted, TURN_END), "")
    return F.flatten(
        F.transform(
            F.transform(turns, lambda turn: F.split(turn, TEXT_START)), parse_turn
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each loss span.

    Locating a code point requires scanning from the start of the string, so spans are processed in chunks, each against
    the substring that covers it.
    """

    def extract_chunk_texts(spans: Column) -> Column:
        start = spans[0]["start"]
        last_span = F.element_at(spans, -1)
        chunk_text = F.substr(
            formatted, start + 1, last_span["start"] + last_span["length"] - start
        )
        return let_bind(
            chunk_text,
            lambda text: F.transform(
                spans, lambda span: text.substr(span.start - start + 1, span.length)
            ),
        )

    n_spans = F.size(loss_spans)
    chunk_size = F.ceil(F.sqrt(n_spans)).cast("int")
    chunk_starts = F.when(
        n_spans > 0, F.sequence(F.lit(0), n_spans - 1, chunk_size)
    ).otherwise(F.array())
    chunks = F.transform(
        chunk_starts,
        lambda first: array_range(
            loss_spans, first, F.least(first + chunk_size, n_spans) - 1
        ),
    )
    return F.transform(F.flatten(F.transform(chunks, extract_chunk_texts)), unescaped)


def escape_markers(text: Column) -> Column:
    """Escape any chat markers in the text."""
    return F.regexp_replace(text, f"<{_MARKER_SUFFIX_PATTERN}", r"<\\")


def unescaped(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_markers``."""
    return F.regexp_replace(text, rf"<\\{_MARKER_SUFFIX_PATTERN}", "<")


def _merge_turns(messages: Column) -> Column:
    """Merge consecutive same-role messages of a sorted array into (``role``, ``texts``) turns.

    A running maximum forward-fills each turn's start index to its last message.
    """

    def is_turn_start(position: Column) -> Column:
        return ~F.get(messages, position)["role"].eqNullSafe(
            F.get(messages, position - 1)["role"]
        )

    def build_turn(first: Column, last: Column) -> Column:
        merged = F.struct(
            messages[last]["role"].alias("role"),
            array_range(messages, first, last)["text"].alias("texts"),
        )
        return F.when(is_turn_start(last + 1), merged)

    turn_starts = F.transform(
        messages, lambda _, position: F.when(is_turn_start(position), position)
    )
    return F.array_compact(F.transform(running(turn_starts, F.greatest), build_turn))


def _pieces(turn: Column, loss_role: str) -> Column:
    """Render a turn as an array of text pieces, each flagged with whether it contributes to the training loss."""

    def build_piece(text: Column, has_loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(has_loss).alias("has_loss"))

    def render_message(text: Column) -> Column:
        return F.array(
            build_piece(F.lit(TEXT_START)),
            build_piece(escape_markers(text), turn["role"] == loss_role),
        )

    header = build_piece(F.concat(F.lit(TURN_START), escape_markers(turn["role"])))
    return F.concat(
        F.array(header),
        F.flatten(F.transform(turn["texts"], render_message)),
        F.array(build_piece(F.lit(TURN_END))),
    )


def _compute_loss_spans(pieces: Column) -> Column:
    def build_span(piece: Column, end: Column) -> Column:
        length = F.length(piece["text"])
        return F.when(
            piece["has_loss"],
            F.struct((end - length).alias("start"), length.alias("length")),
        )

    end_offsets = running(
        F.transform(pieces, lambda piece: F.length(piece["text"])), add
    )
    return F.array_compact(F.zip_with(pieces, end_offsets, build_span))

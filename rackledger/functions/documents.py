"""Parse JSON documents against a declared shape, with the same semantics regardless of document size.

A document is parsed once into a variant, from which any number of paths can be extracted cheaply. A variant cannot
hold an object with duplicate keys or a very large document. These fall back to parsing one level at a time with every
field read as a string, so that a type mismatch still affects only that field. For duplicate keys, the last value wins.

Reading a field as a string would make a string containing JSON indistinguishable from nested JSON, and would round-trip
numbers through a double. The fallback therefore *tags* the document first: the string ``"abc"`` becomes ``":abc"``, and
the number ``1.50`` becomes the string ``"1.50:"``. This preserves each value's type and precision down to the leaf,
which yields the same text as the variant would have.
"""

from collections.abc import Iterable
from functools import cache, reduce
from operator import add

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from rackledger.functions.arrays import let_bind, running, array_range
from rackledger.functions.payload import TEXT, Leaf, Shape, raw_type
from rackledger.functions.text import fill_null, strip_whitespace

# Spark's JSON parsers stop after the first value and ignore trailing content. When parsing ``[<text>, <sentinel>]``
# instead, the sentinel is the second element only if the text was exactly one value.
_END_SENTINEL = "end of landed text"
_CORRUPT_RECORD_COLUMN = "not an object"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'
# Pattern and replacement arguments for ``regexp_replace``.
_TAG_REPLACE_ARGS = rf"""r'"({_STRING_BODY_PATTERN})"|(-?\d[\d.eE+-]*+)', '"$2:$1"'"""
_UNTAG_REPLACE_ARGS = rf"""r'("):({_STRING_BODY_PATTERN}")|[\[,]"!([^"]*+)"[,\]]|"([^:]++):"|:\z', '$1$2$3$4'"""
# Deeper values are flattened: no shape is this deep, and Spark cannot copy a field nested more than 1,000 levels.
_MAX_NESTING_DEPTH = 100

# Matches one array element. The regex cannot recurse, so nesting is unrolled to a fixed depth.
_MAX_SHALLOW_DEPTH = 4
_NESTED_PATTERN = (
    rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|' * _MAX_SHALLOW_DEPTH
    + "(?!)"
    + r")*+[\]}]" * _MAX_SHALLOW_DEPTH
)
_SHALLOW_ELEMENT_PATTERN = (
    rf'\G(?:^\s*+\[|,)\s*+({_NESTED_PATTERN}|{_STRING_PATTERN}|[^\s",\[\]{{}}]++)\s*+'
)


def parse_document(text: str) -> Column:
    """Parse a column of strict JSON once, for any number of ``extract_document_path`` lookups."""
    return _build_parse_expr(text, SparkContext.getOrCreate().applicationId)


@cache
def _build_parse_expr(text: str, _application: str) -> Column:
    """Build the parse expression. Cached per Spark application because building it takes hundreds of JVM calls."""
    # The parser validates skipped fields at any depth. The check for exactly one value happens after tagging.
    wrapper_sql = _text_struct_sql(
        f"""concat('{{"skipped": ', {text}, ', "{_END_SENTINEL}": 1}}')""",
        [_END_SENTINEL],
    )
    is_valid = F.expr(
        rf"{text} RLIKE r'^\s*[\[{{]' AND {wrapper_sql}.`{_END_SENTINEL}` IS NOT NULL"
    )
    tagged = let_bind(
        F.expr(f"regexp_replace({text}, {_TAG_REPLACE_ARGS})"),
        lambda json: F.coalesce(
            _validate_single_value(json),
            _validate_single_value(_flatten_deep_values(json)),
        ),
    )

    def build_document_struct(parsed: Column) -> Column:
        validated = F.when(
            F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL, parsed
        )
        return F.struct(
            validated.alias("parsed"),
            F.when(parsed.isNull() & is_valid, tagged).alias("tagged"),
        )

    return let_bind(
        F.try_parse_json(_wrap_with_sentinel(F.col(text))), build_document_struct
    )


def extract_document_path(document: str, path: str, shape: Shape) -> Column:
    """Extract the value at a dotted ``path`` (empty for the root) as ``shape``, leaving its leaves uncast.

    Return null if the document as a whole is not valid JSON. Fields that do not match the shape become null
    individually.
    """
    keys = [key for key in path.split(".") if key]
    json_path = "".join(f"['{key}']" for key in keys)
    tagged = reduce(
        lambda parent, key: f"{_text_struct_sql(parent, [f':{key}'])}.`:{key}`",
        keys,
        f"{document}.tagged",
    )
    return F.expr(f"""IF({document}.tagged IS NULL,
            try_variant_get({document}.parsed, "$[0]{json_path}", '{raw_type(shape)}'),
            {_parse_nested_sql(tagged, shape, depth=0)})""")


def split_json_array(text: str, count: Column) -> Column:
    """Split the valid JSON array in column ``text`` into its ``count`` elements, preserving their text verbatim."""
    shallow_matches = F.regexp_extract_all(text, F.lit(_SHALLOW_ELEMENT_PATTERN), 1)
    return let_bind(
        shallow_matches,
        lambda matches: F.when(F.size(matches) == count, matches).otherwise(
            _split_deep_json_array(text)
        ),
    )


def _wrap_with_sentinel(json: Column) -> Column:
    return F.concat(F.lit("["), json, F.lit(f',"{_END_SENTINEL}"]'))


def _validate_single_value(json: Column) -> Column:
    parsed = F.from_json(_wrap_with_sentinel(json), "array<string>", _STRICT_OPTIONS)
    return let_bind(
        parsed,
        lambda elements: F.when(F.get(elements, 1) == _END_SENTINEL, elements[0]),
    )


def _flatten_deep_values(tagged: Column) -> Column:
    """Encode each value nested deeper than ``_MAX_NESTING_DEPTH`` as a flat array of strings.

    The array holds the value's own strings, with the text between them wrapped as ``"!..."``.
    """

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def flatten_token(token: Column, depth: Column) -> Column:
        return (
            F.when(
                (depth == _MAX_NESTING_DEPTH + 1) & (depth_delta(token) > 0),
                F.concat(F.lit('["!'), token),
            )
            .when(
                (depth == _MAX_NESTING_DEPTH) & (depth_delta(token) < 0),
                F.concat(token, F.lit('"]')),
            )
            .when(
                depth > _MAX_NESTING_DEPTH,
                F.regexp_replace(
                    F.translate(token, "\t\n\r", ""), _STRING_PATTERN, '",$0,"!'
                ),
            )
            .otherwise(token)
        )

    tokenized = F.regexp_extract_all(
        tagged, F.lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++'), 0
    )
    return let_bind(
        tokenized,
        lambda tokens: F.array_join(
            F.zip_with(
                tokens, running(F.transform(tokens, depth_delta), add), flatten_token
            ),
            "",
        ),
    )


def _split_deep_json_array(text: str) -> Column:
    """Split a JSON array on every comma outside a string, then rejoin adjacent chunks until their brackets balance."""

    def depth_delta(unquoted: Column) -> Column:
        return F.regexp_count(unquoted, F.lit(r"[\[{]")) - F.regexp_count(
            unquoted, F.lit(r"[\]}]")
        )

    def assemble_elements(chunks: Column) -> Column:
        def group_chunks(end_indices: Column) -> Column:
            return F.transform(
                end_indices,
                lambda end, i: array_range(
                    chunks, fill_null(F.get(end_indices, i - 1), -1) + 1, end
                ),
            )

        depths = running(
            F.transform(
                chunks,
                lambda chunk: let_bind(
                    F.regexp_replace(chunk, _STRING_PATTERN, ""), depth_delta
                ),
            ),
            add,
        )
        groups = let_bind(
            F.array_compact(
                F.transform(depths, lambda depth, i: F.when(depth == 0, i))
            ),
            group_chunks,
        )
        return F.transform(
            groups, lambda group: strip_whitespace(F.array_join(group, ","))
        )

    array_body = F.regexp_extract(text, r"(?s)\[(.*)]", 1)
    return let_bind(
        F.regexp_extract_all(array_body, F.lit(f'(?:[^",]++|{_STRING_PATTERN})++'), 0),
        assemble_elements,
    )


def _parse_nested_sql(tagged: str, shape: Shape, depth: int) -> str:
    """Build SQL that parses the top level of the ``tagged`` JSON, then recursively parses each field or element."""
    lambda_var = f"part_{depth}"
    if isinstance(shape, Leaf):
        if shape.raw_type == raw_type([TEXT]):
            return _parse_nested_sql(tagged, [TEXT], depth)
        return (
            _leaf_text_sql(tagged)
            if shape.raw_type == TEXT.raw_type
            else _text_map_sql(tagged, lambda_var)
        )
    if isinstance(shape, list):
        element_sql = _parse_nested_sql(lambda_var, shape[0], depth + 1)
        return f"transform({_from_json_sql(tagged, 'array<string>')}, {lambda_var} -> {element_sql})"
    fields_sql = ", ".join(
        f"'{key}', {_parse_nested_sql(f'{lambda_var}.`:{key}`', shape[key], depth + 1)}"
        for key in shape
    )
    struct_sql = f"IF({lambda_var} IS NULL OR {lambda_var}.`{_CORRUPT_RECORD_COLUMN}` IS NOT NULL, NULL, named_struct({fields_sql}))"
    return _let_sql(
        lambda_var,
        _text_struct_sql(
            tagged, [*(f":{key}" for key in shape), _CORRUPT_RECORD_COLUMN]
        ),
        struct_sql,
    )


def _leaf_text_sql(tagged: str) -> str:
    """Build SQL that untags a leaf value.

    A string yields its content. Any other value is formatted as its variant would be, or returned as received if it
    does not fit in a variant.
    """
    untagged = f"regexp_replace({tagged}, {_UNTAG_REPLACE_ARGS})"
    return f"IF(startswith({tagged}, ':'), substr({tagged}, 2), coalesce(string(try_parse_json({untagged})), {untagged}))"


def _text_map_sql(tagged: str, entries_var: str) -> str:
    index_entry_sql = f"(entry, no) -> (substr(entry.key, 2) AS key, no, {_leaf_text_sql('entry.value')} AS value)"
    sorted_sql = f"sort_array(transform(map_entries({_from_json_sql(tagged, 'map<string, string>')}), {index_entry_sql}))"
    deduplicated_sql = f"filter({entries_var}, (entry, no) -> NOT get({entries_var}, no + 1).key <=> entry.key)"
    return _let_sql(
        entries_var,
        sorted_sql,
        f"map_from_entries(transform({deduplicated_sql}, entry -> (entry.key, entry.value)))",
    )


def _text_struct_sql(text: str, keys: Iterable[str]) -> str:
    return _from_json_sql(text, raw_type(dict.fromkeys(keys, TEXT)))


def _from_json_sql(text: str, spark_type: str) -> str:
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_OPTIONS.items()
    )
    return f"from_json({text}, '{spark_type}', map({options}))"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name``, evaluating it once however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"

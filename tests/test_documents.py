"""Tests that every JSON and XML parsing path agrees with Python's own parsers. All payloads are synthetic."""

import json
import random
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from rackledger.functions.documents import (
    extract_document_path,
    split_json_array,
    parse_document,
)
from rackledger.functions.payload import TEXT, TEXT_MAP, Leaf, Shape
from rackledger.sources.api_pages import classify_pages, records
from rackledger.sources.endpoints import itsm
from rackledger.sources.iostat import validate_dumps, parse_dumps
from rackledger.sources.landing import Landing
from tests.builders import make_iostat_dump, frame, make_api_page
from tests.support import get_column_values, rows

TEXT_LIST = Leaf("$raw", raw_type="array<string>")
SHAPE = {"a": TEXT, "b": [{"a": TEXT, "b": TEXT_LIST, "c": {"a": TEXT}}], "c": TEXT_MAP}
JSON_SCALARS = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-7",
        "1.50",
        "5.0",
        "1e2",
        "-2.5E-3",
        "9007199254740993.0",
        "1" + "0" * 30,
    ),
    *map(
        json.dumps,
        [
            "",
            ":",
            "1:",
            ":a",
            "true",
            "null",
            "12",
            '{"a": 7}',
            '[{"a": 7}]',
            '"',
            "\\",
            '",":',
            "é🙂\n",
        ],
    ),
    '"é🙂 $1 ], [ {"',
]


def random_json(rng: random.Random, depth: int, kinds: str = "{[s") -> str:
    kind = rng.choice(kinds if depth else "s")
    separator = rng.choice([",", " ,\n "])
    if kind == "[":
        return f"[{separator.join(random_json(rng, depth - 1) for _ in range(rng.randint(0, 3)))}]"
    if kind == "{":
        keys = rng.sample(["a", "b", "c", ":a", "A", "1"], rng.randint(0, 5))
        members = (f'"{key}": {random_json(rng, depth - 1)}' for key in keys)
        return f"{{{separator.join(members)}}}"
    nesting_levels = rng.choice([0] * 12 + [17, 200])
    return '[{"a":' * nesting_levels + rng.choice(JSON_SCALARS) + "}]" * nesting_levels


def parse_json_exact(text: str) -> object:
    return json.loads(text, parse_float=Decimal)


def matches_json_value(actual: object, expected: object, shape: Shape) -> bool:
    """Return whether an extracted value, whose leaves are untyped strings, matches the expected JSON value."""
    if shape is TEXT:
        return (
            actual == expected
            if expected is None or isinstance(expected, str)
            else parse_json_exact(actual) == expected
        )
    if shape is TEXT_MAP:
        actual = None if actual is None else dict(actual)
        shape = dict.fromkeys(expected if isinstance(expected, dict) else (), TEXT)
    shape = [TEXT] if shape is TEXT_LIST else shape
    if not isinstance(expected, type(shape)):
        return actual is None
    if isinstance(shape, list):
        return len(actual) == len(expected) and all(
            matches_json_value(*pair, shape[0]) for pair in zip(actual, expected)
        )
    return actual.keys() == shape.keys() and all(
        matches_json_value(actual[key], expected.get(key), shape[key]) for key in shape
    )


def test_variant_and_fallback_parsing_return_same_values(spark):
    rng = random.Random(1)
    texts = [random_json(rng, 4, "{") for _ in range(600)]
    # A duplicate key prevents parsing as VARIANT, just as an oversized document would.
    bodies = [
        f'{{{duplicate_key}"value": {text}}}'
        for duplicate_key in ("", '"value": 0, ')
        for text in texts
    ]
    parsed_df = frame(spark, "no int, body string", list(enumerate(bodies))).withColumn(
        "document", parse_document("body")
    )
    assert (
        get_column_values(
            parsed_df.selectExpr("no", "isnull(document.parsed) AS apart"),
            "apart",
            "no",
        )
        == [0] * 600 + [1] * 600
    )
    extracted = get_column_values(
        parsed_df.withColumn("part", extract_document_path("document", "value", SHAPE)),
        "part",
        "no",
    )
    assert extracted[:600] == extracted[600:]
    for actual, text in zip(extracted, texts):
        assert matches_json_value(actual, parse_json_exact(text), SHAPE), text


@pytest.mark.parametrize("padding", [0, 21_000_000])
def test_page_size_does_not_affect_json_types_or_numeric_precision(
    spark, land, padding
):
    values = [
        json.dumps(['{"UserId":7}']),
        json.dumps('[{"UserId":7}]'),
        '[{"UserId": 9007199254740993.0}]',
    ]
    landing = land(
        api_pages=[
            make_api_page("itsm/users", [], body=f'{{"value": {value}, "x": "')
            for value in values
        ]
    )
    pages_df = Landing(spark, landing).table("api_pages")
    pages_df = pages_df.withColumn(
        "body", F.concat("body", F.repeat(F.lit("x"), padding), F.lit('"}'))
    )
    assert rows(records(pages_df, itsm.USERS.only()), "user_id") == [
        (9007199254740993,)
    ]
    assert get_column_values(
        classify_pages(pages_df, itsm.USERS), "record_count", "page_id"
    ) == [0, None, 1]


def test_parses_deeply_nested_json_and_rejects_malformed_or_trailing_content(spark):
    nested_json = '[{"!\\"":' * 3000 + '[true,\n1.50,"],[",{}]' + "}]" * 3000
    valid = [
        f'{{"a": 7, "b": {nested_json}}}',
        f'{{"a": 0, "a": 7, "b": [{nested_json},{nested_json}]}}',
    ]
    replacements = [("true", "tru"), ("1.50", "01"), ("{}", "{1: 2}"), ("{}", "{]")]
    malformed = [valid[0].replace(*replacement) for replacement in replacements] + [
        '{"a": 7, "a": 7, 1: 2}'
    ]
    malformed += [
        body + suffix
        for body in (valid[0], '{"a": 7, "a": 7}')
        for suffix in (', "b": 1', ", 1", "}", "]", " x")
    ]
    df = frame(spark, "no int, body string", list(enumerate(valid + malformed)))
    extracted_col = extract_document_path("document", "", {"a": TEXT, "b": TEXT})
    actual = get_column_values(
        df.withColumn("document", parse_document("body")).withColumn(
            "part", extracted_col
        ),
        "part",
        "no",
    )
    minified = nested_json.replace("\n", "")
    assert actual == [
        {"a": "7", "b": minified},
        {"a": "7", "b": f"[{minified},{minified}]"},
        *[None] * len(malformed),
    ]


def test_split_json_array_preserves_element_text_at_any_depth(spark):
    rng = random.Random(2)
    arrays = [[random_json(rng, 3) for _ in range(size % 6)] for size in range(300)]
    arrays.append(
        [
            "[" * 17 + "]" * 17,
            '{"z": 1.50, "a": 1e2}',
            "[" * 5000 + " 1.0, 2" + "]" * 5000,
        ]
    )
    input_rows = [
        (index, f" [ {' ,'.join(elements)}\n]\n", len(elements))
        for index, elements in enumerate(arrays)
    ]
    df = frame(spark, "no int, text string, count int", input_rows)
    assert (
        get_column_values(
            df.withColumn("found", split_json_array("text", F.col("count"))),
            "found",
            "no",
        )
        == arrays
    )


XML_ELEMENT = '<vdsk id="a$1\\" ro="1"/>'
XML_DUMPS = [
    f"<r>{XML_ELEMENT}</r >",
    f"<!-- from <node1> --><r>{XML_ELEMENT}</r>",
    f"<r>{XML_ELEMENT}</r>\n<?done </r> ?>\n",
    f"<r><r>{XML_ELEMENT}<r/></r><vdsk id='b'></vdsk></r>",
    f"<r><!-- </r> -->{XML_ELEMENT}<![CDATA[</r>]]></r><!-- </r> -->",
    f'\ufeff<?xml version="1.0"?><!DOCTYPE r><?p <q/> ?><r a=">" b=\'/>\'>text &amp; more{XML_ELEMENT}</r\n>',
    f'<p:r xmlns:p="urn:test"><p:vdsk id="c"/>{XML_ELEMENT}</p:r>',
    f"{XML_ELEMENT}<!-- alone -->",
    "<r/>",
]
XML_SUFFIXES = [
    "",
    "<r/>",
    "</r>",
    "<r></r>",
    "text",
    "<!-- a -- b -->",
    '<?xml version="1.0"?>',
    "<![CDATA[]]>",
    "<!--",
]


def plain_objects(text: str) -> list[str] | None:
    try:
        elements = ElementTree.fromstring(text).iter()
    except ElementTree.ParseError:
        return None
    return [
        element.get("id")
        for element in elements
        if element.tag.endswith("vdsk") and element.get("id")
    ]


def test_dump_validation_and_parsing_match_elementtree(spark, land):
    texts = [text + suffix for text in XML_DUMPS for suffix in XML_SUFFIXES]
    texts += [text[:end] for text in XML_DUMPS for end in range(len(text))]
    files_df = Landing(
        spark,
        land(landed_files=[make_iostat_dump("", 0, file_text=text) for text in texts]),
    ).files("iostat")
    ids_col = F.when(F.isnull("problem"), F.array_compact("objects._id"))
    actual = get_column_values(
        parse_dumps(files_df, ["ro"]).withColumn("ids", ids_col), "ids", "file_id"
    )
    assert dict(zip(texts, actual)) == {text: plain_objects(text) for text in texts}
    assert all(map(plain_objects, XML_DUMPS[:-1]))
    problems = get_column_values(validate_dumps(files_df), "problem", "file_id")
    assert problems == ["malformed" if ids is None else None for ids in actual]

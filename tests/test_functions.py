from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from rackledger.functions import arrays, documents, payload, text, times, units
from tests.builders import at, frame
from tests.support import get_column_values


def mapped(spark, spark_type, values, expression):
    """Evaluate the expression with each value as column ``x`` and return the results in input order."""
    df = frame(spark, f"no int, x {spark_type}", list(enumerate(values)))
    return get_column_values(
        df.withColumn("result", expression), "result", order_by="no"
    )


@pytest.mark.parametrize(
    ("leaf", "cases"),
    [
        (payload.TEXT, {"": None, " ": " ", "null": "null", None: None}),
        (
            payload.TEXT_OR_NONE,
            {"": None, " NULL ": None, "None": None, "nonesuch": "nonesuch", " ": " "},
        ),
        (
            payload.LONG,
            {
                "5": 5,
                "5.0": 5,
                " -7 ": -7,
                "1.0E3": 1000,
                "5.5": None,
                "n/a": None,
                "": None,
            },
        ),
        (
            payload.LONG,
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, f"{2**53 + 1}.0": 2**53 + 1},
        ),
        (payload.INT, {"2147483647": 2**31 - 1, "2147483648": None}),
        (
            payload.DOUBLE,
            {
                "3.14": 3.14,
                ".5": 0.5,
                "NaN": None,
                "Infinity": None,
                "1d": None,
                "true": None,
            },
        ),
        (payload.BOOLEAN, {"False": False, "TRUE": True, "1": None, "": None}),
        (
            payload.EPOCH_MICROS,
            {"1751328000000001": at(microseconds=1), "9" * 19: None, "soon": None},
        ),
        (
            payload.TIME_OR_EPOCH_MILLIS,
            {"1751328000500": at(seconds=0.5), "2025-07-01T00:00:00Z": at()},
        ),
        (
            payload.local_time_leaf("+03:00"),
            {"2025-07-01 03:45": at(45), "2025-07-01 03:4": None, "2025-07-01": None},
        ),
        (payload.local_time_leaf("Europe/Berlin"), {"2025-07-01 02:45": at(45)}),
        (
            payload.TIME,
            {
                "2025-07-01T09:30:00+03:00": at(hours=6.5),
                "2025-07-01T09:30:00+0300": at(hours=6.5),
                "2025-07-01T09:30+03:00": at(hours=6.5),
                "2025-07-01T00:00:00.1234567Z": at(microseconds=123456),
                "2025-07-01T00:30:00": at(30),
                "2025-07-01": at(),
                "2025-02-30T00:00:00Z": None,
                "2025": None,
                "now": None,
                "": None,
            },
        ),
    ],
)
def test_leaf_types_parse_valid_values_and_return_null_otherwise(spark, leaf, cases):
    assert mapped(spark, "string", cases, leaf.of("x")) == list(cases.values())


def test_parse_document_requires_a_single_strict_json_value(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a": [1]',
        '{"a": [1]} x',
        '{"a": [1]}{"a": [2]}',
        '{"a": [1]},{}',
        "{'a': [1]}",
        "",
        None,
    ]
    malformed += [
        '{"a": [1], "a": [1]} x',
        '{"a": [1], "a": [NaN]}',
        '"{\\"a\\": [1]}"',
    ]
    df = frame(
        spark,
        "no int, x string",
        list(enumerate([' {"a": [1]}\n', '{"a": [0], "a": [1]}', *malformed])),
    )
    parsed_df = df.withColumn("document", documents.parse_document("x"))
    extracted_df = parsed_df.withColumn(
        "part", documents.extract_document_path("document", "a", [payload.TEXT])
    )
    assert get_column_values(extracted_df, "part", order_by="no") == [
        ["1"],
        ["1"],
        *[None] * len(malformed),
    ]


def test_shapes_can_be_pruned_at_any_depth():
    shape = {
        "id": payload.LONG,
        "ports": [
            {"id": payload.LONG, "peer": {"id": payload.LONG, "name": payload.TEXT}}
        ],
    }
    names_only = {"ports": [{"peer": {"name": payload.TEXT}}]}
    assert payload.drop_shape_keys(shape, ["id"]) == names_only
    assert payload.select_shape_paths(shape, ["ports.peer.name"]) == names_only


@pytest.mark.parametrize(
    ("key", "name"),
    [
        ("freeGB", "free_gb"),
        ("CPUUtil", "cpu_util"),
        ("default-index", "default_index"),
        ("wwpn2", "wwpn2"),
    ],
)
def test_snake_case(key, name):
    assert text.snake_case(key) == name


def test_labels_are_normalized_to_metric_names(spark):
    labels = [" Power  (Watts) ", "Load-%", "Çıkış 2"]
    assert mapped(spark, "string", labels, text.normalize_metric_name("x")) == [
        "power_watts",
        "load",
        "k_2",
    ]


def test_normalize_name_collapses_unicode_whitespace_and_lowercases(spark):
    names = [" Acme \t Corp", "ÇELİK\N{NO-BREAK SPACE}AŞ"]
    assert mapped(spark, "string", names, text.normalize_name("x")) == [
        "acme corp",
        "ÇELİK AŞ".lower(),
    ]


def test_percentages_are_rounded_half_up_on_the_exact_ratio(spark):
    rng = Random(1)
    pairs = [
        (1005, 100_000),
        (-1005, 100_000),
        (1005 * 10**13 - 1, 10**18),
        (2**62, 2**62 + 1),
    ]
    pairs += [
        (rng.randrange(10**15), rng.randrange(10**12, 10**15)) for _ in range(200)
    ]
    with localcontext(prec=60):
        expected = [
            float((Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for a, b in pairs
        ]
    assert (
        mapped(
            spark, "array<bigint>", pairs, units.percent(F.col("x")[0], F.col("x")[1])
        )
        == expected
    )
    assert expected[:3] == [1.01, -1.01, 1.0]


def test_percentages_are_null_for_null_input_or_non_positive_denominator(spark):
    pairs = [(1, 0), (1, -4), (1, None), (None, 4)]
    numerator = F.col("x")[0]
    denominator = F.col("x")[1]
    assert (
        mapped(spark, "array<bigint>", pairs, units.percent(numerator, denominator))
        == [None] * 4
    )
    assert (
        mapped(
            spark,
            "array<bigint>",
            pairs,
            units.percent_band(numerator, denominator, {0: "ANY"}),
        )
        == [None] * 4
    )


def test_parse_bytes_uses_binary_units(spark):
    sizes = {
        "12.50TB": 25 * 2**39,
        "1 KB": 1024,
        "7B": 7,
        "0.01GB": 10737418,
        "12.5": None,
        "": None,
    }
    assert mapped(spark, "string", sizes, units.parse_bytes("x")) == list(
        sizes.values()
    )


def test_timestamps_are_truncated_in_utc_and_formatted_in_given_zone(spark):
    timestamps = [
        at(0),
        at(microseconds=-1),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    dates = [date(2025, 7, 1), date(2025, 6, 30), date(1969, 12, 31)]
    assert mapped(spark, "timestamp", timestamps, times.utc_date("x")) == dates
    assert mapped(
        spark, "timestamp", timestamps[:2], times.floor_time("x", times.QUARTER_HOUR)
    ) == [at(0), at(-15)]
    assert mapped(
        spark, "timestamp", timestamps[:1], times.format_local_time("x", "+03:00")
    ) == ["2025-07-01 03:00"]


def test_lookback_window_bounds_are_inclusive(spark):
    timestamps = [at(-15, microseconds=-1), at(-15), at(0), at(microseconds=1), None]
    window = ("x", F.lit(at(0)), timedelta(minutes=15))
    assert mapped(spark, "timestamp", timestamps, times.since(*window)) == [
        False,
        True,
        True,
        True,
        None,
    ]
    assert mapped(
        spark, "timestamp", timestamps, times.is_within_lookback(*window)
    ) == [False, True, True, False, None]


def test_array_functions_ignore_null_elements(spark):
    long_arrays = [None, [], [None], [None, 3, 4, None]]
    assert mapped(spark, "array<bigint>", long_arrays, arrays.size_or_zero("x")) == [
        0,
        0,
        0,
        2,
    ]
    assert mapped(spark, "array<bigint>", long_arrays, arrays.total("x")) == [
        None,
        None,
        None,
        7,
    ]
    assert mapped(spark, "array<bigint>", long_arrays, arrays.first_element("x")) == [
        None,
        None,
        None,
        3,
    ]
    assert mapped(spark, "array<bigint>", long_arrays, arrays.last_element("x")) == [
        None,
        None,
        None,
        4,
    ]
    string_arrays = [[None], [""], ["a", None, "b"]]
    assert mapped(
        spark, "array<string>", string_arrays, arrays.join_strings("x", ",")
    ) == [None, "", "a,b"]


def test_array_to_columns_pads_and_truncates(spark):
    slots = F.array(*arrays.array_to_columns("x", "slot{}"))
    expected = [[None] * 5, [1, None, 2, None, None], [0, 1, 2, 3, 4]]
    assert (
        mapped(spark, "array<int>", [[], [1, None, 2], list(range(7))], slots)
        == expected
    )

"""Schemas ("shapes") for JSON payloads, and lenient casting of their values.

Vendors quote numbers inconsistently, send ``""`` or ``"n/a"`` for missing values and use different time zones. A
payload is therefore parsed with string leaves first, and each leaf is then cast independently: an invalid value becomes
null without affecting other fields.

A shape mirrors the payload: a dict for an object, a one-element list for an array and a ``Leaf`` for a value::

    {"id": LONG, "tags": [{"name": TEXT}], "site": {"name": TEXT}}

Casts are generated as SQL strings because a shape may have a hundred leaves, and building each from ``Column`` calls
would take longer than running a small load.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackledger.functions.text import snake_case
from rackledger.functions.times import MAX_EPOCH_SECONDS


@dataclass(frozen=True)
class Leaf:
    """The type of a single value: a SQL template that casts ``$raw``, and an optional output column name."""

    template: str
    raw_type: str = "string"
    name: str | None = None

    def named(self, name: str) -> "Leaf":
        """Return a copy with an explicit column name, for payload keys that make poor column names."""
        return replace(self, name=name)

    def sql(self, raw: str) -> str:
        """Return SQL that casts the expression ``raw`` to this type."""
        return self.template.replace("$raw", raw)

    def of(self, raw: str) -> Column:
        """Cast a string column or SQL expression to this type."""
        return F.expr(self.sql(raw))


Shape = Leaf | list["Shape"] | dict[str, "Shape"]
Fields = dict[str, Shape]
NamingStrategy = Callable[[str], str]

_IS_NUMBER_SQL = r"$raw RLIKE r'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\s*$'"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def _integer_leaf(sql_type: str) -> Leaf:
    # Casting via DECIMAL accepts "5.0" and preserves precision above 2^53.
    return Leaf(
        f"IF({_IS_NUMBER_SQL} AND try_cast($raw AS DOUBLE) % 1 = 0, "
        f"try_cast(try_cast($raw AS DECIMAL(19, 0)) AS {sql_type}), NULL)"
    )


def _epoch_time_leaf(microseconds_per_unit: int) -> Leaf:
    return Leaf(
        f"IF({DOUBLE.template} BETWEEN 0 AND {MAX_EPOCH_SECONDS * 1_000_000 // microseconds_per_unit}, "
        f"timestamp_micros({LONG.template} * {microseconds_per_unit}), NULL)"
    )


def local_time_leaf(time_zone: str) -> Leaf:
    """Return a leaf that parses ``yyyy-MM-dd HH:mm`` as local time in ``time_zone``."""
    return Leaf(
        f"IF($raw RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}$', try_cast($raw || ':00{time_zone}' AS TIMESTAMP_LTZ), NULL)"
    )


TEXT = Leaf("IF($raw = '', NULL, $raw)")
# For sources that send the string "none" or "null" for a missing value.
TEXT_OR_NONE = Leaf(r"IF($raw RLIKE r'(?i)^(\s*(none|null)\s*)?\z', NULL, $raw)")
DOUBLE = Leaf(f"IF({_IS_NUMBER_SQL}, try_cast($raw AS DOUBLE), NULL)")
LONG = _integer_leaf("BIGINT")
INT = _integer_leaf("INT")
BOOLEAN = Leaf(
    "CASE lower(trim($raw)) WHEN 'true' THEN true WHEN 'false' THEN false END"
)
# ISO-8601. Values without an offset are treated as UTC, regardless of the session time zone.
TIME = Leaf(f"""CASE
    WHEN $raw RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}$' THEN try_cast($raw AS TIMESTAMP_LTZ)
    WHEN $raw RLIKE r'^{_DATE_PATTERN}({_HOUR_MINUTE_PATTERN}({_SECONDS_PATTERN})?)?$'
        THEN try_cast(string(try_cast($raw AS TIMESTAMP_NTZ)) || 'Z' AS TIMESTAMP_LTZ)
    WHEN $raw RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_ZONE_PATTERN}$' THEN try_cast(overlay($raw, ':00', 17, 0) AS TIMESTAMP_LTZ)
    END""")
EPOCH_MILLIS = _epoch_time_leaf(1000)
EPOCH_MICROS = _epoch_time_leaf(1)
TIME_OR_EPOCH_MILLIS = Leaf(f"coalesce({TIME.template}, {EPOCH_MILLIS.template})")
# Schemaless parts of a payload, kept as a JSON string or as a map of strings.
JSON_OBJECT = Leaf("IF(json_object_keys($raw) IS NULL, NULL, $raw)")
JSON_ARRAY = Leaf("IF(json_array_length($raw) IS NULL, NULL, $raw)")
TEXT_MAP = Leaf("$raw", raw_type="map<string, string>")


def raw_type(shape: Shape) -> str:
    """Return the Spark DDL type used to parse a payload of this shape, before its leaves are cast."""
    if isinstance(shape, Leaf):
        return shape.raw_type
    if isinstance(shape, list):
        return f"array<{raw_type(shape[0])}>"
    return (
        "struct<"
        + ", ".join(f"`{key}`: {raw_type(field)}" for key, field in shape.items())
        + ">"
    )


def cast_fields(
    raw: str, fields: Fields, naming: NamingStrategy = snake_case
) -> list[Column]:
    """Return one typed column per field of the parsed struct ``raw``, renaming keys recursively with ``naming``."""
    return [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in _cast_fields_sql(raw, fields, naming, depth=0)
    ]


def drop_shape_keys(shape: Shape, keys: Collection[str]) -> Shape:
    """Return the shape with the given keys removed at every nesting level."""
    if isinstance(shape, Leaf):
        return shape
    if isinstance(shape, list):
        return [drop_shape_keys(shape[0], keys)]
    return {
        key: drop_shape_keys(field, keys)
        for key, field in shape.items()
        if key not in keys
    }


def select_shape_paths(shape: Shape, paths: Collection[str]) -> Shape:
    """Prune the shape to the fields at the given dotted paths, which may traverse arrays."""
    if isinstance(shape, list):
        return [select_shape_paths(shape[0], paths)]
    selected = {}
    for key, field in shape.items():
        subpaths = [
            path.removeprefix(f"{key}.") for path in paths if path.startswith(f"{key}.")
        ]
        if key in paths or subpaths:
            selected[key] = (
                field if key in paths else select_shape_paths(field, subpaths)
            )
    return selected


def _cast_fields_sql(
    raw: str, fields: Fields, naming: NamingStrategy, depth: int
) -> list[tuple[str, str]]:
    return [
        (
            getattr(field, "name", None) or naming(key),
            _cast_sql(f"{raw}.`{key}`", field, naming, depth),
        )
        for key, field in fields.items()
    ]


def _cast_sql(raw: str, shape: Shape, naming: NamingStrategy, depth: int) -> str:
    if isinstance(shape, Leaf):
        return shape.sql(raw)
    if isinstance(shape, list):
        lambda_var = f"element_{depth}"
        return f"transform({raw}, {lambda_var} -> {_cast_sql(lambda_var, shape[0], naming, depth + 1)})"
    fields_sql = ", ".join(
        f"'{name}', {sql}" for name, sql in _cast_fields_sql(raw, shape, naming, depth)
    )
    return f"IF({raw} IS NULL, NULL, named_struct({fields_sql}))"


def with_pushdown_barrier(expression: Column) -> Column:
    """Stop predicate pushdown from inlining an expensive expression, such as a parse, into every filter that uses it.

    Filters are not pushed through a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expression))

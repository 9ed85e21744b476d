"""Parse and type-check loosely typed JSON using Spark variants.

A cast is not a type check: Spark casts JSON ``true`` and ``"12"`` to numbers. The ``as_*`` functions
return a value only if its JSON type matches.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract,
    rlike,
    schema_of_variant,
    size,
    str_to_map,
    try_variant_get,
    when,
)

from hirelake.functions.evaluation import bind_once
from hirelake.functions.json_text import children, truncate_to_depth
from hirelake.schemas import to_ddl

# Maps Spark variant type names to JSON type names.
_JSON_TYPES = (
    "STRING:string,BIGINT:number,DECIMAL:number,DOUBLE:number,"
    "BOOLEAN:boolean,ARRAY:array,OBJECT:object,VOID:null"
)

# String forms of zero, false and empty containers, which job boards send in place of missing values.
_PLACEHOLDERS = ("0", "0.0", "-0.0", "false", "[]", "{}")

_END_SENTINEL = "end_of_document_7c1e94d2"

# Spark builds variants and infers their schemas recursively, so nesting depth is capped. See ``parse_fitted``.
VARIANT_DEPTH = 200
VARIANT_BYTES = 128 << 20
_UNLIMITED = 2**31 - 1

# Child size limits, tried in order until the value fits in a variant. Children over the limit are dropped.
_CHILD_BYTES = [1 << bits for bits in (26, 24, 20, 16, 12, 8, 4)] + [0]


def parse_object(
    text: Column | str, fields: Mapping[str, str], max_depth: int = VARIANT_DEPTH
) -> Column:
    """Parse ``fields`` from ``text``. Returns null unless it is exactly one JSON object matching those types.

    Object size is unlimited. A variant holds up to 128 MB, so ``array<variant>`` applies that limit per element.
    """
    schema = f"struct<{to_ddl({**fields, _END_SENTINEL: 'int'})}>"
    parsed = _parse(
        text,
        schema,
        f'{{"{_END_SENTINEL}":1}}',
        lambda item: item[_END_SENTINEL] == 1,
        max_depth,
    )
    return (
        bind_once(parsed, lambda record: record.dropFields(_END_SENTINEL))
        if fields
        else parsed
    )


def is_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one JSON object, of any size or depth."""
    return parse_object(text, {}, _UNLIMITED).isNotNull()


def parse_value(text: Column) -> Column:
    """Parse a valid JSON value as a variant. Returns null if it exceeds the variant depth or size limit."""
    return from_json(
        concat(lit('{"value":'), text, lit("}")), "value variant", _parser_options()
    )["value"]


def parse_fitted(text: Column) -> Column:
    """Parse a valid JSON value of any depth or size as a variant of the same type, truncating it to fit.

    Values nested too deeply become null. If the rest is still too large, the largest members or elements are dropped.
    """

    def parse_within_size_limit(truncated: Column) -> Column:
        def drop_largest_children(parts: Column) -> Column:
            def try_size_limit(acc: Column, max_bytes: Column) -> Column:
                body = array_join(
                    F.filter(parts, lambda part: octet_length(part) <= max_bytes), ","
                )
                return coalesce(
                    acc,
                    parse_value(
                        concat(truncated.substr(1, 1), body, truncated.substr(-1, 1))
                    ),
                )

            return aggregate(
                lit(_CHILD_BYTES), lit(None).cast("variant"), try_size_limit
            )

        return coalesce(
            parse_value(truncated),
            bind_once(children(truncated), drop_largest_children),
        )

    return coalesce(
        parse_value(text),
        bind_once(truncate_to_depth(text, VARIANT_DEPTH // 2), parse_within_size_limit),
    )


def parse_members(text: Column | str) -> Column:
    """Parse ``text`` as a map of variants. Returns null unless it is exactly one JSON object."""
    value = _parse(
        text,
        "variant",
        f'"{_END_SENTINEL}"',
        lambda item: item.try_cast("string") == _END_SENTINEL,
    )
    truncated = when(
        is_object(text), parse_value(truncate_to_depth(text, VARIANT_DEPTH // 2))
    )
    return coalesce(value, truncated).try_cast("map<string, variant>")


def array_length(text: Column | str) -> Column:
    """Count the elements in ``text``. Returns null unless it is exactly one JSON array, of any size or depth."""
    # Text that is valid both as a member value and as an array element must be a single JSON value.
    as_member, as_element = (
        is_object(concat(lit(a), text, lit(b)))
        for a, b in (('{"":', "}"), ('{"":[', "]}"))
    )
    is_array = rlike(text, lit(r"\A\s*+\[")) & as_member & as_element
    sentinel = f'["{_END_SENTINEL}"]'
    elements = _parse(
        text,
        "array<variant>",
        sentinel,
        lambda item: get(item, 0).try_cast("string") == _END_SENTINEL,
    )
    return coalesce(array_size(elements), when(is_array, size(children(text))))


def _parse(
    text: Column | str,
    schema: str,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
    max_depth: int = VARIANT_DEPTH,
) -> Column:
    """Parse ``text`` in an array with an end sentinel to detect trailing content, which Spark's parser ignores."""
    wrapped = concat(lit('{"items":['), text, lit(f",{sentinel}]}}"))

    def extract_value(parsed: Column) -> Column:
        return when(
            parsed["unread"].isNull() & is_sentinel(get(parsed["items"], 1)),
            get(parsed["items"], 0),
        )

    return bind_once(
        from_json(
            wrapped, f"items array<{schema}>, unread string", _parser_options(max_depth)
        ),
        extract_value,
    )


def _parser_options(max_depth: int = VARIANT_DEPTH) -> dict[str, object]:
    return {
        "allowSingleQuotes": False,
        "allowNonNumericNumbers": False,
        "maxStringLen": _UNLIMITED,
        "maxNumLen": _UNLIMITED,
        "maxNestingDepth": max_depth,
        "columnNameOfCorruptRecord": "unread",
    }


def member(value: Column | str, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted, case-sensitive path, cast to ``data_type``, or null if the path is missing."""
    return try_variant_get(value, f"$.{path}", data_type)


def json_type(value: Column | str) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``; SQL null for a missing value."""
    spark_type = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    return str_to_map(lit(_JSON_TYPES))[spark_type]


def is_string(value: Column | str) -> Column:
    """Check whether the value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column | str) -> Column:
    """Check whether the value is a JSON number."""
    return schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(is_number(value), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def has_value(record: Column | str, key: str) -> Column:
    """Check that the key is present and its value is not null, ``""``, zero, false or an empty container."""
    text = member(record, key, "string")
    return (text != "") & (~text.isin(*_PLACEHOLDERS) | is_string(member(record, key)))

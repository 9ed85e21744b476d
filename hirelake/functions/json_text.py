"""Split JSON text using only string boundaries and nesting depth.

These functions neither build a tree nor recurse, so input size and depth are unlimited. They do not validate
JSON syntax; use ``json_values`` for that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    btrim,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    try_parse_json,
    when,
    zip_with,
)

from hirelake.functions.evaluation import bind_once

_SPACE = " \t\r\n"
# A string literal, possibly unterminated at end of input. Possessive quantifiers avoid stack overflow on long input.
_STRING = r'"(?:[^"\\]++|\\[\s\S]?+)*+"?+'
_NO_BRACKETS = rf'(?:[^"\[\]{{}}]++|{_STRING})++'
# A member's key. The first member may be preceded by the object's opening brace.
_KEY = rf"\A\s*+\{{?\s*+({_STRING})\s*+:\s*+"


def split_on_unquoted_commas(text: Column) -> Column:
    """Split ``text`` on commas outside string literals."""
    return regexp_extract_all(
        concat(lit(","), text), lit(rf'\G,((?:[^",]++|{_STRING})*+)'), 1
    )


def depth_change(text: Column) -> Column:
    """Return the number of opening minus closing brackets outside string literals."""
    # Both patterns match whole strings, which skips any brackets inside them and cancels out in the difference.
    opened, closed = (
        regexp_count(text, lit(f"{_STRING}|{brackets}"))
        for brackets in (r"[\[{]", r"[\]}]")
    )
    return opened - closed


def skeleton(text: Column) -> Column:
    """Remove everything except brackets and the quotes that delimit strings."""
    return regexp_replace(text, r'(?:[^"\\\[\]{}]++|\\[\s\S]?+)++', "")


def cumulative_depths(fragments: Column) -> Column:
    """Return the nesting depth at the end of each consecutive fragment.

    Uses a prefix sum that doubles its stride at each step, since a fold would copy its growing array per fragment.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    steps = sequence(lit(0), log2(size(fragments) + 1).cast("int"))
    return aggregate(steps, transform(fragments, depth_change), scan_step)


def children(container: Column) -> Column:
    """Split a valid JSON array or object into the text of its elements or members. Scalars yield an empty array."""

    def merge_fragments(fragments: Column) -> Column:
        def split_at(ends: Column) -> Column:
            def extract_child(end: Column, index: Column) -> Column:
                start = coalesce(get(ends, index - 1), lit(0))
                return btrim(
                    array_join(F.slice(fragments, start + 1, end - start), ","),
                    lit(_SPACE),
                )

            return transform(ends, extract_child)

        child_ends = transform(
            cumulative_depths(fragments), lambda depth, i: when(depth == 0, i + 1)
        )
        return bind_once(array_compact(child_ends), split_at)

    contents = regexp_extract(container, r"(?s)\A\s*+[\[{](.*)[\]}]", 1)
    return array_remove(
        bind_once(split_on_unquoted_commas(contents), merge_fragments), ""
    )


def truncate_to_depth(text: Column, max_depth: int) -> Column:
    """Replace arrays and objects nested deeper than ``max_depth`` with ``null``. Expects valid JSON."""

    def truncate_token(token: Column, depth: Column) -> Column:
        level = depth + token.isin("]", "}").cast("int")
        return when(level <= max_depth, token).when(
            (level == max_depth + 1) & token.isin("[", "{"), "null"
        )

    tokens = regexp_extract_all(text, lit(rf"[\[\]{{}}]|{_NO_BRACKETS}"), 0)
    return array_join(
        bind_once(
            tokens, lambda arr: zip_with(arr, cumulative_depths(arr), truncate_token)
        ),
        "",
    )


def blank_long_strings(text: Column, max_length: int) -> Column:
    """Replace strings longer than ``max_length`` characters with empty strings. Expects valid JSON."""
    pattern = rf'"((?:[^"\\]|\\.){{0,{max_length}}}+)"|{_STRING}'
    return when(
        octet_length(text) > max_length, regexp_replace(text, pattern, '"$1"')
    ).otherwise(text)


def member_key(text: Column) -> Column:
    """Return the unescaped key of the member at the start of ``text``, or null if there is none."""
    return try_parse_json(regexp_extract(text, _KEY, 1)).try_cast("string")


def member_value(text: Column) -> Column:
    """Return the text after a member's key and colon."""
    return regexp_replace(text, _KEY, "")


def member_opening(text: Column) -> Column:
    """Return the key and opening bracket, e.g. ``"records":[``, of a member whose value is an array or object."""
    key, bracket = (regexp_extract(text, rf"{_KEY}([\[{{])", group) for group in (1, 2))
    return concat(key, lit(":"), bracket)

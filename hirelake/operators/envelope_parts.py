"""Split a large JSON file into small envelopes, so that no task or row has to hold the whole file.

The file is read in byte ranges that end at commas. A range alone does not show whether it starts inside a string, so
its change in nesting depth is computed for both cases. Cumulative sums over these statistics give each range its
initial parser state. Each range is then split at its first comma between two records or two envelope members, and
the text between consecutive split points is wrapped into a standalone JSON object.

The file is a valid object if and only if all its parts are, so a file that is malformed anywhere yields no records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_size,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    format_string,
    inline,
    last,
    lead,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from hirelake.functions import json_text
from hirelake.functions.evaluation import once, bind_once
from hirelake.operators.envelopes import HEADER, RECORDS, read_envelope
from hirelake.session import settings
from hirelake.sources.scratch import Materialise

_FILE_KEY = ["object_key", "landed_at"]

# Spark sizes its buffers for thousands of rows, but each row here holds megabytes. Read one row at a time, and fall
# back to sort-based aggregation, which can spill, as soon as a second group appears.
_LARGE_ROW_SETTINGS = {
    "parquet.block.row.count.limit": 1,
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2,
}

# Nesting depths between two envelope members, and between two children of such a member.
_IN_ENVELOPE, _IN_MEMBER = 1, 2


def split_envelopes(ranges: DataFrame, materialise_fn: Materialise) -> DataFrame:
    """Split landed files into parts, each with a ``body`` of the file header and the records from ``first_record``.

    ``ranges`` is a materialised table of ``object_key``, ``landed_at``, the file ``size``, an ``offset`` to sort by
    and the ``text`` without its trailing comma. A malformed file yields one row, whose body is also malformed.
    """
    split = ranges.join(
        materialise_fn(_initial_parser_states(ranges)), [*_FILE_KEY, "offset"]
    ).select(*_FILE_KEY, _split_into_fragments())
    fragments = materialize_text_chunks(split, materialise_fn)
    by_part = fragments.join(
        materialise_fn(_assign_fragments_to_parts(fragments)), [*_FILE_KEY, "offset"]
    ).groupBy(*_FILE_KEY, "part", "is_whole")
    ordered = sort_array(
        collect_list(struct("offset", concat("opener", "text", "closer").alias("text")))
    )
    parts = materialize_text_chunks(
        by_part.agg(array_join(ordered["text"], ",").alias("body")), materialise_fn
    )
    body_with_header = concat(regexp_replace("body", r"\}\s*+\z", ""), "header")
    return parts.join(
        materialise_fn(_verdicts(parts, fragments)), [*_FILE_KEY, "part"]
    ).select(
        *_FILE_KEY,
        coalesce("instead", body_with_header, "body").alias("body"),
        "first_record",
    )


def materialize_text_chunks(df: DataFrame, materialise_fn: Materialise) -> DataFrame:
    """Materialise a table of byte ranges or parts so that no task holds more than a few rows at a time."""
    with settings(df.sparkSession, _LARGE_ROW_SETTINGS):
        return materialise_fn(df)


def _initial_parser_states(ranges: DataFrame) -> DataFrame:
    """Compute each range's initial ``in_string`` flag and ``depth``, and whether the ranges cover the whole file."""
    range_stats = {
        "quotes": regexp_count("skeleton", lit('"')),
        "if_outside": json_text.depth_change(col("skeleton")),
        "if_inside": json_text.depth_change(concat(lit('"'), "skeleton")),
    }
    depth_delta = when(col("in_string"), col("if_inside")).otherwise(col("if_outside"))
    return (
        ranges.withColumns(
            {
                "bytes": octet_length("text") + 1,
                "skeleton": json_text.skeleton(col("text")),
            }
        )
        .withColumns(range_stats)
        .withColumn("in_string", _sum_before("quotes") % 2 == 1)
        .withColumn("depth", _sum_before(depth_delta))
        .withColumn(
            "is_whole", F.sum("bytes").over(_whole_file_window()) == col("size") + 1
        )
        .select(*_FILE_KEY, "offset", "in_string", "depth", "is_whole")
    )


def _split_into_fragments() -> Column:
    """Build a generator of the fragments before and after a range's split point, with metadata for reassembly."""

    def build_fragments(segments: Column) -> Column:
        def build_fragment(side: int, subset: Column) -> Column:
            members = F.filter(
                subset, lambda segment: segment["depth"] <= _IN_ENVELOPE
            )["text"]
            text = array_join(subset["text"], ",")
            return struct(
                (col("offset") * 2 + side).alias("offset"),
                when(lit(side == 1), subset[0]["depth"]).alias("cut_depth"),
                json_text.member_opening(try_element_at(members, lit(-1))).alias(
                    "last_member"
                ),
                exists(
                    members,
                    lambda member: json_text.member_key(member).eqNullSafe(RECORDS),
                ).alias("has_key"),
                (
                    text if side else substr(text, 1 + col("in_string").cast("int"))
                ).alias("text"),
                "is_whole",
            )

        def split_at(position: Column) -> Column:
            sides = (
                F.slice(segments, 1, position - 1),
                F.slice(segments, position, size(segments)),
            )
            return array(
                *(
                    when(size(subset) > 0, build_fragment(side, subset))
                    for side, subset in enumerate(sides)
                )
            )

        def is_split_point(segment: Column) -> Column:
            return segment["depth"].isin(_IN_ENVELOPE, _IN_MEMBER) & segment[
                "text"
            ].rlike(r"\A\s*+[^\]}]")

        split_position = array_position(
            array_append(transform(segments, is_split_point), True), True
        )
        return bind_once(split_position.cast("int"), split_at)

    def with_depths(texts: Column) -> Column:
        """Pair each segment with its depth, which is null if it continues a string from an earlier range."""
        depths = array_prepend(
            json_text.cumulative_depths(texts), when(~col("in_string"), 0)
        )
        paired = zip_with(
            texts,
            depths,
            lambda a, b: struct(a.alias("text"), (col("depth") + b).alias("depth")),
        )
        return F.slice(paired, 1, size(texts))

    requoted_text = concat(when(col("in_string"), '"').otherwise(""), "text")
    segments = bind_once(json_text.split_on_unquoted_commas(requoted_text), with_depths)
    return inline(array_compact(bind_once(segments, build_fragments)))


def _assign_fragments_to_parts(fragments: DataFrame) -> DataFrame:
    """Assign each fragment to a ``part``, with the brackets to prepend or append if it starts or ends that part."""
    open_member = last("last_member", ignorenulls=True)
    depth = col("cut_depth")
    next_depth = lead("cut_depth").over(_cumulative_window())
    opener = [
        when(depth.isNotNull(), "{"),
        when(depth == _IN_MEMBER, open_member.over(_before())),
    ]
    closer = [
        # A comma directly after an opening bracket is invalid JSON. Keep it so the split does not hide the error.
        when(next_depth.isNotNull() & col("ends_open"), ","),
        when(
            next_depth == _IN_MEMBER,
            when(open_member.over(_cumulative_window()).endswith("["), "]").otherwise(
                "}"
            ),
        ),
        when(next_depth.isNotNull(), "}"),
    ]
    return fragments.withColumn("ends_open", col("text").rlike(r"[\[{]\s*+\z")).select(
        *_FILE_KEY,
        "offset",
        _part_id(),
        concat_ws("", *opener).alias("opener"),
        concat_ws("", *closer).alias("closer"),
    )


def _verdicts(parts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Select the parts to emit, each with its ``first_record`` and the file's ``header``.

    For a malformed file, ``instead`` holds a placeholder body. For duplicate JSON keys the last value is used, as it
    is when the file is parsed whole.
    """
    fragments_by_file = fragments.select(*_FILE_KEY, "has_key", _part_id()).groupBy(
        _FILE_KEY
    )
    start_part = coalesce(F.max(when(col("has_key"), col("part"))), F.min("part"))
    envelope = col("envelope")
    header_values = {
        key: when(envelope[key].isNotNull(), array(parse(envelope[key])))
        for key, (_, parse) in HEADER.items()
    }
    summaries = parts.withColumn("envelope", once(read_envelope())).select(
        *_FILE_KEY,
        col("part").alias("offset"),
        (envelope.isNotNull() & col("is_whole")).alias("is_valid"),
        array_size(envelope[RECORDS]).alias("held"),
        xxhash64("part", "body").alias("checksum"),
        *(value.alias(key) for key, value in header_values.items()),
    )
    header = to_json(
        struct(
            *(
                last(key, ignorenulls=True).over(_whole_file_window())[0].alias(key)
                for key in HEADER
            )
        )
    )
    is_malformed = ~bool_and("is_valid").over(_whole_file_window())
    placeholder = format_string(
        "a malformed file with the checksum %d",
        bit_xor("checksum").over(_whole_file_window()),
    )
    is_continuation = (
        (col("offset") > col("start")) & (col("held") > 0) & col("instead").isNull()
    )
    return (
        summaries.withColumns(
            {"header": header, "instead": when(is_malformed, placeholder)}
        )
        .join(fragments_by_file.agg(start_part.alias("start")), _FILE_KEY)
        .filter((col("offset") == col("start")) | is_continuation)
        .select(
            *_FILE_KEY,
            col("offset").alias("part"),
            _sum_before("held").cast("int").alias("first_record"),
            when(col("header") != "{}", regexp_replace("header", r"\A\{", ",")).alias(
                "header"
            ),
            "instead",
        )
    )


def _part_id() -> Column:
    """Return the part ID, which is the offset of the part's first fragment."""
    last_split_offset = F.max(when(col("cut_depth").isNotNull(), col("offset"))).over(
        _cumulative_window()
    )
    return coalesce(last_split_offset, lit(0)).alias("part")


def _sum_before(column: Column | str) -> Column:
    return coalesce(F.sum(column).over(_before()), lit(0))


def _cumulative_window() -> WindowSpec:
    """Return a per-file window ordered by offset. It only processes one or two small rows per range, never the text."""
    return Window.partitionBy(*_FILE_KEY).orderBy("offset")


def _before() -> WindowSpec:
    return _cumulative_window().rowsBetween(Window.unboundedPreceding, -1)


def _whole_file_window() -> WindowSpec:
    return _cumulative_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

"""Parse landed JSON files into envelopes and records. A malformed file yields a flagged row instead of an error."""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from hirelake.functions.evaluation import once, bind_once
from hirelake.functions.json_text import (
    children,
    member_key,
    member_value,
    blank_long_strings,
)
from hirelake.functions.json_values import (
    VARIANT_BYTES,
    as_integer,
    as_string,
    is_object,
    json_type,
    parse_fitted,
    parse_object,
    parse_value,
)
from hirelake.functions.times import parse_object_key_date
from hirelake.operators.groups import top_n_per_group
from hirelake.schemas import DELIVERY_POSITION, LANDED_FILES, RAW_PREFIX
from hirelake.sources.scratch import Materialise, materialise

# Envelope key -> (output column, value parser).
HEADER = {
    "ingested_at": ("ingested_at", as_string),
    "query": ("search_query", as_string),
    "location": ("search_location", as_string),
    "count": ("declared_count", as_integer),
}
RECORDS = "records"

FILE_KEY = ["object_key"]
UPLOAD_KEY = ["object_key", "landed_at"]


def filter_by_prefix(landed: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the file deliveries under ``prefix``. ``first_record`` is 0 for a file that was not split."""
    files = landed.filter(col("object_key").startswith(prefix))
    if "first_record" not in files.columns:
        files = files.withColumn("first_record", lit(0))
    return files.select(
        *LANDED_FILES, *(name for name in DELIVERY_POSITION if name in files.columns)
    )


def deduplicate_deliveries(
    files: DataFrame, key: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Keep the earliest delivery of each file returned by ``filter_by_prefix``. Requires a full shuffle."""
    return top_n_per_group(files, [*key, "first_record"], [col("landed_at")], 1).drop(
        "place"
    )


@cache
def read_envelope() -> Column:
    """Parse the ``HEADER`` values and ``RECORDS`` as variants. Return null unless ``body`` is a single JSON object.

    Variants preserve JSON types and distinguish a missing key from a null. Nearly every body is parsed in one pass.
    If that fails on valid JSON, the text is split and each member and record is parsed separately. An oversized or
    deeply nested record then affects no other record or header field, and retains as much as a variant can hold.
    """

    def parse_from_members(members: Column) -> Column:
        def get_value(key: str) -> Column:
            return try_element_at(
                F.filter(members, lambda member: member["key"] == key), lit(-1)
            )["text"]

        def parse_elements(text: Column) -> Column:
            return when(text.startswith("["), transform(children(text), parse_fitted))

        header = (parse_value(get_value(key)).alias(key) for key in HEADER)
        return struct(
            *header, bind_once(get_value(RECORDS), parse_elements).alias(RECORDS)
        )

    def to_key_value(member: Column) -> Column:
        return struct(
            member_key(member).alias("key"), member_value(member).alias("text")
        )

    body = col("body")
    parsed_body = parse_object(
        body, dict.fromkeys(HEADER, "variant") | {RECORDS: "array<variant>"}
    )
    members = transform(children(blank_long_strings(body, VARIANT_BYTES)), to_key_value)
    return coalesce(
        parsed_body, when(is_object(body), bind_once(members, parse_from_members))
    )


def parse_envelopes(files: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``malformed`` flag, the header columns and ``records``."""

    def to_typed_struct(envelope: Column) -> Column:
        header = (
            parse(envelope[key]).alias(column)
            for key, (column, parse) in HEADER.items()
        )
        return struct(
            envelope.isNull().alias("malformed"),
            *header,
            envelope[RECORDS].alias(RECORDS)
        )

    # A single-row generator blocks predicate pushdown, which would repeat the parsing.
    fields = inline(transform(array(read_envelope()), to_typed_struct))
    return files.select(*(name for name in files.columns if name != "body"), fields)


def describe_envelopes(landed: DataFrame) -> DataFrame:
    """Summarise each raw file: delivery count, partition date, envelope fields and whether the declared count matches.

    Redeliveries and parts are merged after their records are counted, so no body is shuffled.
    """
    cumulative_count = (
        col("first_record") + coalesce(array_size(RECORDS), lit(0))
    ).cast("bigint")
    fields = struct(
        "malformed", *(column for column, _ in HEADER.values()), "record_count"
    )
    counted = parse_envelopes(filter_by_prefix(landed)).withColumn(
        "record_count", when(~col("malformed"), cumulative_count)
    )
    last_part = min_by(fields, struct("landed_at", -col("first_record")))
    return (
        counted.groupBy("object_key")
        .agg(
            count_if(col("first_record") == 0).alias("deliveries"),
            last_part.alias("first"),
        )
        .select(
            "object_key",
            "deliveries",
            parse_object_key_date(col("object_key")).alias("zone_date"),
            "first.*",
        )
        .withColumn(
            "count_matches",
            when(~col("malformed"), equal_null("record_count", "declared_count")),
        )
    )


def extract_records(
    landed: DataFrame,
    prefix: str = RAW_PREFIX,
    keep: Materialise = materialise,
    keep_empty_files: bool = False,
    key: Sequence[str] = FILE_KEY,
) -> DataFrame:
    """Explode files under ``prefix`` into one row per ``record``, with a 0-based ``record_pos`` and envelope fields.

    Deliveries are deduplicated by ``key``. Each body is read once, and its ``checksum`` is included. With
    ``keep_empty_files``, a file without records yields one row with a null position, so that a single pass over the
    JSON accounts for both files and records.

    Tables from ``sources.landed`` include each delivery's storage location, so duplicates are found from the keys
    alone and no body is shuffled. Any other table is shuffled by key, and its records are rebalanced.
    """
    files = filter_by_prefix(landed, prefix)
    has_location = "stored_at" in files.columns
    deduplicated = (
        _drop_redelivered_files(files, key, keep)
        if has_location
        else deduplicate_deliveries(files, key)
    )
    envelopes = parse_envelopes(
        deduplicated.withColumn("checksum", xxhash64("first_record", "body"))
    )
    explode = posexplode_outer if keep_empty_files else posexplode
    records = (
        envelopes.select("*", explode(RECORDS).alias("record_pos", "record"))
        .withColumn("record_pos", col("first_record") + col("record_pos"))
        .drop(RECORDS, *DELIVERY_POSITION)
    )
    return (
        records
        if has_location
        else records.hint("rebalance", "object_key", "record_pos")
    )


def _drop_redelivered_files(
    files: DataFrame, key: Sequence[str], keep: Materialise
) -> DataFrame:
    first_location = F.min(struct("landed_at", "stored_at"))["stored_at"]
    per_file = files.groupBy(*key).agg(
        first_location.alias("first"), count("*").alias("rows")
    )
    duplicate_keys = keep(per_file.filter(col("rows") > 1).drop("rows"))
    joined = files.join(duplicate_keys, list(key), "left")
    return joined.filter(coalesce("first", "stored_at") == col("stored_at")).drop(
        "first"
    )


def schema_drift(records: DataFrame, known_keys: Collection[str]) -> DataFrame:
    """Count object records by landing date, top-level key and JSON type, with each key and type's first-seen date."""
    objects = records.select(
        to_date("landed_at").alias("landed_date"),
        once(col("record").try_cast("map<string, variant>")).alias("members"),
    ).filter(col("members").isNotNull())
    members = objects.select(
        "landed_date", posexplode_outer("members").alias("position", "field", "value")
    )
    # Every object, even an empty one, has exactly one first row, so counting these gives the daily object count.
    is_first_row = coalesce("position", lit(0)) == 0
    counts = members.groupBy(
        "landed_date", "field", json_type("value").alias("json_type")
    ).agg(count("*").alias("records"), count_if(is_first_row).alias("leading"))
    return (
        counts.withColumn(
            "share",
            col("records") / F.sum("leading").over(Window.partitionBy("landed_date")),
        )
        .filter(col("field").isNotNull())
        .drop("leading")
        .withColumn("known", col("field").isin(*known_keys))
        .withColumn(
            "first_seen",
            F.min("landed_date").over(Window.partitionBy("field", "json_type")),
        )
    )

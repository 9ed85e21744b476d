"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_folder, to_dicts, make_df

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Output and intermediate column names used by the operators. "score" appears twice.
COLLIDING_COLUMN_NAMES = (
    *(
        "score",
        "score",
        "label",
        "place",
        "row",
        "version",
        "document",
        "fingerprint",
        "length",
        "content",
        "count",
    ),
    *(
        "keep_id",
        "kept",
        "component_id",
        "node",
        "ids",
        "tokens",
        "offset",
        "block",
        "guess",
        "rule",
        "host",
        "digest",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int) -> str:
    """Generate random text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mon", "el", "us", "ko", "an", "é", "sh", "pli"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        for _ in range(num_words)
    )


VERY_LONG_TEXT = random_text(0, 150_000)

# Covers null and blank texts, a duplicate row, conflicting texts for one ID, null IDs and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One short Text."),
    (4, "One short Text."),
    (5, "one short text."),
    (6, "two texts under"),
    (6, "a single id"),
    (None, "a row without an id"),
    (None, None),
    (-7, "\x00 ünï 漢字 🙂 12345"),
    (2**62, VERY_LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing columns with nulls."""
    return make_df(spark, DOCUMENTS, (dict(zip(DOCUMENTS, row)) for row in rows))


def with_colliding_columns(table: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return table.select(
        "*",
        *(
            lit("clash").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name not in table.columns
        ),
    )


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with colliding column names."""
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


@cache
def generated(scale: str, table: str) -> dict[int, dict]:
    """Load the rows of a generated table, keyed by the first column."""
    rows = pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}


def index_by_id(table: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = to_dicts(table)
    rows_by_id = {row[table.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def query_arrow_tables(sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over Arrow tables."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def tokenise_lowercase(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


# Sentences in languages absent from the generated tables, plus a gibberish sample.
MULTILINGUAL_TEXTS = {
    "ru": "Вчера вечером мы долго гуляли по набережной и говорили о том, как быстро меняется наш город.",
    "zh": "昨天晚上我们沿着河边散步了很久，谈论这座城市的变化有多快。",
    "ar": "مساء أمس مشينا طويلا على ضفة النهر وتحدثنا عن سرعة تغير مدينتنا.",
    "el": "Χθες το βράδυ περπατήσαμε πολύ δίπλα στο ποτάμι και μιλήσαμε για την πόλη μας.",
    "fi": "Eilen illalla kävelimme pitkään joen rannalla ja puhuimme siitä, kuinka nopeasti kaupunkimme muuttuu.",
    "mash": "asdkjh qwpoeiru zxmcnvb lkjhgf poiuytr mnbvcxz qazwsx jkljkl hgfhgf sdfsdf",
}

"""Corpus pipeline: language filtering, quality filtering, exact and near deduplication, and sequence packing.

Each stage takes a session, the previous stage's output and the table directory. All stages but the last filter
their input and preserve every column, regardless of name. Empty input produces an empty result.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hirelake.llm import packing
from hirelake.llm.exact_dedup import drop_exact_duplicates
from hirelake.llm.language import fit_language
from hirelake.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    fit_document_quality,
    read,
    tokenizer_file,
)
from hirelake.llm.runtime import steps
from hirelake.llm.simhash import drop_near_duplicates
from hirelake.sources.scratch import materialise

# All trained languages are accepted, so the threshold is low enough to keep a text split evenly between two.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents written in one of ``languages`` (default: any language in the ``lang`` column).

    Drops texts that are null, contain no letters or match no trained language. Duplicate rows get the same result.
    """
    return fit_language(docs, background=True).keep_identified(
        docs, languages, MIN_LANGUAGE_SCORE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. If no document has a training label, all are kept.

    Null text is scored as an empty string. Duplicate rows get the same result.
    """
    return fit_document_quality(docs, read(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id. Drops rows with a null id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash near-duplicate cluster. Drops rows with a null id."""
    return drop_near_duplicates(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its chunks with their token ids, checksum and position in a packed sequence.

    Null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    chunks = packing.split_into_pieces(docs, tokenizer_file(BYTE_TOKENIZER), END_ID)
    return packing.pack(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet. Only the final output is retained."""
    *filter_stages, (_, final_stage) = STAGES
    with steps(spark) as checkpoint:
        docs = read(spark, sf_dir)
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))

"""Corpus queries over the full ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` tables.

Tokenizer files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    format_string,
    lit,
    regexp_extract,
    sha2,
    size,
    when,
)

from hirelake.llm import packing, quality, subwords, url_filter
from hirelake.llm.alignment import TokenizerPair, align_documents
from hirelake.llm.decontamination import contamination
from hirelake.llm.documents import in_fold, lower_ascii, text_or_empty
from hirelake.llm.embedding_dedup import embedding_groups
from hirelake.llm.exact_dedup import find_exact_duplicates
from hirelake.llm.katz import fit_and_score
from hirelake.llm.language import fit_language
from hirelake.llm.line_dedup import drop_template_lines
from hirelake.llm.simhash import simhash_groups
from hirelake.llm.url_filter import ALLOW, BLOCK
from hirelake.session import configure

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in the tokenizer directory."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def fit_document_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit a quality model with the log2 bucket of each document's declared ``n_chars`` as its metadata feature."""
    return quality.fit_quality(docs, labels, metadata=["floor(log2(n_chars))"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding one of five folds out of training."""
    docs = read(spark, data_dir)
    held_out = in_fold(5, 0)
    model = fit_document_quality(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return model.scores(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id among its exact duplicates, and the SHA-256 of its ASCII-lowercased text."""
    return find_exact_duplicates(
        read(spark, data_dir),
        beside=[sha2(lower_ascii(text_or_empty()), 256).alias("text_sha256")],
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, token count and decoded text."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return subwords.encode(read(spark, data_dir), model_file).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        subwords.decode(col("ids"), model_file).alias("decoded"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return drop_template_lines(read(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to rules mined from labelled documents' pages.

    The last number in a page's URL path is its document id. Low-quality or toxic documents count as blocked.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = regexp_extract(
        url_filter.url_part("path"), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    ).try_cast("bigint")
    verdict = when((col("quality") == 0) | (col("toxic") == 1), BLOCK).when(
        col("quality") == 1, ALLOW
    )
    labels = read(spark, data_dir, "labels").select("doc_id", verdict.alias("verdict"))
    mined_rules = url_filter.mine_url_rules(
        pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    )
    return url_filter.judge_urls(pages, mined_rules, SITE_RULES)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, holding one of four folds out of training."""
    docs = read(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = fit_language(docs.filter(~held_out)).predictions(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model, holding one of seven folds out of training."""
    docs = read(spark, data_dir)
    held_out = in_fold(7, 2)
    model, scores = fit_and_score(docs.filter(~held_out), docs.filter(held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, returning each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(
        read(spark, data_dir), tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), END_ID
    )
    return packing.pack(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and its duplicate group."""
    return embedding_groups(read(spark, data_dir, "embeddings"))


def simhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read(spark, data_dir)).withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the leaked items."""
    matches = contamination(read(spark, data_dir), read(spark, data_dir, "benchmark"))
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return matches.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, with a digest of the alignment groups."""
    pair = TokenizerPair.from_files(
        *(tokenizer_file(name, tokenizer_dir) for name in (BYTE_TOKENIZER, PIECE_MODEL))
    )
    aligned = align_documents(
        read(spark, data_dir),
        pair,
        lambda ids: when(ids == "", "").otherwise(sha2(ids, 256)),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")

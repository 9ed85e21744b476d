"""Corpus jobs. Each reads a Parquet table and writes a new table or model; existing output is never overwritten."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirelake.llm import (
    decontamination,
    embedding_dedup,
    language,
    packing,
    quality,
    simhash,
    subwords,
    url_filter,
)
from hirelake.llm.alignment import TokenizerPair, align_documents, token_pairs
from hirelake.llm.exact_dedup import drop_exact_duplicates
from hirelake.llm.katz import KatzModel, fit_katz
from hirelake.llm.line_dedup import TemplateRules, remove_boilerplate
from hirelake.llm.periodic_runs import RunRules, remove_repetition
from hirelake.session import get_session
from hirelake.sources.files import Location

Arguments = argparse.Namespace
# A job returns the DataFrame to write, or None if it has saved a model itself.
Job = Callable[[DataFrame, Arguments], DataFrame | None]

COMMANDS: dict[str, tuple[Job, dict[str, dict]]] = {}

_MODEL_OPTION = {"required": True, "help": "what the matching fit command wrote"}
_TOKENIZER_OPTION = {
    "required": True,
    "help": "the tokenizer's file on the submitting machine",
}


def _command(name: str, **options: dict) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = job, options
        return job

    return register


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


def _list_option(help_text: str) -> dict:
    return {"nargs": "+", "default": [], "help": help_text}


@_command("fit-language")
def _fit_language(docs: DataFrame, args: Arguments) -> None:
    """Train a language classifier on the text and lang columns, with a background class for other languages."""
    language.fit_language(docs, background=True).save(docs.sparkSession, args.output)


@_command(
    "filter-language",
    model=_MODEL_OPTION,
    languages=_list_option("the languages to keep (default: all learned ones)"),
    min_score=_numeric_option(
        language.MIN_SCORE, "the least probability of the language"
    ),
)
def _filter_language(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents in the selected languages."""
    model = language.LanguageModel.load(docs.sparkSession, args.model)
    return model.keep_identified(docs, args.languages or None, args.min_score)


@_command(
    "fit-quality",
    labels={
        "required": True,
        "help": "a Parquet table of doc_id and quality, 1 for good and 0 for bad",
    },
    metadata=_list_option(
        "categorical columns or SQL expressions to learn from besides the text"
    ),
)
def _fit_quality(docs: DataFrame, args: Arguments) -> None:
    """Train a document quality classifier."""
    spark = docs.sparkSession
    quality.fit_quality(docs, spark.read.parquet(args.labels), args.metadata).save(
        spark, args.output
    )


@_command(
    "filter-quality",
    model=_MODEL_OPTION,
    min_score=_numeric_option(quality.MIN_SCORE, "the least score to keep"),
)
def _filter_quality(docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep the documents that meet the minimum quality score."""
    return quality.QualityModel.load(docs.sparkSession, args.model).keep_good(
        docs, args.min_score
    )


@_command("fit-url-rules")
def _fit_url_rules(labelled: DataFrame, args: Arguments) -> DataFrame:
    """Mine URL filter rules from the url and verdict (allow or block) columns."""
    return url_filter.mine_url_rules(labelled)


@_command(
    "judge-urls",
    model=_MODEL_OPTION,
    allow=_list_option("sites to allow, such as example.org/docs/"),
    block=_list_option("sites to block; a site in both lists is blocked"),
)
def _classify_urls(pages: DataFrame, args: Arguments) -> DataFrame:
    """Classify each page_id as allowed or blocked based on its url."""
    site_verdicts = dict.fromkeys(args.allow, url_filter.ALLOW) | dict.fromkeys(
        args.block, url_filter.BLOCK
    )
    return url_filter.judge_urls(
        pages, pages.sparkSession.read.parquet(args.model), site_verdicts
    )


@_command(
    "drop-copies",
    match_case={"action": "store_true", "help": "tell A to Z from a to z"},
)
def _drop_duplicates(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(docs, ignore_case=not args.match_case)


@_command(
    "drop-near-copies",
    shingle_words=_numeric_option(simhash.SHINGLE_WORDS, "words per shingle"),
    max_distance=_numeric_option(
        simhash.MAX_DISTANCE, "the most bits in which near copies differ"
    ),
)
def _drop_near_duplicates(docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop near duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)


@_command(
    "drop-boilerplate",
    min_documents=_numeric_option(
        TemplateRules.min_documents, "documents that share a template"
    ),
)
def _drop_boilerplate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove lines whose template recurs across documents. Deduplicate the documents before running this."""
    return remove_boilerplate(docs, TemplateRules(min_documents=args.min_documents))


@_command(
    "drop-repetition",
    min_words=_numeric_option(RunRules.min_words, "words in the shortest run"),
    min_repeats=_numeric_option(
        RunRules.min_repeats, "how often a run goes through its period"
    ),
)
def _drop_repetition(docs: DataFrame, args: Arguments) -> DataFrame:
    """Collapse each run of a repeating word sequence to its first occurrence."""
    return remove_repetition(docs, RunRules(args.min_words, args.min_repeats))


# Maps each --remedy choice to the function that handles contaminated passages.
_DECONTAMINATION_ACTIONS = {
    "report": decontamination.contamination,
    "cut": decontamination.without_benchmark_passages,
    "drop": decontamination.drop_contaminated,
}


@_command(
    "decontaminate",
    benchmark={"required": True, "help": "a Parquet table of item_id and text"},
    remedy={
        "choices": list(_DECONTAMINATION_ACTIONS),
        "default": "cut",
        "help": "list or cut the passages, or drop their documents",
    },
    window_words=_numeric_option(
        decontamination.SearchRules.window_words,
        "consecutive words that count as a leak",
    ),
)
def _decontaminate(docs: DataFrame, args: Arguments) -> DataFrame:
    """Report or remove benchmark contamination in the documents."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return _DECONTAMINATION_ACTIONS[args.remedy](
        docs, benchmark, decontamination.SearchRules(args.window_words)
    )


@_command(
    "align",
    byte_tokenizer=_TOKENIZER_OPTION,
    piece_model=_TOKENIZER_OPTION,
    pairs={
        "action": "store_true",
        "help": "write the counts of linked ids instead of one row per document",
    },
)
def _align(docs: DataFrame, args: Arguments) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer with those of a SentencePiece model."""
    tokenizers = TokenizerPair.from_files(args.byte_tokenizer, args.piece_model)
    return (token_pairs if args.pairs else align_documents)(docs, tokenizers)


@_command(
    "group-embeddings",
    min_cosine=_numeric_option(
        embedding_dedup.MIN_COSINE, "the least cosine of near duplicates"
    ),
)
def _group_embeddings(embeddings: DataFrame, args: Arguments) -> DataFrame:
    """Assign each vec_id to a group of near-duplicate embeddings with the same label."""
    return embedding_dedup.embedding_groups(embeddings, args.min_cosine)


@_command("fit-ngrams", order=_numeric_option(3, "words in the longest n-gram"))
def _fit_ngrams(docs: DataFrame, args: Arguments) -> None:
    """Fit a Katz backoff model on all documents."""
    fit_katz(docs, args.output, args.order)


@_command("score-ngrams", model=_MODEL_OPTION)
def _score_ngrams(docs: DataFrame, args: Arguments) -> DataFrame:
    """Compute the log10 probability and perplexity of each document."""
    scores = KatzModel.load(docs.sparkSession, args.model).scores(docs)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


@_command("encode", tokenizer=_TOKENIZER_OPTION)
def _encode(docs: DataFrame, args: Arguments) -> DataFrame:
    """Encode each text as SentencePiece ids."""
    return subwords.encode(docs, args.tokenizer)


@_command("decode", tokenizer=_TOKENIZER_OPTION)
def _decode(encoded: DataFrame, args: Arguments) -> DataFrame:
    """Decode SentencePiece ids back into text."""
    return encoded.select(
        "doc_id", subwords.decode(col("ids"), args.tokenizer).alias("text")
    )


@_command(
    "pack",
    tokenizer=_TOKENIZER_OPTION,
    end_id={
        "type": int,
        "required": True,
        "help": "the id that ends a document and pads a sequence",
    },
    window=_numeric_option(packing.WINDOW, "tokens per sequence"),
)
def _pack(docs: DataFrame, args: Arguments) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    chunks = packing.split_into_pieces(docs, args.tokenizer, args.end_id, args.window)
    return packing.build_sequences(
        packing.pack(chunks, args.window), args.end_id, args.window
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser("python -m hirelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a path that does not exist yet")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = get_session()
    if Location.of(spark, args.output).exists():
        parser.error(f"{args.output} already exists")
    result = args.job(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output, compression="zstd")

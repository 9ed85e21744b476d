"""Boilerplate removal by log-template mining, using only DataFrame operations.

Lines are parsed as in Drain (He et al., ICWS 2017). Tokens containing a digit or an ``@`` are masked as wildcards,
and a fixed-depth tree assigns each line to a leaf by its token count and leading tokens. Drain then merges a
leaf's lines in arrival order. This module uses majority voting instead, which is order-independent and lets a leaf
of any size be distributed across tasks: a token is kept if most similar lines have it at the same position, and
is otherwise treated as a variable field. Lines whose template recurs across documents are dropped.

Matching wildcards do not imply that two lines are similar, so only constant tokens count towards similarity, and
a line is generalised only if the remaining words still cover enough of it. Numeric rows, and prose in scripts
written without spaces, therefore require an exact match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelake.functions.evaluation import bind_once
from hirelake.llm.documents import text_version
from hirelake.llm.runtime import steps
from hirelake.sources.scratch import Materialise, materialise

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*"
_NON_WORD_PATTERN = rf"{_VARIABLE_TOKEN}|(?<!\S)[^\s\p{{L}}]++(?!\S)|\s++"
_NEEDS_NORMALISING_PATTERN = r"[0-9@\t\x0B\f\r]"
_SHAPE_KEYS = ["leaf", "shape"]


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    Lines share a template if they have the same token count and first ``leading_tokens`` tokens, and match on a
    ``similarity`` fraction of their constant tokens, including at least one after that prefix. The template's words
    (constant tokens containing a letter) must cover a ``min_coverage`` fraction of a line's non-space characters.
    A template is recurring if it appears in at least ``min_documents`` documents.
    """

    leading_tokens: int = 3
    similarity: float = 0.7
    min_documents: int = 3
    min_coverage: float = 0.3


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Drop lines matching recurring templates; return ``doc_id``, ``text``, ``n_lines`` and ``n_dropped`` per row.

    Every occurrence is dropped, so deduplicate whole documents first. Text is split on line feeds; blank lines are
    kept, and remaining lines retain their order and spacing. Null text stays null and has zero lines. Duplicate rows
    count as one document but each produce an output row, and a null id is treated like any other id. Other columns
    are ignored, and empty input returns no rows.
    """
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    return (
        _texts(docs)
        .join(_find_dropped_lines(docs, rules), "document", "left")
        .select(
            "document.doc_id",
            _remaining_text().alias("text"),
            coalesce(newline_count + 1, lit(0)).cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        )
    )


def remove_boilerplate(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Clean ``text`` as ``drop_template_lines`` does, preserving every row and column regardless of column names."""
    rows = docs.select(_document_key(), struct("*").alias("row"))
    joined = rows.join(_find_dropped_lines(docs, rules), "document", "left").select(
        "row", "row.text", "dropped"
    )
    return joined.select(
        col("row").withField("text", _remaining_text()).alias("row")
    ).select("row.*")


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` removes and the number of ``documents`` containing it."""
    with steps(docs.sparkSession) as checkpoint:
        _, recurring, template_texts = _parse_templates(docs, rules, checkpoint)
        return materialise(
            recurring.join(template_texts, ["leaf", "template_id"])
            .distinct()
            .select("template", "documents")
        )


def _find_dropped_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each ``document`` that contains boilerplate, with the line numbers to remove in ``dropped``."""
    with steps(docs.sparkSession) as checkpoint:
        lines, recurring, _ = _parse_templates(docs, rules, checkpoint)
        dropped_lines = lines.join(recurring, ["leaf", "template_id"], "left_semi")
        return materialise(
            dropped_lines.groupBy("document").agg(
                collect_list("line_no").alias("dropped")
            )
        )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    return when(isnull("dropped"), col("text")).otherwise(
        bind_once(_split_lines(), join_remaining_lines)
    )


def _parse_templates(
    docs: DataFrame, rules: TemplateRules, checkpoint: Materialise
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate lines with their template ids, the recurring template ids, and an id-to-text lookup."""
    tokenised = (
        _texts(docs)
        .select("document", posexplode(_split_lines()).alias("line_no", "line"))
        .select(
            "document",
            "line_no",
            _characters().alias("characters"),
            _tokenize_line(rules).alias("tokens"),
        )
    )
    path_hash = xxhash64(size("tokens"), F.slice("tokens", 1, rules.leading_tokens))
    leaf = when(size("tokens") > 0, path_hash)
    hashed = checkpoint(
        tokenised.withColumns({"leaf": leaf, "shape": xxhash64("tokens")}).drop(
            "tokens"
        )
    )
    # In ordinary prose most leaves have too few lines to recur, so prune them to avoid shuffling their tokens.
    frequent_leaves = checkpoint(
        hashed.groupBy("leaf").count().filter(col("count") >= rules.min_documents)
    )
    candidates = checkpoint(
        hashed.join(frequent_leaves, "leaf", "left_semi").distinct()
    )

    templates = checkpoint(
        _derive_templates(
            checkpoint(_distinct_shapes(docs, candidates, rules)), rules, checkpoint
        )
    )
    meets_coverage = col("covered") >= col("characters") * rules.min_coverage
    template_ids = templates.select(
        *_SHAPE_KEYS,
        "covered",
        *(xxhash64(name).alias(name) for name in ("general", "own")),
    )
    template_id = (
        when(meets_coverage, col("general")).otherwise(col("own")).alias("template_id")
    )
    lines = checkpoint(
        candidates.join(template_ids, _SHAPE_KEYS).select(
            "document", "line_no", "leaf", template_id
        )
    )
    doc_counts = lines.groupBy("leaf", "template_id").agg(
        count_distinct("document").alias("documents")
    )
    recurring = checkpoint(doc_counts.filter(col("documents") >= rules.min_documents))
    template_texts = templates.select(
        "leaf", explode(array("general", "own")).alias("template")
    )
    return (
        lines,
        recurring,
        template_texts.withColumn("template_id", xxhash64("template")),
    )


def _distinct_shapes(
    docs: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return each distinct candidate ``tokens`` sequence, read from one example line, with its ``documents`` count."""
    shapes = candidates.groupBy(_SHAPE_KEYS).agg(
        count_distinct("document").alias("documents"),
        F.min(struct("document", "line_no")).alias("example"),
    )
    shapes_by_doc = shapes.groupBy(col("example.document").alias("document")).agg(
        collect_list(struct(*_SHAPE_KEYS, "documents", "example.line_no")).alias(
            "wanted"
        )
    )
    examples = bind_once(
        _split_lines(),
        lambda lines: transform(
            "wanted", lambda shape: shape.withField("line", lines[shape["line_no"]])
        ),
    )
    example_lines = (
        _texts(docs).join(shapes_by_doc, "document").select(inline(examples)).distinct()
    )
    return example_lines.select(
        *_SHAPE_KEYS, "documents", _tokenize_line(rules).alias("tokens")
    )


def _derive_templates(
    shapes: DataFrame, rules: TemplateRules, checkpoint: Materialise
) -> DataFrame:
    """Return each shape's ``own`` tokens, ``general`` template and the template's word character count (``covered``).

    A token's support is the number of documents that contain it at the same position in the same leaf. If a line
    must match others on k tokens, its k-th highest support bounds the number of matching lines (``cluster_size``).
    """
    token_keys = ["leaf", "place", "token"]
    tokens = shapes.select(
        *_SHAPE_KEYS, "documents", posexplode("tokens").alias("place", "token")
    )
    token_support = checkpoint(
        tokens.groupBy(token_keys).agg(F.sum("documents").alias("support"))
    )
    shapes_with_support = (
        tokens.join(token_support, token_keys)
        .groupBy(_SHAPE_KEYS)
        .agg(
            sort_array(collect_list(struct("place", "token", "support"))).alias(
                "fields"
            )
        )
    )
    constants = F.filter("fields", lambda field: field["token"] != WILDCARD)
    n_leading = size(
        F.filter(constants, lambda field: field["place"] < rules.leading_tokens)
    )
    min_matches = greatest(
        ceil(size(constants) * rules.similarity).cast("int"), n_leading + 1
    )
    cluster_size = get(
        sort_array(constants["support"], asc=False),
        least(min_matches, size(constants)) - 1,
    )

    def mask_rare_tokens(cluster_size: Column) -> Column:
        min_support = least(
            cluster_size,
            greatest(floor(cluster_size / 2) + 1, lit(rules.min_documents)),
        )
        return transform(
            "fields",
            lambda field: when(
                field["support"] >= min_support, field["token"]
            ).otherwise(WILDCARD),
        )

    general, exact = (
        array_join(tokens, " ")
        for tokens in (bind_once(cluster_size, mask_rare_tokens), col("fields.token"))
    )
    templates = shapes_with_support.select(
        *_SHAPE_KEYS, general.alias("general"), exact.alias("own")
    )
    return templates.withColumn("covered", _count_word_chars(col("general")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(_document_key(), "text")


def _document_key() -> Column:
    return struct("doc_id", text_version().alias("version")).alias("document")


def _split_lines() -> Column:
    return split("text", "\n")


def _characters() -> Column:
    return length(replace("line", lit(" ")))


def _count_word_chars(text: Column) -> Column:
    return length(regexp_replace(text, _NON_WORD_PATTERN, ""))


def _tokenize_line(rules: TemplateRules) -> Column:
    """Split ``line`` into tokens, masking variable tokens unless word coverage is too low, as in a numeric row."""
    line = col("line")
    meets_coverage = _count_word_chars(line) >= _characters() * rules.min_coverage
    masked = when(
        meets_coverage, regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    ).otherwise(line)
    normalised = when(
        line.rlike(_NEEDS_NORMALISING_PATTERN), regexp_replace(masked, r"[^\S ]", " ")
    ).otherwise(line)
    return array_remove(split(normalised, " "), "")

"""URL filtering by site rules and association rules learned from labelled URLs, using only DataFrame operations.

Spark's FP-growth finds the sets of URL tokens that frequently co-occur with a verdict. Those that meet the support
and confidence thresholds become rules. An inverted index keys each rule by its rarest token, so a URL is checked
only against the rules indexed under one of its tokens.
"""

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hirelake.llm.documents import lower_ascii
from hirelake.llm.runtime import steps
from hirelake.sources.scratch import materialise
from hirelake.sources.tables import empty_table

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_PART_NAMES = ("host", "path", "query")
_RULES_SCHEMA = (
    "tokens array<string>, verdict string, confidence double, support bigint"
)


def judge_urls(
    pages: DataFrame, learned: DataFrame, sites: Mapping[str, str] | None = None
) -> DataFrame:
    """Classify each page's URL, returning ``page_id``, ``host``, ``path``, the matching site ``rule`` and ``verdict``.

    ``sites`` maps rules such as ``example.org/docs/`` to verdicts. A site rule matches its host and all subdomains
    by path prefix, and the longest match takes precedence. If none matches, the highest-confidence ``learned`` rule
    applies, with ties resolved to block; it is reported as ``learned_rule`` with its ``confidence``. All other URLs
    are allowed.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Duplicate rows and rows with a
    null id are classified as usual. Other columns are ignored, and empty input returns no rows.
    """
    sites = sites or {}
    urls = pages.select("url").distinct().withColumn("own", url_tokens())
    best_rule = F.max(struct("confidence", "verdict", "support", "tokens"))
    best_matches = (
        _join_matching_rules(urls, learned).groupBy("url").agg(best_rule.alias("best"))
    )

    parsed = pages.select(
        "page_id",
        "url",
        lower_ascii(url_part("host")).alias("host"),
        url_part("path").alias("path"),
    )
    sorted_rules = sorted(sites, key=lambda rule: (-len(rule), rule))
    rule = coalesce(
        *(when(_matches_site_rule(rule), rule) for rule in sorted_rules),
        lit(None).cast("string"),
    )
    site_verdicts = [
        when(col("rule") == rule, verdict) for rule, verdict in sites.items()
    ]
    return (
        parsed.withColumn("rule", rule)
        .join(materialise(best_matches), "url", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce(*site_verdicts, "best.verdict", lit(ALLOW)).alias("verdict"),
            array_join("best.tokens", " ").alias("learned_rule"),
            "best.confidence",
        )
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine rules (``tokens``, ``verdict``, ``confidence``, ``support``) from all ``url`` and ``verdict`` rows.

    A rule must hold for at least the fraction ``min_support`` of the URLs and for at least ``min_urls`` of them.
    It is dropped if the same rule with one token removed has equal or higher confidence. ``anchor`` is the rule's
    key in the inverted index.

    Every URL is passed to FP-growth, regardless of length. FP-growth enumerates all 2**n subsets of n co-occurring
    items, so tokens that occur in exactly the same URLs are mined as one item, whose rules are then expanded for
    each token. Rows with a null are ignored, and duplicate rows count once.
    """
    with steps(labelled_urls.sparkSession) as checkpoint:
        examples = (
            labelled_urls.select("url", "verdict")
            .filter(col("verdict").isin(ALLOW, BLOCK))
            .distinct()
        )
        tokens = checkpoint(
            examples.select(
                "url", "verdict", posexplode(url_tokens()).alias("place", "token")
            )
        )
        min_count = max(
            min_support * tokens.filter(col("place") == 0).count(), min_urls, 1
        )
        url_set_hash = struct(
            *(bit_xor(xxhash64(lit(seed), "url", "verdict")) for seed in range(2))
        )
        token_stats = tokens.groupBy("token").agg(
            count("*").alias("count"), url_set_hash.alias("urls")
        )
        token_groups = token_stats.filter(col("count") >= min_count).groupBy(
            "count", "urls"
        )
        items = checkpoint(
            token_groups.agg(
                F.min("token").alias("token"), collect_list("token").alias("alike")
            )
        )
        by_url = tokens.join(items, "token", "left_semi").groupBy("url", "verdict")
        baskets = checkpoint(by_url.agg(collect_list("token").alias("own")).drop("url"))
        rules = checkpoint(
            _rules_by_fp_growth(baskets, min_count, min_confidence).filter(
                col("support") >= min_count
            )
        )
        return materialise(_expand_rules(_drop_redundant_rules(rules), items))


def url_part(name: str) -> Column:
    """Extract the raw ``host``, ``path`` or ``query`` from the ``url`` column, or an empty string if it is missing."""
    return regexp_extract(
        coalesce("url", lit("")), _URL_PARTS, _PART_NAMES.index(name) + 1
    )


def url_tokens() -> Column:
    """Return the distinct tokens of ``url``, such as ``host:shop`` and ``path:cart``, with numbers normalised to 0."""

    def tokenise_part(name: str) -> Column:
        normalised = regexp_replace(lower_ascii(url_part(name)), "[0-9]+", "0")
        words = regexp_extract_all(normalised, lit(r"[\p{L}0]+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(concat(*map(tokenise_part, _PART_NAMES)))


def _matches_site_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
        slash + path
    )


def _join_matching_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on ``anchor``, keeping pairs where the rule's ``tokens`` are a subset of the row's ``own``."""
    candidates = rows.withColumn("anchor", explode("own")).join(rules, "anchor")
    return candidates.filter(size(array_except("tokens", "own")) == 0)


def _rules_by_fp_growth(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    num_baskets = baskets.count()
    if num_baskets < min_count:
        return empty_table(baskets.sparkSession, _RULES_SCHEMA)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets, minConfidence=min_confidence
    )
    rules = fp_growth.fit(
        baskets.select(array_append("own", col("verdict")).alias("items"))
    ).associationRules
    return rules.select(
        sort_array("antecedent").alias("tokens"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(col("support") * num_baskets).cast("bigint").alias("support"),
    ).filter(col("verdict").isin(ALLOW, BLOCK))


def _expand_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each rule over the Cartesian product of its items' ``alike`` tokens, with the rarest as ``anchor``."""

    def cross_tokens(acc: Column, tokens: Column) -> Column:
        return flatten(
            transform(
                acc, lambda prefix: transform(tokens, lambda x: array_append(prefix, x))
            )
        )

    by_rule = (
        rules.withColumn("token", explode("tokens"))
        .join(items, "token")
        .groupBy(rules.columns)
    )
    sorted_items = by_rule.agg(
        sort_array(collect_list(struct("count", "token", "alike"))).alias("items")
    )
    antecedent = explode(
        aggregate(
            "items.alike", array(array()).cast("array<array<string>>"), cross_tokens
        )
    )
    return sorted_items.withColumn("chosen", antecedent).select(
        sort_array("chosen").alias("tokens"),
        "verdict",
        "confidence",
        "support",
        col("chosen")[0].alias("anchor"),
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    general_rules = rules.select(
        col("tokens").alias("shorter"), "verdict", col("confidence").alias("without")
    )
    leave_one_out = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    rule_pairs = rules.withColumn("shorter", leave_one_out).join(
        general_rules, ["shorter", "verdict"]
    )
    redundant_rules = rule_pairs.filter(col("without") >= col("confidence")).select(
        "tokens", "verdict"
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")

"""Tests for URL filtering with site rules and mined association rules. All URLs are synthetic."""

import random
import re
from itertools import combinations
from unittest.mock import patch
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.ml.fpm import FPGrowth

from hirelake.llm import queries, queries_sql, url_filter
from hirelake.llm.url_filter import judge_urls, mine_url_rules
from tests.llm.corpus import query_arrow_tables, with_colliding_columns
from tests.support import assert_same_table, data_folder, make_df, values

WORDS = ["free", "prize", "news", "shop", "help"]


def labelled(spark, pairs):
    rows = ({"url": url, "verdict": verdict} for url, verdict in pairs)
    return with_colliding_columns(
        make_df(spark, {"url": "string", "verdict": "string"}, rows)
    )


def pages(spark, pairs):
    rows = ({"page_id": page_id, "url": url} for page_id, url in pairs)
    return with_colliding_columns(
        make_df(spark, {"page_id": "bigint", "url": "string"}, rows)
    )


@pytest.fixture(scope="module")
def examples():
    """Return labelled sets of path tokens. Sets with both ``free`` and ``prize`` are blocked, with 3% label noise."""
    rng = random.Random(4)
    paths = [set(rng.sample(WORDS, rng.randint(1, 3))) for _ in range(400)]
    return [
        (
            path,
            (
                "block"
                if ({"free", "prize"} <= path) != (rng.random() < 0.03)
                else "allow"
            ),
        )
        for path in paths
    ]


@pytest.fixture(scope="module")
def learned(spark, examples):
    urls = [
        (f"x:///{'/'.join(sorted(path))}#{i}", verdict)
        for i, (path, verdict) in enumerate(examples)
    ]
    labelled_df = labelled(
        spark, [*urls, *urls[:50], (None, "block"), ("x:///free", None)]
    )
    return mine_url_rules(labelled_df)


def test_mined_rules_match_brute_force(learned, examples):
    rule_metrics = {}
    for itemset in (
        itemset for size in range(1, 4) for itemset in combinations(sorted(WORDS), size)
    ):
        verdicts = [verdict for path, verdict in examples if path >= set(itemset)]
        for verdict in ("allow", "block"):
            if (support := verdicts.count(verdict)) >= max(10, 0.8 * len(verdicts)):
                rule_metrics[itemset, verdict] = (support / len(verdicts), support)
    expected = [
        ([f"path:{word}" for word in itemset], verdict, confidence, support)
        for (itemset, verdict), (confidence, support) in rule_metrics.items()
        if all(
            rule_metrics.get((subset, verdict), [0])[0] < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
    assert values(learned, "tokens", "verdict", "confidence", "support") == sorted(
        expected
    )


def test_learned_rule_blocks_unless_site_rule_matches(spark, learned):
    urls = [
        "http://a.io/Prize/x/free-7",
        "http://a.io/free",
        "http://free.io/prize",
        "http://a.org/fr/free/prize",
    ]
    verdicts_df = judge_urls(pages(spark, enumerate(urls)), learned, queries.SITE_RULES)
    assert values(verdicts_df, "page_id", "verdict", "learned_rule") == [
        (0, "block", "path:free path:prize"),
        (1, "allow", None),
        (2, "allow", None),
        (3, "allow", "path:free path:prize"),
    ]


def test_parses_edge_case_urls_and_applies_longest_matching_site_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://a.org/fr/", "example.net", "", None, "allow"),
        ("://net/\n#/x", "net", "/\n", "net/", "block"),
        ("http://Énet/", "Énet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "ftp://example.com/de/" + "a/" * 50_000,
            "example.com",
            "/de/" + "a/" * 50_000,
            "example.com/de/",
            "block",
        ),
    ]
    cases_with_ids = [(None, cases[2]), (0, cases[0]), *enumerate(cases)]
    empty_rules_df = mine_url_rules(labelled(spark, []))
    pages_df = pages(spark, ((page_id, case[0]) for page_id, case in cases_with_ids))
    actual = values(
        judge_urls(pages_df, empty_rules_df, queries.SITE_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    assert judge_urls(pages_df.limit(0), empty_rules_df).isEmpty()


def test_mines_every_token_when_urls_share_many_tokens(spark):
    words = [first + second for first in "abcdefgh" for second in "abcdefgh"]
    urls = [(f"x:///{'/'.join(words)}#{i}", "block") for i in range(20)]
    rules_df = mine_url_rules(labelled(spark, urls))
    assert values(rules_df, "tokens") == [[f"path:{word}"] for word in words]


def test_mines_distant_token_pairs_in_long_urls_without_double_counting(spark):
    filler = "/".join(first + second for first in "abcde" for second in "abcdef")
    cases = [
        ("free", "prize", "block"),
        ("free", "news", "allow"),
        ("shop", "prize", "allow"),
    ]
    urls = [
        (f"x:///{a}/{filler}/{b}#{i}", verdict)
        for a, b, verdict in cases
        for i in range(20)
    ]
    rules_df = mine_url_rules(labelled(spark, [*urls, ("x:///free/prize", "block")]))
    assert values(rules_df, "tokens", "verdict", "confidence", "support") == [
        (["path:free", "path:prize"], "block", 1.0, 21),
        (["path:news"], "allow", 1.0, 20),
        (["path:shop"], "allow", 1.0, 20),
    ]


def test_hosts_paths_and_site_rules_match_sql_reference(spark, capsys):
    folder = data_folder("sf0.01")
    verdicts_df = queries.url_verdicts(spark, folder)
    expected = query_arrow_tables(
        queries_sql.SITE_RULE_MATCHES, pages=pq.read_table(f"{folder}/pages.parquet")
    )
    assert_same_table(verdicts_df.select(expected.column_names).toArrow(), expected)
    assert (
        set(values(verdicts_df.dropna(subset="rule"), "rule", "verdict"))
        == queries.SITE_RULES.items()
    )
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out


def reference_verdict(url, rules):
    """Check every rule and return the verdict of the highest-confidence match. Ties resolve to ``block``."""
    _, *parts, _ = urlsplit(re.sub("[0-9]+", "0", url.lower()))
    named_parts = zip(("host", "path", "query"), parts)
    url_tokens = {
        f"{name}:{word}"
        for name, part in named_parts
        for word in re.findall("[a-z0]+", part)
    }
    matches = [
        (confidence, verdict)
        for tokens, verdict, confidence in rules
        if url_tokens >= set(tokens)
    ]
    return max(matches, default=(0, "allow"))[1]


def test_query_verdicts_from_fp_growth_rules_match_brute_force_on_long_urls(
    spark, tmp_path
):
    rng = random.Random(5)
    url_template = "https://www.shop.example.com/en/products/item/%s/index.html?utm_source=feed&id=7"
    paths = [rng.sample(WORDS, 2) for _ in range(300)] + [["casino"], ["library"]] * 12
    urls = [url_template % "/".join([*words, str(i)]) for i, words in enumerate(paths)]
    should_block = [{*words} in ({"free", "prize"}, {"casino"}) for words in paths]
    labels = [
        {"doc_id": doc_id, "quality": int(not blocked), "toxic": 0}
        for doc_id, blocked in enumerate(should_block)
    ]
    urls += [
        url_template % path
        for path in ("prize/free", "casino/library", "news/help", "unheard")
    ]
    pages(spark, enumerate(urls)).select("page_id", "url").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    make_df(spark, dict.fromkeys(labels[0], "bigint"), labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    with (
        patch.object(
            FPGrowth, "fit", autospec=True, side_effect=FPGrowth.fit
        ) as fit_spy,
        patch.object(
            url_filter, "judge_urls", side_effect=judge_urls
        ) as judge_urls_spy,
    ):
        verdicts = [
            verdict
            for _, verdict in values(
                queries.url_verdicts(spark, str(tmp_path)), "page_id", "verdict"
            )
        ]
    rules = values(judge_urls_spy.call_args.args[1], "tokens", "verdict", "confidence")
    assert fit_spy.call_count == 1 and verdicts == [
        reference_verdict(url, rules) for url in urls
    ]
    assert [verdict == "block" for verdict in verdicts] == [
        *should_block,
        True,
        True,
        False,
        False,
    ]

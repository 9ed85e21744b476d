"""Tests for line template mining and boilerplate removal. Names and addresses are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hirelake.llm import queries
from hirelake.llm.line_dedup import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
    remove_boilerplate,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    generated,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import data_folder, values

NAMES = ["Ada", "Bo", "Cy", "Ada", "Eve"]


def non_boilerplate_lines(doc_id):
    """Return lines that must be retained: unique, rare, blank, numeric, or sharing only a prefix."""
    rare_lines = ["seen in two documents only"] * 2 if doc_id < 2 else []
    return [
        random_text(doc_id, 12),
        "",
        f"{doc_id} 20 30",
        f"It was a {random_text(doc_id, 3).replace(' ', '')}",
        *rare_lines,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    def make_lines(doc_id, name):
        return [
            "All  rights\treserved.\r" if doc_id else "All rights reserved.",
            f"Page {doc_id} of 9, write to {name}@example.org",
            *non_boilerplate_lines(doc_id),
            f"This entry was posted by {name} in the forum",
            f"This entry was removed at the request of {name}",
        ]

    return documents(
        spark,
        (
            (doc_id, "\n".join(make_lines(doc_id, name)))
            for doc_id, name in enumerate(NAMES)
        ),
    )


def test_masks_variable_fields_and_finds_multiple_templates_per_leaf(docs):
    assert values(find_recurring_templates(docs)) == [
        ("All rights reserved.", 5),
        ("Page <*> of <*> write to <*>", 5),
        ("This entry was posted by <*> in the forum", 5),
        ("This entry was removed at the request of <*>", 5),
    ]


def test_drops_only_lines_matching_recurring_templates(docs):
    expected = [
        (
            doc_id,
            "\n".join(non_boilerplate_lines(doc_id)),
            len(non_boilerplate_lines(doc_id)) + 4,
            4,
        )
        for doc_id in range(5)
    ]
    assert values(drop_template_lines(docs.repartition(3))) == expected


def test_removes_repeated_corpus_lines_and_preserves_prose(spark, capsys):
    result_df = queries.texts_without_boilerplate(spark, data_folder("sf0.01"))
    cleaned = index_by_id(result_df)
    original_lines = {
        doc_id: row["text"].split("\n")
        for doc_id, row in generated("sf0.01", "documents").items()
    }
    doc_freq = Counter(line for lines in original_lines.values() for line in set(lines))
    cleaned_doc_freq = Counter(
        line for row in cleaned.values() for line in set(row["text"].split("\n"))
    )
    assert not [
        line for line in cleaned_doc_freq if line.strip() and doc_freq[line] >= 3
    ]
    unique_lines = [line for line, count in doc_freq.items() if count == 1]
    assert sum(line in cleaned_doc_freq for line in unique_lines) > 0.97 * len(
        unique_lines
    )
    for doc_id, lines in original_lines.items():
        retained_lines = [line for line in lines if line in cleaned_doc_freq]
        assert list(cleaned[doc_id].values()) == [
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ]
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_preserves_edge_case_rows_and_counts_duplicate_rows_as_one_document(spark):
    docs = edge_case_documents(spark)
    actual = values(drop_template_lines(docs, TemplateRules(min_documents=2)))
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert drop_template_lines(docs.limit(0)).isEmpty()


def test_cleans_documents_with_many_lines_or_null_id(spark):
    docs = documents(
        spark, [(1, "menu\nown line\n" * 30_000), (2, "menu"), (None, "menu\nlast")]
    )
    assert values(drop_template_lines(docs)) == [
        (None, "last", 2, 1),
        (1, "own line\n" * 30_000, 60_001, 30_000),
        (2, "", 1, 1),
    ]


def test_remove_boilerplate_changes_only_text_column(spark):
    clean_rows = [(10 + i, random_text(i, 12), "en") for i in range(3)]
    rows_with_menu = [
        (doc_id, f"menu\n{text}", lang) for doc_id, text, lang in clean_rows
    ]
    docs = with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, *rows_with_menu]))
    cleaned_df = remove_boilerplate(docs)
    expected = [*((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS), *clean_rows]
    assert cleaned_df.dtypes == docs.dtypes
    assert Counter(values(cleaned_df, "doc_id", "text", "lang", "row")) == Counter(
        (*row, "clash") for row in expected
    )


def reference_remove_boilerplate(texts, rules=TemplateRules()):
    """Remove boilerplate from each text using an in-memory parse tree of all lines."""

    def meets_min_coverage(tokens, line):
        words = [
            token
            for token in tokens
            if any(map(str.isalpha, token)) and not re.search("[0-9@]", token)
        ]
        return sum(map(len, words)) >= len(line.replace(" ", "")) * rules.min_coverage

    def mask_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = ["<*>" if re.search("[0-9@]", token) else token for token in tokens]
        return tuple(masked if meets_min_coverage(tokens, line) else tokens)

    def get_leaf_key(pattern):
        return len(pattern), pattern[: rules.leading_tokens]

    def extract_template(line):
        pattern = mask_line(line)
        token_counts = {
            pos: tree[get_leaf_key(pattern)][pos, token]
            for pos, token in enumerate(pattern)
            if token != "<*>"
        }
        min_matches = max(
            math.ceil(len(token_counts) * rules.similarity),
            1 + sum(pos < rules.leading_tokens for pos in token_counts),
        )
        cluster_size = min(sorted(token_counts.values())[-min_matches:], default=0)
        min_support = min(cluster_size, max(cluster_size // 2 + 1, rules.min_documents))
        generalised = tuple(
            token if token_counts.get(pos, 0) >= min_support else "<*>"
            for pos, token in enumerate(pattern)
        )
        return get_leaf_key(pattern), (
            generalised if meets_min_coverage(generalised, line) else pattern
        )

    tree = defaultdict(Counter)
    for pattern in (
        pattern
        for text in texts.values()
        for pattern in set(map(mask_line, text.split("\n")))
    ):
        tree[get_leaf_key(pattern)].update(enumerate(pattern))
    doc_freq = Counter(
        template
        for text in texts.values()
        for template in set(map(extract_template, text.split("\n")))
    )

    def should_keep(line):
        return (
            not mask_line(line)
            or doc_freq[extract_template(line)] < rules.min_documents
        )

    return {
        doc_id: "\n".join(filter(should_keep, text.split("\n")))
        for doc_id, text in texts.items()
    }


def test_keeps_lines_sharing_only_wildcards_and_drops_numbered_footers(spark):
    sentences = [
        "- 这座桥建于1937年，至今仍在使用。",
        "- 她买了3本关于海洋的书。",
        "- 会议将在下午4点开始。",
    ]
    numeric_rows = [
        "1914 12.5 300 4 Berlin",
        "2020 7.1 45 88 penicillin",
        "3 9 27 81 cubes",
    ]
    bodies = [
        f"{sentence}\n{row}\nNB: {sentence[2:] * 2}"
        for sentence, row in zip(sentences, numeric_rows)
    ]
    docs = documents(
        spark,
        ((n, f"{text}\n* * *\nPage {n + 1} of 120") for n, text in enumerate(bodies)),
    )
    assert values(drop_template_lines(docs), "doc_id", "text") == list(
        enumerate(bodies)
    )


def test_query_matches_reference_on_corpus_and_random_multilingual_lines(
    spark, tmp_path
):
    rng = random.Random(3)
    tokens = [
        "Seite",
        "страница",
        "第3页",
        "页",
        "صفحة",
        "12",
        "7.5",
        "a@b",
        "-",
        "|",
        "<*>",
        "é",
        "一个很长的句子里有1个数字",
    ]

    def random_line():
        line_tokens = [
            *rng.choice([tokens[:3], tokens[5:8], tokens[8:9], []]),
            *rng.choices(tokens, k=rng.randrange(4)),
        ]
        return rng.choice([" ", " ", "\t", "  "]).join(line_tokens)

    texts = {
        doc_id: row["text"] for doc_id, row in generated("sf0.01", "documents").items()
    }
    texts |= {-i: "\n".join(random_line() for _ in range(6)) for i in range(1, 200)}
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    cleaned = dict(
        values(
            queries.texts_without_boilerplate(spark, str(tmp_path)), "doc_id", "text"
        )
    )
    assert cleaned == reference_remove_boilerplate(texts)

"""Fuzz the text functions against Python reference implementations using random and malformed strings."""

import json
import random
import re
import string
from datetime import UTC, datetime
from functools import partial
from itertools import takewhile
from urllib.parse import quote

from pyspark.sql.functions import array_compact, col, lit

from hirelake.functions.json_values import array_length
from hirelake.functions.matching import match_all_labels, match_first_label
from hirelake.functions.salary import midpoint, extract_salary_amounts
from hirelake.functions.text import encode_file_name_part, strip
from hirelake.functions.times import board_instant, epoch_instant
from hirelake.vocabulary import LEVEL_PATTERNS, SKILL_TERMS
from tests.support import to_dicts, make_df

NO_BREAK_SPACE = "\xa0"


def random_strings(tokens, max_tokens, count=5_000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def find_mismatches(spark, inputs, spark_fn, reference_fn, dtype="string"):
    df = make_df(spark, {"given": dtype}, [{"given": value} for value in inputs])
    rows = to_dicts(df.select("given", spark_fn(col("given")).alias("got")))
    assert len({repr(row["got"]) for row in rows}) > 3
    return [
        (row, reference_fn(row["given"]))
        for row in rows
        if row["got"] != reference_fn(row["given"])
    ][:5]


def test_salary_amounts_match_reference_parser(spark):
    def parse_amounts(text, consumed=""):
        prefix = "".join(takewhile(lambda char: not char.isdigit(), text))
        consumed = consumed + prefix
        text = text[len(prefix) :]
        if not text:
            return []
        rest = text.lstrip(string.digits + ",")
        if rest[:1] == "." and rest[1:2].isdigit():
            rest = rest[1:].lstrip(string.digits)
        digits = text.removesuffix(rest)
        multiplier = {"k": 1_000, "m": 1_000_000}.get(rest.lstrip()[:1].lower(), 1)
        amount = float(digits.replace(",", "")) * multiplier
        is_salary = (multiplier > 1 or amount >= 1_000) and (
            consumed[-1:] != "-" or consumed[-2:-1].isdigit()
        )
        return [amount] * is_salary + parse_amounts(rest, consumed + digits)

    texts = random_strings([*"0157,.--  kKmM$x\n", NO_BREAK_SPACE, "000", "80"], 14)
    assert (
        find_mismatches(
            spark,
            texts,
            lambda text: array_compact(extract_salary_amounts(text)),
            parse_amounts,
        )
        == []
    )


def test_midpoint_matches_python_rounding(spark):
    def compute_midpoint(max_salary):
        return round((1_000.01 + max_salary) / 2, 2)

    max_salaries = [cents / 100 for cents in range(100_000, 105_000)]
    assert (
        find_mismatches(
            spark,
            max_salaries,
            partial(midpoint, lit(1_000.01)),
            compute_midpoint,
            "double",
        )
        == []
    )


def test_iso_date_parsing_matches_stdlib(spark):
    rng = random.Random(0)

    def random_field(limit):
        return f"{rng.randrange(limit):02d}"

    def random_iso_string():
        year = rng.choice(["1582", "1899", "2020", "2024", "2025", "2026", "2100"])
        seconds = rng.choice(
            ["", f":{random_field(62)}", f":{random_field(60)}.{rng.randrange(10**8)}"]
        )
        tz_offset = rng.choice(
            [
                "",
                "Z",
                f"+{random_field(25)}:{random_field(60)}",
                f"-{random_field(25)}{random_field(60)}",
            ]
        )
        time_part = f"{rng.choice('T ')}{random_field(24)}:{random_field(62)}{seconds}{tz_offset}"
        date_part = f"{year}-{random_field(14)}-{random_field(33)}"
        return rng.choice(
            [
                date_part,
                date_part + time_part,
                date_part.replace("-", ""),
                f"{year}-W{random_field(55)}-{random_field(9)[1]}",
            ]
        )

    def parse_timestamp(text):
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

    assert (
        find_mismatches(
            spark,
            [random_iso_string() for _ in range(8_000)],
            board_instant,
            parse_timestamp,
        )
        == []
    )


def test_epoch_seconds_conversion_matches_stdlib(spark):
    rng = random.Random(0)
    seconds = [rng.uniform(-1, 4) * 10 ** rng.randrange(11) for _ in range(3_000)]
    assert (
        find_mismatches(
            spark,
            seconds,
            epoch_instant,
            partial(datetime.fromtimestamp, tz=UTC),
            "double",
        )
        == []
    )


def test_file_name_encoding_matches_stdlib_percent_encoding(spark):
    def encode(text):
        return quote(text.strip().replace(" ", "_"), safe="")

    texts = random_strings(
        [*string.printable, NO_BREAK_SPACE, "é", "東", "😀", "%7E"], 8
    )
    assert (
        find_mismatches(
            spark, texts, lambda text: encode_file_name_part(strip(text)), encode
        )
        == []
    )


def test_json_array_validity_and_length_match_stdlib(spark):
    def count_elements(text):
        try:
            value = json.loads(text)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else None

    tokens = [
        *'[[]]{},,:" \n10-.e',
        "null",
        '"a"',
        '{"a":1}',
        '{"a":1,"a":2}',
        "[]",
        "1,",
        "'a'",
        "/**/",
    ]
    texts = [f"[{text}]" for text in random_strings(tokens, 5)] + random_strings(
        tokens, 4
    )
    assert find_mismatches(spark, texts, array_length, count_elements) == []


def test_single_pass_matching_agrees_with_per_label_regex_search(spark):
    def extract_skills(text):
        def search_term(term):
            return re.search(
                r"\b" + term.replace(" ", r"\s+").replace("*", r"\w*") + r"\b", text
            )

        return sorted(
            skill
            for skill, terms in SKILL_TERMS.items()
            if any(map(search_term, terms))
        )

    def extract_level(text):
        return next(
            (
                name
                for name, patterns in LEVEL_PATTERNS.items()
                if re.search(rf"\b({'|'.join(patterns)})\b", text)
            ),
            "none",
        )

    boundary_chars = [
        *"      \n\r_-+.é²東😀𠀀",
        NO_BREAK_SPACE,
        "\N{COMBINING ACUTE ACCENT}",
    ]
    words = [
        "apache",
        "spark",
        "sql",
        "data",
        "model",
        "ing",
        "git",
        "hub",
        "containeriz",
        "s3",
        "py",
    ]
    assert (
        find_mismatches(
            spark,
            random_strings(boundary_chars + words, 9),
            lambda text: match_all_labels(text, SKILL_TERMS),
            extract_skills,
        )
        == []
    )
    words = [*"02357–", "year", "years", "mid", "entry", "level", "sr", "head", "of"]
    texts = random_strings(boundary_chars + words, 9)
    assert (
        find_mismatches(
            spark,
            texts,
            lambda text: match_first_label(text, LEVEL_PATTERNS, "none"),
            extract_level,
        )
        == []
    )

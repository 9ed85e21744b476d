"""Test token alignment against per-document output of the two tokenizer libraries. All texts are synthetic."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.alignment import TokenizerPair, align_documents, token_pairs
from hirelake.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generated,
    with_colliding_columns,
)
from tests.support import data_folder, values

EDGE_CASE_TEXTS = [
    "before <|endoftext|> <s> </s> <unk> <0x41> after",
    "a mark▁that reads as a space",
    "  two  spaces \n\n and it's 3.14159 \t",
    " ",
    "é  　 \U0001f9ec\U00020000 ｆｕｌｌ ﬁ",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.from_files(
        tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_MODEL))
    )


def alignment_groups(text):
    """Return the A and B token IDs of each aligned group. Each character in A's vocabulary represents one byte."""
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(tokenizer_b.id_to_piece, b_ids)
    ]
    a_ids = a_encoding.ids
    if (
        not text
        or tokenizer_a.decode(a_ids) != f" {text}"
        or b"".join(pieces) != f" {text}".encode()
    ):
        return []
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (a_encoding.tokens, pieces)
    )
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in spans
    ]


def reference_alignment(rows):
    """Compute the expected rows of ``align_documents`` and ``token_pairs``."""
    aligned = [(doc_id, alignment_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    document_rows = []
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best = sum(counts[link] == max_counts[link[1]] for link in links)
        total = sum(map(counts.get, links))
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        document_rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                num_best,
                total,
                serialized,
            )
        )
    return document_rows, sorted(
        (a, b, count, count == max_counts[b]) for (a, b), count in counts.items()
    )


def test_alignment_query_matches_reference(spark):
    expected, _ = reference_alignment(
        (doc_id, row["text"])
        for doc_id, row in generated("sf0.001", "documents").items()
    )
    expected_hashed = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    ]
    assert values(queries.tokenizer_alignment(spark, data_folder("sf0.001"))) == sorted(
        expected_hashed
    )


def test_edge_cases_match_reference(spark, pair):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 100)]
    aligned = values(
        align_documents(with_colliding_columns(documents(spark, rows)), pair)
    )
    assert Counter(aligned) == Counter(reference_alignment(rows)[0])
    assert [row[0] for row in aligned if row[1:] == (0, 0, 0, 0, 0, 0, "")] == [
        None,
        1,
        2,
        101,
    ]


def test_duplicates_are_aligned_once_but_all_counted_and_ties_are_marked_best(
    spark, pair, written_plans
):
    rows = list(
        enumerate(
            ["in 1990", "in 2000", "in 20", "in 20", "in 2000", *["the same"] * 300]
        )
    )
    expected, expected_pairs = reference_alignment(rows)
    assert values(align_documents(documents(spark, rows), pair)) == expected
    assert written_plans[0].index("align_texts") < written_plans[0].index(
        "Exchange hashpartitioning(text"
    )
    assert values(token_pairs(documents(spark, rows), pair)) == expected_pairs
    zero_token_id = libraries()[1].piece_to_id("0")
    assert sorted(row[2:] for row in expected_pairs if row[1] == zero_token_id) == [
        (1, False),
        (2, True),
        (2, True),
    ]


def test_invalid_utf8_yields_no_tokens_and_empty_input_yields_no_rows(spark, pair):
    # Intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61ff")).cast("string").alias("text")
    )
    assert values(align_documents(invalid_df, pair)) == [(0, 0, 0, 0, 0, 0, 0, "")]
    assert (
        align_documents(documents(spark, []), pair).isEmpty()
        and token_pairs(documents(spark, []), pair).isEmpty()
    )

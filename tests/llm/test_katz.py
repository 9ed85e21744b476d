"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from hirelake.llm import parcels, queries
from hirelake.llm.endings import Crowds
from hirelake.llm.katz import KatzModel, fit_and_score, fit_katz, good_turing_discounts
from hirelake.llm.parcels import Sharding
from hirelake.llm.runtime import prepare_session, steps
from hirelake.sources.files import Location
from hirelake.sources.scratch import write_and_read
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    generated,
    tokenise_lowercase,
    edge_case_documents,
    random_text,
)
from tests.support import data_folder, to_dicts, values

BEGIN = "the begin mark"
END = "the end mark"
UNKNOWN = "an unknown word"


def ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + tokenise_lowercase(text) + [END]
    return [
        (tuple(tokens[i - order + 1 : i]), tokens[i])
        for i in range(order - 1, len(tokens))
    ]


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = []
        for length in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
            counts_of_counts = Counter(counts.values())
            self.discounts.append(
                dict(
                    enumerate(
                        good_turing_discounts(
                            [counts_of_counts[count] for count in range(7)]
                        )
                    )
                )
            )
            for (context, word), count in counts.items():
                self.after[context][word] = count
        self.distribution = cache(self.distribution)

    def distribution(self, context):
        counts = self.after[context]
        discounted = {
            word: count * self.discounts[len(context)].get(count, 1)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        leftover_mass = 1 - math.fsum(discounted.values()) / total
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return {
            word: count / total for word, count in discounted.items()
        }, leftover_mass / (1 - lower_order_mass)

    def probability(self, context, word):
        probabilities, backoff = self.distribution(context)
        return probabilities.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(*ngram)) for ngram in ngrams(text, self.order)
        )


def test_discounts_follow_good_turing():
    # With k = 2, the Katz correction term is 3 * 10 / 100 and the adjusted counts are 0.8 and 0.75.
    assert good_turing_discounts([0, 100, 40, 10]) == pytest.approx(
        [1, (0.8 - 0.3) / 0.7, (0.375 - 0.3) / 0.7, 1]
    )
    assert (
        good_turing_discounts([0, 0, 0, 0])
        == good_turing_discounts([0, 3, 9, 1])
        == [1, 1, 1, 1]
    )


def test_saved_trigram_model_matches_normalised_reference(spark, tmp_path):
    train_texts = [random_text(seed, 150) for seed in range(30)] + [
        "always the same"
    ] * 9
    test_texts = [
        *train_texts[:2],
        random_text(99, 300),
        "always the other",
        "Always\tthe\x0bsame",
        "never met",
        "É é",
    ]
    fit_katz(
        documents(spark, enumerate(train_texts)).repartition(3),
        tmp_path,
        order=3,
        tokens_per_shard=400,
    )
    reference = ReferenceKatz(train_texts, 3)
    scores = values(
        KatzModel.load(spark, tmp_path).scores(documents(spark, enumerate(test_texts))),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference.score, test_texts)), rel=1e-9
    )
    for context in [
        (),
        ("ta",),
        (BEGIN, BEGIN),
        ("ta", "ri"),
        ("always", "the"),
        ("never", "ta"),
        ("ta", "never"),
    ]:
        assert math.fsum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNKNOWN]
        ) == pytest.approx(1)

    model = KatzModel.load(spark, tmp_path)
    word_ids = dict(values(model.vocabulary(spark)))
    bigram = [
        word_ids[np.uint64(xxh64_intdigest(word, 42)).astype(np.int64)]
        for word in (b"ta", b"ri")
    ]
    expected = (
        bigram,
        reference.after[("ta",)]["ri"],
        pytest.approx(reference.distribution(("ta", "ri"))[1]),
    )
    assert [row for row in values(model.ngrams(spark, 2)) if row[0] == bigram] == [
        expected
    ]


@pytest.mark.parametrize(("order", "passes"), [(1, 1), (3, 3), (4, 1)])
def test_frequent_phrase_does_not_skew_shards_or_change_scores(
    spark, tmp_path, order, passes
):
    train_texts = [
        " ".join(f"w{seed}-{i % 50} w{i % 7} of the" for i in range(60))
        for seed in range(20)
    ]
    train_texts += [random_text(seed, 100) for seed in range(10)]
    test_texts = [
        train_texts[0],
        random_text(99, 200),
        "w1 of the of of the the w3-4 w4 of never of the",
        "of",
        "",
    ]
    model = fit_katz(
        documents(spark, enumerate(train_texts)).repartition(3),
        tmp_path,
        order,
        tokens_per_shard=300,
    )
    scores = values(
        model.scores(documents(spark, enumerate(test_texts)), passes), "doc_id", "score"
    )
    reference = ReferenceKatz(train_texts, order)
    assert [score for _, score in scores] == pytest.approx(
        list(map(reference.score, test_texts)), rel=1e-9
    )
    for table in ("ngrams", "contexts"):
        shard_sizes = [
            parcels.unpack(keys).shape[1]
            for keys in values(spark.read.parquet(str(tmp_path / table)), "keys")
        ]
        # Each token has a context of every length, so even the mean context shard size can exceed tokens_per_shard.
        assert max(shard_sizes) < 2 * max(300, np.mean(shard_sizes))


def test_query_scores_all_documents_and_excludes_held_out_from_training(spark):
    texts = {
        doc_id: row["text"] for doc_id, row in generated("sf0.001", "documents").items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    counts = reference.after[()]
    scores_by_id = index_by_id(
        queries.language_model_scores(spark, data_folder("sf0.001"))
    )
    total = counts.total()
    assert scores_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_counts = [counts[word] for word in [*tokenise_lowercase(text), END]]
        assert scores_by_id[doc_id] == {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            "n_tokens": len(token_counts),
            "n_known": np.count_nonzero(token_counts),
            "train_tokens": total,
            "base_score": pytest.approx(
                sum(
                    math.log10((count + 1) / (total + len(counts) + 1))
                    for count in token_counts
                )
            ),
            "score": pytest.approx(reference.score(text), rel=1e-9),
        }
    assert (
        sum(
            scores_by_id[doc_id]["score"] - scores_by_id[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )


def test_all_edge_case_rows_are_counted_and_scored(spark):
    docs_df = edge_case_documents(spark)
    reference = ReferenceKatz([text for _, text in EDGE_CASE_ROWS], 2)
    actual = values(fit_katz(docs_df, order=2).scores(docs_df), "score", "doc_id")
    assert [score for score, _ in actual] == pytest.approx(
        sorted(reference.score(text) for _, text in EDGE_CASE_ROWS), rel=1e-7
    )
    assert Counter(doc_id for _, doc_id in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def test_fit_and_score_handles_edge_case_training_rows(spark):
    reference = ReferenceKatz([text for _, text in EDGE_CASE_ROWS], 3)
    actual = values(
        fit_and_score(edge_case_documents(spark), documents(spark, []))[1],
        "score",
        "doc_id",
    )
    assert [score for score, _ in actual] == pytest.approx(
        sorted(reference.score(text) for _, text in EDGE_CASE_ROWS), rel=1e-7
    )
    assert Counter(doc_id for _, doc_id in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "sharding", [Sharding.of(2), Sharding.of(11, fan_out=3)], ids=["lanes", "relays"]
)
def test_sums_and_lookups_are_exact_with_multi_lane_and_multi_level_shuffles(
    spark, sharding
):
    def make_keys(block):
        return np.random.default_rng(block["block"]).integers(0, 9, (2, 12))

    def make_entries(block):
        return make_keys(block)[:, :6], np.ones((1, 6))

    blocks_df = prepare_session(spark).range(20, numPartitions=3).toDF("block")
    with steps(spark) as materialise:
        sums_df = materialise(sharding.sum_by_key(blocks_df, make_entries))
        responses = dict(
            values(sharding.look_up(blocks_df, make_keys, sums_df, 1, materialise))
        )
    counts = Counter(
        key for block in to_dicts(blocks_df) for key in zip(*make_entries(block)[0])
    )
    for block in to_dicts(blocks_df):
        (actual,) = sharding.answers(make_keys(block), responses[block["block"]])
        assert actual.tolist() == [counts[key] for key in zip(*make_keys(block))]


@pytest.mark.parametrize(
    "sharding", [Sharding.of(3), Sharding.of(5, fan_out=3)], ids=["direct", "relays"]
)
def test_sum_and_reply_returns_global_key_totals_to_each_block(spark, sharding):
    def make_entries(block):
        return np.random.default_rng(block["block"]).integers(0, 5, (2, 9)), np.ones(
            (1, 9)
        )

    blocks_df = prepare_session(spark).range(8, numPartitions=3).toDF("block")
    with steps(spark) as materialise:
        sums_df, responses = sharding.sum_and_reply(
            blocks_df,
            make_entries,
            1,
            materialise,
            lambda keys, sums: 10 * sums + keys[0],
        )
        shards, responses = values(sums_df, "keys", "values"), dict(values(responses))
    counts = Counter(
        key for block in to_dicts(blocks_df) for key in zip(*make_entries(block)[0])
    )
    shard_entries = [
        zip(zip(*parcels.unpack(keys)), parcels.unpack(sums, np.float64)[0])
        for keys, sums in shards
    ]
    assert sorted(entry for shard in shard_entries for entry in shard) == sorted(
        counts.items()
    )
    for block in to_dicts(blocks_df):
        keys, _ = make_entries(block)
        (actual,) = sharding.answers(keys, responses[block["block"]])
        assert actual.tolist() == [10 * counts[key] + key[0] for key in zip(*keys)]


def test_intermediate_shuffle_memory_is_bounded_with_many_blocks_per_partition(spark):
    def hash_keys_with_limit(keys):
        if keys.shape[1] > 400:
            raise MemoryError(f"{keys.shape[1]} keys at once")
        return parcels.key_hashes(keys)

    def make_entries(block):
        return 100 * block["block"] + np.arange(100)[None], np.ones((1, 100))

    blocks_df = prepare_session(spark).range(24, numPartitions=1).toDF("block")
    shards = values(
        Sharding.of(24, hash_keys_with_limit, fan_out=16).sum_by_key(
            blocks_df, make_entries
        ),
        "keys",
    )
    assert sorted(key for keys in shards for key in parcels.unpack(keys)[0]) == list(
        range(2_400)
    )


def test_large_rows_are_written_at_most_two_per_row_group(spark, tmp_path):
    large_rows_df = spark.range(8, numPartitions=1).selectExpr(
        "binary(repeat(string(id), 3000000)) AS keys"
    )
    write_and_read(
        large_rows_df,
        Location.of(spark, tmp_path / "rows"),
        **parcels.LARGE_ROW_OPTIONS,
    )
    (metadata,) = map(pq.read_metadata, tmp_path.glob("rows/*.parquet"))
    assert metadata.num_rows == 8 and all(
        metadata.row_group(n).num_rows <= 2 for n in range(metadata.num_row_groups)
    )


def test_fit_and_score_handles_empty_training_set(spark):
    _, scores_df = fit_and_score(
        documents(spark, []), documents(spark, [(1, "some text")])
    )
    assert values(scores_df) == [(1, 3, 0, 0, 0)]


def test_empty_model_treats_all_words_as_out_of_vocabulary(spark):
    empty_df = documents(spark, [])
    model = fit_katz(empty_df)
    assert values(model.scores(documents(spark, [(1, "some text")]))) == [
        (1, 3, 0, 0, 0)
    ]
    assert model.scores(empty_df).isEmpty()


def test_pack_unpack_round_trip_is_lossless():
    numbers = np.random.default_rng(5).integers(-(2**63), 2**63, (3, 50))
    assert np.array_equal(
        parcels.unpack(parcels.pack(numbers[:, ::2])), numbers[:, ::2]
    )
    assert np.array_equal(
        parcels.unpack(parcels.pack(numbers / 7), np.float64), numbers / 7
    )
    for array in (np.zeros((2, 5), np.int64), numbers[:0], numbers & 0xFF00FF):
        assert np.array_equal(parcels.unpack(parcels.pack(array)), array)


@pytest.mark.parametrize("size", [1, 2, 70_000])
@pytest.mark.parametrize(
    "widths",
    [[0], [3], [64], [23, 0, 24], [22, 22, 22], [47, 47], [64, 1, 64, 64]],
    ids=str,
)
def test_responses_map_to_keys_by_dense_rank_for_any_bit_width(widths, size):
    rng = np.random.default_rng(size)
    # Key components that differ by a single bit expose any bit dropped at a radix sort digit boundary.
    choices = [
        np.array([0, *(1 << bit for bit in range(width))], np.uint64)
        for width in widths
    ]
    keys = np.stack([rng.choice(candidates, size) for candidates in choices])
    distinct_keys, ranks = np.unique(keys, axis=1, return_inverse=True)
    responses = [
        parcels.pack(part[None])
        for part in np.array_split(np.arange(distinct_keys.shape[1], dtype=float), 3)
    ]
    assert np.array_equal(
        Sharding.of(1).answers(keys.view(np.int64), responses)[0], ranks
    )


@pytest.mark.parametrize("crowded", [0, 1, 100_000])
def test_hot_suffix_lookup_is_exact_despite_bucket_collisions(crowded):
    words = np.arange(200_000)
    hot_suffixes = Crowds(
        pd.Index(parcels.key_hashes([words[:crowded]])),
        np.zeros(crowded),
        np.zeros(crowded),
    )
    assert np.array_equal(
        hot_suffixes.places(words[None]), np.where(words < crowded, words, -1)
    )
    expected_hashes = np.where(
        words < crowded,
        parcels.key_hashes([words, words + 1]),
        parcels.key_hashes([words]),
    )
    assert np.array_equal(
        hot_suffixes.home(np.stack([words, words + 1])), expected_hashes
    )

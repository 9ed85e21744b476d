"""Test the max-plus encoder against the SentencePiece library and check the encode/decode round trip."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hirelake.llm import queries, subwords
from hirelake.llm.lattice import PieceVocabulary, Transfer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    generated,
    edge_case_documents,
    random_text,
)
from tests.support import data_folder, make_df, values

# Chunk boundary edge cases: repeated characters, digits, other scripts, out-of-vocabulary bytes and special tokens.
FRAGMENTS = [
    " ",
    " " * 19,
    "the",
    "international",
    "a" * 11,
    "=" * 21,
    "7",
    "\n",
    "é",
    "漢字",
    "🦩",
    "\x00",
    "▁",
    "<s>",
]


def random_edge_case_text(seed, n_fragments):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=n_fragments))


@pytest.fixture(scope="module")
def bpe_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model_file(request, bpe_file, tmp_path_factory):
    """Return the BPE model file, or a unigram variant with random integer scores so that ties are exact."""
    if request.param == "bpe":
        return bpe_file
    proto = ModelProto.FromString(bpe_file.read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(1, 9)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return path


@pytest.fixture(scope="module")
def encoders(model_file):
    return PieceVocabulary(model_file.read_bytes()), SentencePieceProcessor(
        model_file=str(model_file)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS) | strategies.text()).map(
            "".join
        )
    )
)
def test_best_path_matches_sentencepiece_encoding(encoders, texts):
    vocabulary, processor = encoders
    assert vocabulary.encode(
        list(map(vocabulary.normalise, texts))
    ).to_pylist() == list(map(processor.encode, texts))


@pytest.mark.parametrize("chunk_characters", [5, 97])
def test_chunked_encoding_matches_full_text_encoding(
    spark, model_file, encoders, chunk_characters
):
    texts = [
        *(random_edge_case_text(seed, 60) for seed in range(8)),
        random_text(1, 400),
        random_text(2, 200).replace(" ", ""),
        "a" * 501,
        "x",
    ]
    encoded_df = subwords.encode(
        documents(spark, enumerate(texts)), model_file, 0, chunk_characters
    )
    assert values(encoded_df) == list(enumerate(encoders[1].encode(texts)))


@pytest.mark.parametrize("count", [1, 2, 3, 6, 7])
def test_tree_reduction_finds_optimal_boundary_states(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(1, 4, count)]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return sum(
            matrix[entry_state, exit_state]
            for matrix, entry_state, exit_state in zip(matrices, (0, *states), states)
        )

    transfers = [Transfer(matrix, np.zeros(matrix.shape), None) for matrix in matrices]
    assert tuple(subwords.boundary_states(transfers)) == max(
        product(*map(range, sizes[1:])), key=score_path
    )


def test_round_trip_preserves_every_document(spark, bpe_file):
    docs = generated("sf0.01", "documents")
    actual = index_by_id(queries.sentencepiece_round_trip(spark, data_folder("sf0.01")))
    processor = SentencePieceProcessor(model_file=str(bpe_file))
    assert actual.keys() == docs.keys()
    for doc_id, row in actual.items():
        ids = processor.encode(docs[doc_id]["text"])
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            docs[doc_id]["text"],
        )


def test_encodes_all_edge_case_rows(spark, bpe_file):
    processor = SentencePieceProcessor(model_file=str(bpe_file))
    docs = edge_case_documents(spark)
    actual = values(subwords.encode(docs, bpe_file, giant_bytes=14))
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, processor.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS),
        key=repr,
    )
    assert subwords.encode(docs.limit(0), bpe_file).isEmpty()


def test_decode_handles_null_special_and_invalid_token_ids(spark, bpe_file):
    processor = SentencePieceProcessor(model_file=str(bpe_file))
    word_ids = processor.encode("  word 🦩")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    id_arrays = [None, [], [1, *word_ids, None, -1, 10**6, 2], [lead_byte_id]]
    rows = ({"number": i, "ids": ids} for i, ids in enumerate(id_arrays))
    ids_df = make_df(spark, {"number": "int", "ids": "array<int>"}, rows)
    decoded_df = ids_df.select(
        "number", subwords.decode(col("ids"), bpe_file).alias("text")
    )
    assert values(decoded_df) == [(0, None), (1, ""), (2, "  word 🦩"), (3, "\ufffd")]


def test_rejects_model_without_byte_fallback(bpe_file):
    proto = ModelProto.FromString(bpe_file.read_bytes())
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        PieceVocabulary(proto.SerializeToString())

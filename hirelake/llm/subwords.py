"""SentencePiece encoding and decoding, with a max-plus parallel prefix scan to encode large documents.

A large document is split into chunks at fixed offsets, regardless of word boundaries, and the chunks are distributed
across the cluster. Each yields a small transfer matrix between the states at its two boundaries. Max-plus products
are associative, so a prefix scan finds the best path's state at every boundary; the scan collects only these
matrices into one task. Each chunk is then backtraced independently. Smaller documents are treated as a single chunk
with known boundary states and are backtraced without a shuffle.
"""

import re
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from hirelake.llm.arrays import bounded_slices, text_slices
from hirelake.llm.documents import text_version, valid_utf8_text, text_or_empty
from hirelake.llm.lattice import Lattice, PieceVocabulary, Transfer
from hirelake.llm.runtime import prepare_session, steps
from hirelake.sources.scratch import materialise

_SLICE_BYTES = 4 << 20
_CHUNKS_TYPE = pa.list_(
    pa.struct([(name, pa.string()) for name in ("before", "body", "after")])
)
_TRANSFER_TYPE = pa.struct(
    zip(Transfer._fields, map(pa.list_, (pa.float64(), pa.int16(), pa.int64())))
)
_WHOLE_WORDS = re.compile("(?<=[^ ]) .*[^ ](?= )", re.DOTALL)


def encode(
    docs: DataFrame,
    model_file: str | PathLike,
    giant_bytes: int = 1 << 15,
    chunk_characters: int = 1 << 12,
) -> DataFrame:
    """Tokenise every row, including those with a duplicate or null id, and return ``doc_id`` and ``ids``.

    The token ids match SentencePiece's own output. Texts larger than ``giant_bytes`` are split into chunks of
    ``chunk_characters``; neither setting affects the result. Null or empty text has no tokens, other columns are
    ignored, and empty input returns no rows. Ties between segmentations are broken in favour of longer final pieces.

    The model must be unigram or BPE with byte fallback. The executors do not need access to the model file.
    """
    spark = prepare_session(docs.sparkSession)
    vocab = spark.sparkContext.broadcast(PieceVocabulary(Path(model_file).read_bytes()))

    @arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        batches = (texts[part].to_pylist() for part in text_slices(texts, _SLICE_BYTES))
        return pa.concat_arrays(
            [
                vocab.value.encode(list(map(vocab.value.normalise, batch)))
                for batch in batches
            ]
        )

    is_large = octet_length(text_or_empty()) > giant_bytes
    encoded_small_docs = docs.filter(~is_large).select(
        "doc_id", encode_texts(valid_utf8_text()).alias("ids")
    )
    return encoded_small_docs.union(
        _encode_by_prefix_scan(docs.filter(is_large), vocab, chunk_characters)
    )


def decode(ids: Column, model_file: str | PathLike) -> Column:
    """Decode an array of token ids to text in the JVM. The inverse of ``encode``, up to the model's normalisation.

    Null ids, control symbols and out-of-vocabulary ids are skipped, a null array returns null, and invalid UTF-8
    is replaced with U+FFFD. The model's whitespace marker, U+2581, is decoded as a space.
    """
    vocab = PieceVocabulary(Path(model_file).read_bytes())
    # Latin-1 has one character per byte, so pieces can hold partial UTF-8 sequences and chr(256) is a safe delimiter.
    delimiter = chr(256)
    pieces = split(
        lit(delimiter.join(piece.decode("latin-1") for piece in vocab.spellings())),
        delimiter,
    )
    joined = array_join(transform(ids, lambda token_id: get(pieces, token_id)), "")
    text = make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string"))
    return regexp_replace(text, r"\A ", "") if vocab.adds_space else text


def boundary_states(transfers: list[Transfer]) -> list[int]:
    """Return the best path's state at the end of each chunk of a document."""
    prefix_scores = _prefix_products([transfer.scores for transfer in transfers])
    states = [int(prefix_scores.pop().argmax())]
    for transfer, (entry_scores,) in zip(reversed(transfers), reversed(prefix_scores)):
        path_scores = entry_scores + transfer.scores[:, states[-1]]
        states.append(int(np.lexsort((transfer.ranks[:, states[-1]], -path_scores))[0]))
    return states[::-1]


def _prefix_products(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Compute the inclusive max-plus prefix scan of the matrices by recursively combining adjacent pairs."""
    if len(matrices) < 2:
        return matrices
    products = list(matrices)
    products[1::2] = _prefix_products(
        list(map(_max_plus, matrices[::2], matrices[1::2]))
    )
    products[2::2] = map(_max_plus, products[1::2], matrices[2::2])
    return products


def _max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(1)


def _encode_by_prefix_scan(
    docs: DataFrame, vocab: Broadcast, chunk_size: int
) -> DataFrame:
    overlap = vocab.value.longest

    @arrow_udf("array<struct<before:string,body:string,after:string>>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _split_into_chunks(vocab.value.normalise(text), chunk_size, overlap)
                for text in texts.to_pylist()
            ],
            _CHUNKS_TYPE,
        )

    @arrow_udf("scores array<double>, ranks array<smallint>, reach array<bigint>")
    def compute_transfer(before: pa.Array, body: pa.Array, after: pa.Array) -> pa.Array:
        return _compute_transfers(
            vocab.value, before.to_pylist(), body.to_pylist(), after.to_pylist()
        )

    @arrow_udf("array<int>")
    def compute_boundary_offsets(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_boundary_reaches(transfers.as_py()) for transfers in documents],
            pa.list_(pa.int32()),
        )

    @arrow_udf("array<int>")
    def backtrace(spans: pa.Array) -> pa.Array:
        batches = (spans[part].to_pylist() for part in text_slices(spans, _SLICE_BYTES))
        return pa.concat_arrays(list(map(vocab.value.encode, batches)))

    def collect_ordered(column: str) -> Column:
        return sort_array(collect_list(struct("number", column)))[column]

    doc_key = struct("doc_id", text_version().alias("version")).alias("document")
    exploded = docs.select(
        doc_key, posexplode(chunk_texts(valid_utf8_text())).alias("number", "chunk")
    )
    with steps(docs.sparkSession) as checkpoint:
        chunks = checkpoint(
            exploded.groupBy("document", "number", "chunk")
            .count()
            .select("*", "chunk.*")
            .drop("chunk")
        )
        transfers = chunks.select(
            "document",
            "number",
            compute_transfer("before", "body", "after").alias("transfer"),
        )
        doc_transfers = transfers.groupBy("document").agg(
            collect_ordered("transfer").alias("transfers")
        )
        doc_offsets = doc_transfers.select(
            "document", compute_boundary_offsets("transfers").alias("reach")
        )
        offset_pairs = arrays_zip(array_prepend("reach", 0).alias("skip"), "reach")
        chunk_offsets = checkpoint(
            doc_offsets.select(
                "document", posexplode(offset_pairs).alias("number", "ends")
            )
        )
        spans = chunks.join(chunk_offsets, ["document", "number"])
        span = substr(
            concat("body", F.left("after", "ends.reach")), col("ends.skip") + 1
        )
        encoded = spans.select(
            "document", "count", "number", backtrace(span).alias("ids")
        )
        merged = materialise(
            encoded.groupBy("document", "count").agg(
                flatten(collect_ordered("ids")).alias("ids")
            )
        )
    return merged.withColumn("copy", explode(sequence(lit(1), "count"))).select(
        "document.doc_id", "ids"
    )


def _split_into_chunks(
    text: str, size: int, overlap: int
) -> list[tuple[str, str, str]]:
    offsets = range(0, max(len(text), 1), size)
    return [
        (
            text[max(i - overlap, 0) : i],
            text[i : i + size],
            text[i + size : i + size + overlap],
        )
        for i in offsets
    ]


def _compute_transfers(
    vocab: PieceVocabulary, before: list[str], bodies: list[str], after: list[str]
) -> pa.Array:
    if vocab.within_words:
        # Whole words inside a chunk add a constant to every matrix entry, so they cannot affect the boundary states.
        bodies = [_WHOLE_WORDS.sub("", body, count=1) for body in bodies]
    texts = list(map("".join, zip(before, bodies, after)))
    before_sizes, sizes, after_sizes = (
        np.array(list(map(len, column))) for column in (before, texts, after)
    )
    transfers = [
        tuple(map(np.ravel, transfer))
        for part in bounded_slices(sizes, 1 << 12)
        for transfer in Lattice(vocab, texts[part]).transfer_matrices(
            before_sizes[part], after_sizes[part]
        )
    ]
    return pa.array(transfers, _TRANSFER_TYPE)


def _boundary_reaches(chunks: list[dict]) -> list[int]:
    transfers = [
        Transfer(
            np.reshape(scores, (-1, len(reach))),
            np.reshape(ranks, (-1, len(reach))),
            reach,
        )
        for scores, ranks, reach in map(dict.values, chunks)
    ]
    return [
        transfer.reach[state]
        for transfer, state in zip(transfers, boundary_states(transfers))
    ]

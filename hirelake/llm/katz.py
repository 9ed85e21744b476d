"""An n-gram language model with Katz backoff, trained on the full corpus and stored in sharded tables.

    P(w | h) = discounted count of h w / total of h      if h w was seen
             = backoff(h) * P(w | h without its first word)   otherwise

Low counts use Good-Turing discounting. ``backoff(h)`` is the leftover probability mass, divided by the mass that the
lower-order context assigns to words never seen after ``h``, so every distribution sums to exactly 1. The leftover
unigram mass goes to the unknown word. No pruning is applied.

One table stores the highest-order n-gram counts, laid out so that a single lookup also returns the counts of all
their suffixes; see ``endings``. Another stores the total and backoff weight of every context.

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end-of-text token appended. Words are identified
by a 64-bit hash and then assigned integer IDs, frequent words first, which reduces the n-gram shuffle size.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    size,
    xxhash64,
)

from hirelake.llm.arrays import (
    hash_words,
    to_list_array,
    lengths_to_offsets,
    text_slices,
    split_words,
)
from hirelake.llm.documents import text_or_empty
from hirelake.llm.endings import HOT_KEYS_SCHEMA, Crowds
from hirelake.llm.parcels import (
    LARGE_ROW_OPTIONS,
    TABLE_SCHEMA,
    Sharding,
    columns,
    map_blocks,
    pack,
    pad_rows,
    unpack,
    join_replies,
)
from hirelake.llm.runtime import prepare_session, steps
from hirelake.sources.files import Location, PathArgument
from hirelake.sources.scratch import (
    Materialise,
    materialise,
    create_work_folder,
    write_and_read,
)

ORDER = 3
RELIABLE_ABOVE = 5
TOKENS_PER_SHARD = 1 << 20
PASSES = 2

_BEGIN, _FIRST_WORD = 1, 2

# Per-document metrics for a block, plus the state needed for the ``waiting`` tokens not yet included in ``score``.
_SCORES_SCHEMA = "doc_id array<bigint>, n_tokens array<bigint>, n_known array<bigint>, base_score array<double>, score array<double>"
_COUNTED_BLOCKS_SCHEMA = f"{_SCORES_SCHEMA}, block bigint, waiting array<bigint>, counts binary, wanted binary, contexts binary"


@dataclass(frozen=True)
class KatzModel:
    """The table location and metadata of a fitted Katz backoff model.

    ``discounts[n - 1][c]`` is the discount factor for an n-gram seen c times; the last applies to all higher counts.
    ``tokens`` and ``words`` are the total and distinct training token counts.
    """

    folder: str
    shards: int
    discounts: list[list[float]]
    tokens: int
    words: int

    @classmethod
    def load(cls, spark: SparkSession, folder: PathArgument) -> "KatzModel":
        """Load a model saved by ``fit_katz``."""
        return cls(
            **json.loads((Location.of(spark, folder) / "model.json").read_text())
            | {"folder": str(folder)}
        )

    def scores(self, docs: DataFrame, num_passes: int = PASSES) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for every row.

        ``score`` comes from this model and ``base_score`` from an add-one unigram baseline. Duplicate rows and null IDs
        are preserved. Null or blank text is scored as a single end-of-text token. A model fitted on no data has an
        empty vocabulary and scores every text 0. Other columns are ignored, and empty input returns no rows.

        Rows are hash-partitioned by ID into ``num_passes`` passes, which divides scratch space by that factor without
        affecting results. Each pass rereads the documents and the model, so ``docs`` should be materialised.
        """
        spark = prepare_session(docs.sparkSession)
        bucket = pmod(xxhash64("doc_id"), lit(num_passes))
        scored_dfs = []
        for pass_idx in range(num_passes):
            with steps(spark, **LARGE_ROW_OPTIONS) as checkpoint:
                scored_dfs.append(
                    self._scored(
                        self._looked_up(docs.filter(bucket == pass_idx), checkpoint)
                    )
                )
        return reduce(DataFrame.union, scored_dfs)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return each word's ``hash`` (Spark's ``xxhash64``) and ID (``number``). End-of-text is the empty string."""
        entries_df = _unpack_table(self._table(spark, "vocabulary"))
        return entries_df.select(
            col("keys")[0].alias("hash"),
            col("values")[0].cast("bigint").alias("number"),
        )

    def ngrams(self, spark: SparkSession, order: int) -> DataFrame:
        """Return each n-gram's token IDs (``words``), ``count`` and, if it is a context, ``backoff`` weight.

        ID 1 is the start-of-text token.
        """
        words = reverse(F.slice("keys", 1, order)).alias("words")
        count = F.sum(col("values")[0]).cast("bigint").alias("count")
        contexts = _unpack_table(self._table(spark, "contexts")).filter(
            size(array_remove("keys", 0)) == order
        )
        weights = contexts.select(words, col("values")[1].alias("backoff"))
        return (
            _unpack_table(self._table(spark, "ngrams"))
            .groupBy(words)
            .agg(count)
            .join(weights, "words", "left")
        )

    def _looked_up(self, docs: DataFrame, checkpoint: Materialise) -> DataFrame:
        """Look up the counts of all n-gram orders in one round and return ``_COUNTED_BLOCKS_SCHEMA`` blocks."""
        spark = docs.sparkSession
        hot_keys = self._crowds(docs.sparkSession)
        vocabulary = self._table(spark, "vocabulary")
        ngrams = self._table(spark, "ngrams")
        sharding = Sharding.of(self.shards, hot_keys.home)
        key_fn = partial(_extract_ngrams, order=len(self.discounts))
        with steps(spark, **LARGE_ROW_OPTIONS) as checkpoint_blocks:
            with steps(spark, **LARGE_ROW_OPTIONS) as checkpoint_words:
                blocks = checkpoint_blocks(
                    _encode_blocks(
                        checkpoint_words(_build_word_blocks(docs)),
                        vocabulary,
                        self.shards,
                        checkpoint_words,
                    )
                )
            responses = sharding.look_up(
                blocks, key_fn, ngrams, 1, checkpoint_blocks, hot_keys.sightings
            )
            return checkpoint(self._with_counts(blocks, responses, hot_keys))

    def _with_counts(
        self, blocks: DataFrame, responses: DataFrame, hot_keys: Crowds
    ) -> DataFrame:
        sharding = Sharding.of(self.shards, hot_keys.home)

        def attach_counts(block: dict) -> list[dict]:
            ngrams = _extract_ngrams(block, len(self.discounts))
            return [
                self._counted(
                    block,
                    ngrams,
                    hot_keys.filled_in(sharding.answers(ngrams, block["replies"])),
                )
            ]

        return map_blocks(
            join_replies(blocks, responses), attach_counts, _COUNTED_BLOCKS_SCHEMA
        )

    def _scored(self, counted_blocks: DataFrame) -> DataFrame:
        """Finish scoring with a second, smaller round of lookups for context totals and backoff weights."""
        spark = counted_blocks.sparkSession
        requests = counted_blocks.select("block", "contexts")
        sharding = Sharding.of(self.shards, self._crowds(spark).home)
        contexts = self._table(spark, "contexts")

        def score_block(block: dict) -> list[dict]:
            weights = sharding.answers(unpack(block["contexts"]), block["replies"])
            probs = self._evaluate(
                unpack(block["counts"], np.float64),
                unpack(block["wanted"]) > 0,
                weights,
            )
            pending_scores = np.add.reduceat(
                np.log10(probs), lengths_to_offsets(block["waiting"])[:-1]
            )
            return [block | {"score": pending_scores + block["score"]}]

        with steps(spark, **LARGE_ROW_OPTIONS) as checkpoint:
            weights = sharding.look_up(
                requests,
                lambda block: unpack(block["contexts"]),
                contexts,
                2,
                checkpoint,
            )
            scored_blocks = map_blocks(
                join_replies(counted_blocks, weights), score_block, _SCORES_SCHEMA
            )
            return materialise(
                scored_blocks.select(inline(arrays_zip(*scored_blocks.columns)))
            )

    def _counted(self, block: dict, ngrams: np.ndarray, counts: np.ndarray) -> dict:
        """Build a partially scored ``_COUNTED_BLOCKS_SCHEMA`` block from each token's counts for all orders.

        A context's count equals that of the same-length suffix ending at the previous token. If the n-gram's count is
        discounted, the context has leftover mass, so its count is also its total and the token can be scored now. All
        other tokens, and the first of each text, are deferred until the observed ``contexts`` reached by their backoff
        recursion have been looked up.
        """
        lengths = np.array(block["lengths"])
        order = len(ngrams)
        starts = lengths_to_offsets(lengths)[:-1]
        discounted = _apply_discounts(counts[-1], self.discounts[-1])
        is_first = ngrams[1] == _BEGIN if order > 1 else np.ones(len(discounted), bool)
        is_pending = is_first | (discounted == counts[-1])
        resolved_probs = np.divide(
            discounted,
            np.roll(counts[order - 2], 1),
            out=np.ones_like(discounted),
            where=~is_pending,
        )

        pending_idx = np.flatnonzero(is_pending)
        pending_counts = columns(counts, pending_idx)
        reaches_order = pad_rows(pending_counts[1:], order) == 0
        lookup_mask = reaches_order[1:] & (
            is_first[pending_idx] | (counts[:-1].take(pending_idx - 1, 1) > 0)
        )
        contexts = [
            _extract_contexts(ngrams, length, pending_idx[selector])
            for length, selector in enumerate([[0], *lookup_mask])
        ]
        return {
            "block": block["block"],
            "doc_id": block["doc_ids"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[0] > 0, starts),
            "base_score": np.add.reduceat(
                np.log10((counts[0] + 1) / (self.tokens + self.words + 1)), starts
            ),
            "score": np.add.reduceat(np.log10(resolved_probs), starts),
            "waiting": np.add.reduceat(is_pending, starts),
            "counts": pack(pending_counts * reaches_order),
            "wanted": pack(lookup_mask.astype(np.int64)),
            "contexts": pack(np.hstack(contexts)),
        }

    def _evaluate(
        self, counts: np.ndarray, lookup_mask: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute token probabilities. ``weights`` covers the empty context first, then those in ``lookup_mask``."""
        if len(counts) == 1:
            (total, backoff), lower_order_probs = weights, 1
        else:
            context_stats = np.zeros((2, counts.shape[1]))
            split = weights.shape[1] - np.count_nonzero(lookup_mask[-1])
            context_stats[:, lookup_mask[-1]] = weights[:, split:]
            (total, backoff), lower_order_probs = context_stats, self._evaluate(
                counts[:-1], lookup_mask[:-1], weights[:, :split]
            )
        seen_probs = _apply_discounts(
            counts[-1], self.discounts[len(counts) - 1]
        ) / np.maximum(total, 1)
        return np.where(
            counts[-1] > 0,
            seen_probs,
            np.where(total > 0, backoff, 1) * lower_order_probs,
        )

    def _crowds(self, spark: SparkSession) -> Crowds:
        return Crowds.from_table(self._table(spark, "crowds", HOT_KEYS_SCHEMA))

    def _table(
        self, spark: SparkSession, name: str, schema: str = TABLE_SCHEMA
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def fit_katz(
    docs: DataFrame,
    folder: PathArgument | None = None,
    order: int = ORDER,
    discount_threshold: int = RELIABLE_ABOVE,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KatzModel:
    """Fit a model on all n-grams of up to ``order`` words and save it to a new ``folder``.

    Counts above ``discount_threshold`` are not discounted. Rows are not deduplicated, and null text is treated as empty.
    Tables have one shard per ``tokens_per_shard`` training tokens, which bounds per-task memory.
    """
    return _fit_model(docs, folder, order, discount_threshold, tokens_per_shard)[0]


def fit_and_score(
    train_docs: DataFrame,
    held_out_docs: DataFrame,
    folder: PathArgument | None = None,
    order: int = ORDER,
) -> tuple[KatzModel, DataFrame]:
    """Fit on ``train_docs`` as ``fit_katz`` does, and return the model with ``scores`` for both inputs.

    Each text is read once: the shuffle that aggregates the training counts also returns the counts for each token.
    ``held_out_docs`` is looked up in a single pass. If it is the larger input, ``scores`` needs less scratch space.
    """
    with steps(
        prepare_session(train_docs.sparkSession), **LARGE_ROW_OPTIONS
    ) as checkpoint:
        model, train_blocks = _fit_model(
            train_docs, folder, order, RELIABLE_ABOVE, TOKENS_PER_SHARD, checkpoint
        )
        held_out_blocks = model._looked_up(held_out_docs, checkpoint).withColumn(
            "block", -1 - col("block")
        )
        return model, model._scored(train_blocks.unionByName(held_out_blocks))


def _fit_model(
    docs: DataFrame,
    folder: PathArgument | None,
    order: int,
    discount_threshold: int,
    tokens_per_shard: int,
    checkpoint: Materialise | None = None,
) -> tuple[KatzModel, DataFrame | None]:
    """Fit and save a model. If ``checkpoint`` is given, also return its ``_COUNTED_BLOCKS_SCHEMA`` training blocks."""
    spark = prepare_session(docs.sparkSession)
    model_dir = (
        create_work_folder(spark, "katz")
        if folder is None
        else Location.of(spark, folder)
    )

    def emit_ngram_counts(block: dict) -> tuple[np.ndarray, np.ndarray]:
        return _extract_ngrams(block, order), np.ones((1, sum(block["lengths"])))

    with steps(spark, **LARGE_ROW_OPTIONS) as checkpoint_blocks:
        with steps(spark, **LARGE_ROW_OPTIONS) as checkpoint_words:
            word_blocks = checkpoint_words(_build_word_blocks(docs))
            num_tokens = (
                word_blocks.select(explode("lengths").alias("length"))
                .agg(F.sum("length"))
                .first()[0]
                or 0
            )
            num_shards = max(
                num_tokens // tokens_per_shard + 1,
                spark.sparkContext.defaultParallelism,
            )
            vocabulary = write_and_read(
                _build_vocabulary(word_blocks, num_shards),
                model_dir / "vocabulary",
                **LARGE_ROW_OPTIONS,
            )
            blocks = checkpoint_blocks(
                _encode_blocks(word_blocks, vocabulary, num_shards, checkpoint_words)
            )

        # Good-Turing treats all counts at or above this cap alike, so it does not need exact counts for hot suffixes.
        count_cap = discount_threshold + 2
        token_blocks = blocks.select("block", "lengths", "tokens")
        hot_keys = Crowds.find(
            token_blocks,
            lambda block: _extract_ngrams(block, order)[:-1],
            num_tokens,
            num_shards,
            count_cap,
        )
        sharding = Sharding.of(num_shards, hot_keys.home)
        if checkpoint:
            ngram_counts, responses = sharding.sum_and_reply(
                token_blocks,
                emit_ngram_counts,
                1,
                checkpoint_blocks,
                hot_keys.sightings,
            )
        else:
            ngram_counts, responses = (
                sharding.sum_by_key(token_blocks, emit_ngram_counts),
                None,
            )
        ngrams = write_and_read(ngram_counts, model_dir / "ngrams", **LARGE_ROW_OPTIONS)
        hot_keys, discounts, vocab_size, unigram_total = _compute_count_statistics(
            ngrams, hot_keys, order, count_cap, num_tokens
        )
        model = KatzModel(model_dir.path, num_shards, discounts, num_tokens, vocab_size)
        counted_blocks = (
            checkpoint(model._with_counts(blocks, responses, hot_keys))
            if checkpoint
            else None
        )

    with steps(spark):
        write_and_read(hot_keys.as_table(spark), model_dir / "crowds")
        write_and_read(
            _compute_backoff_weights(
                ngrams, hot_keys, discounts, unigram_total, sharding
            ),
            model_dir / "contexts",
            **LARGE_ROW_OPTIONS,
        )
    (model_dir / "model.json").write_text(json.dumps(vars(model)))
    return model, counted_blocks


def good_turing_discounts(count_of_counts: list[int]) -> list[float]:
    """Compute the Katz discount factor for each count from 0 to k + 1, given the number of n-grams with each count.

    A count is left undiscounted if the histogram is too sparse or noisy to yield a factor between 0 and 1.
    """
    factors = [1.0] * len(count_of_counts)
    max_count = len(count_of_counts) - 1
    cutoff_ratio = (
        max_count * count_of_counts[max_count] / count_of_counts[1]
        if count_of_counts[1]
        else 1
    )
    for count in range(1, max_count):
        if count_of_counts[count] and cutoff_ratio < 1:
            factor = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - cutoff_ratio
            ) / (1 - cutoff_ratio)
            factors[count] = factor if 0 < factor < 1 else 1.0
    return factors


def _apply_discounts(count: np.ndarray, factors: list[float]) -> np.ndarray:
    return count * np.take(factors, count.astype(np.int64), mode="clip")


def _context_total(count: np.ndarray | int, leftover: np.ndarray | float) -> np.ndarray:
    """Add a pseudocount to contexts with no leftover mass, so that unseen words get nonzero probability."""
    return count + (leftover == 0)


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into blocks with distinct word ``hashes`` and ``tokens`` as indices into that list."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            words, lengths = split_words(chunk["text"])
            # Words are never empty, so the empty string is safe to use as the end-of-text token.
            hashes, indices = hash_words(
                pa.concat_arrays([pa.array([""], words.type), words])
            )
            tokens = np.insert(indices[1:], np.cumsum(lengths), indices[0]).astype(
                np.int64
            )
            doc_columns = {"doc_ids": chunk["doc_id"], "lengths": lengths + 1}
            list_columns = {
                name: to_list_array(column, [len(chunk)])
                for name, column in doc_columns.items()
            }
            yield pa.record_batch(
                list_columns
                | {"hashes": [pack(hashes[None])], "tokens": [pack(tokens[None])]}
            )
        # Later steps reuse this worker, and their NumPy arrays cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    blocks = texts.mapInArrow(
        tokenize,
        "doc_ids array<bigint>, lengths array<bigint>, hashes binary, tokens binary",
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _build_vocabulary(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Assign word IDs by descending frequency within each shard, interleaving the IDs across shards."""

    def emit_word_counts(block: dict) -> tuple[np.ndarray, np.ndarray]:
        return unpack(block["hashes"]), np.bincount(unpack(block["tokens"])[0])[None]

    def assign_ids(
        shard_id: int, _hashes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return (
            _FIRST_WORD
            + shard_id
            + float(num_shards) * np.argsort(np.argsort(-counts, kind="stable"))
        )

    return Sharding.of(num_shards).sum_by_key(
        blocks.select("block", "hashes", "tokens"), emit_word_counts, assign_ids
    )


def _encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, num_shards: int, checkpoint: Materialise
) -> DataFrame:
    """Word blocks with the vocabulary's numbers as ``tokens``, and 0 for an unknown word."""
    sharding = Sharding.of(num_shards)

    def encode_block(block: dict) -> list[dict]:
        word_ids = sharding.answers(unpack(block["hashes"]), block["replies"])[
            0
        ].astype(np.int64)
        return [block | {"tokens": pack(columns(word_ids, unpack(block["tokens"])))}]

    hashes = blocks.select("block", "hashes")
    responses = sharding.look_up(
        hashes, lambda block: unpack(block["hashes"]), vocabulary, 1, checkpoint
    )
    return map_blocks(
        join_replies(blocks, responses),
        encode_block,
        blocks.drop("hashes").schema.toDDL(),
    )


def _extract_ngrams(block: dict, order: int) -> np.ndarray:
    """Return the n-gram ending at each token in reverse word order, padded with start-of-text tokens."""
    (tokens,), starts = (
        unpack(block["tokens"]),
        lengths_to_offsets(block["lengths"])[:-1],
    )
    ngrams = np.empty((order, len(tokens)), np.int64)
    ngrams[0] = tokens
    for lag in range(1, order):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, starts] = _BEGIN
    return ngrams


def _extract_contexts(
    ngrams: np.ndarray, length: int, indices: np.ndarray
) -> np.ndarray:
    """So many words before the last of some n-grams. Zeros fill up the keys, as no seen context has an unknown word."""
    return pad_rows(columns(ngrams[1 : 1 + length], indices), max(len(ngrams) - 1, 1))


def _unpack_table(table: DataFrame) -> DataFrame:
    def unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            matrices = unpack(shard["keys"]), unpack(shard["values"], np.float64)
            list_columns = [
                to_list_array(matrix.T.ravel(), np.full(matrix.shape[1], len(matrix)))
                for matrix in matrices
            ]
            yield pa.record_batch(list_columns, ["keys", "values"])

    prepare_session(table.sparkSession)
    return table.mapInArrow(unpack_shards, "keys array<bigint>, values array<double>")


def _compute_count_statistics(
    ngrams: DataFrame, hot_keys: Crowds, order: int, count_cap: int, num_tokens: int
) -> tuple[Crowds, list[list[float]], int, float]:
    """Return the hot keys with their counts and totals, the discounts, the vocabulary size and the unigram total.

    Each shard emits a histogram of n-grams by ``length``, ``count`` (capped at ``count_cap``) and hot context
    (``crowd``, or -1 for none). Rows with count 0 carry the shard's count of the hot key itself. The aggregated result
    therefore has only a few rows per hot key.
    """

    def emit_histograms(shard: dict) -> Iterator[dict]:
        keys, (counts,) = unpack(shard["keys"]), unpack(shard["values"], np.float64)
        for length, (starts, sums, _, hot_key_idx) in enumerate(
            hot_keys.runs(keys, counts), 1
        ):
            hot_runs = np.flatnonzero(hot_key_idx >= 0)
            regular_runs = np.flatnonzero(hot_key_idx < 0)
            yield {
                "length": length,
                "crowd": hot_key_idx[hot_runs],
                "count": np.zeros_like(hot_runs),
                "amount": sums[hot_runs],
            }
            context_idx = hot_keys.places(columns(keys[1:length], starts[regular_runs]))
            histogram = np.bincount(
                (context_idx + 1) * (count_cap + 1)
                + np.minimum(sums[regular_runs], count_cap).astype(np.int64)
            )
            row, count = np.divmod(np.flatnonzero(histogram), count_cap + 1)
            yield {
                "length": length,
                "crowd": row - 1,
                "count": count,
                "amount": histogram[histogram > 0].astype(float),
            }

    histograms_df = map_blocks(
        ngrams,
        emit_histograms,
        "length int, crowd array<bigint>, count array<bigint>, amount array<double>",
    )
    bins_df = histograms_df.select(
        "length", inline(arrays_zip("crowd", "count", "amount"))
    )
    aggregated = bins_df.groupBy("length", "crowd", "count").sum("amount").toArrow()
    length, hot_key_idx, count, frequency = (
        column.to_numpy() for column in aggregated.columns
    )

    def sum_by_hot_key(mask: np.ndarray) -> np.ndarray:
        return np.bincount(hot_key_idx + 1, frequency * mask, len(hot_keys.hashes) + 1)[
            1:
        ]

    count_of_counts = [
        np.bincount(count, frequency * (count > 0) * (length == n), count_cap + 1)
        for n in range(1, order + 1)
    ]
    discounts = [
        good_turing_discounts(histogram[:count_cap].tolist())
        for histogram in count_of_counts
    ]
    is_discounted = (
        np.array(discounts)[length - 1, np.minimum(count, count_cap - 1)] < 1
    )
    hot_key_counts = sum_by_hot_key(count == 0)
    vocab_size = int(
        count_of_counts[0].sum() + np.count_nonzero((length == 1) & (count == 0))
    )
    unigram_total = _context_total(
        num_tokens, frequency[is_discounted & (length == 1)].sum()
    )
    return (
        Crowds(
            hot_keys.hashes,
            hot_key_counts,
            _context_total(hot_key_counts, sum_by_hot_key(is_discounted)),
        ),
        discounts,
        vocab_size,
        unigram_total,
    )


def _compute_backoff_weights(
    ngrams: DataFrame,
    hot_keys: Crowds,
    discounts: list[list[float]],
    unigram_total: float,
    sharding: Sharding,
) -> DataFrame:
    """Compute totals and backoff weights for contexts of all lengths in a single shuffle.

    Each n-gram emits its count, its leftover mass and the discounted count of its lower-order suffix, keyed by context.
    The denominator for that last value is the total of either a hot key or an earlier context in the same shard. A hot
    n-gram has no leftover mass, and each of its shards emits a proportional share of its statistics.
    """

    def emit_context_stats(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        keys, (counts,) = unpack(shard["keys"]), unpack(shard["values"], np.float64)
        suffix_runs = list(hot_keys.runs(keys, counts))
        lower_order_counts = np.zeros_like(counts)
        offsets = lengths_to_offsets([len(runs.starts) for runs in suffix_runs])
        contexts = np.zeros((max(len(keys) - 1, 1), offsets[-1]), np.int64)
        stats = np.empty((3, offsets[-1]))
        for length, runs in enumerate(suffix_runs):
            segment = slice(*offsets[length : length + 2])
            discounted = _apply_discounts(runs.in_all, discounts[length])
            for context_row, key_row in zip(contexts, keys[1 : 1 + length]):
                columns(key_row, runs.starts, out=context_row[segment])
            stats[0, segment] = runs.here
            np.subtract(runs.in_all, discounted, out=stats[1, segment])
            np.divide(runs.here, runs.in_all, out=stats[2, segment])
            stats[2, segment] *= columns(lower_order_counts, runs.starts)
            lower_order_counts = runs.per_ngram(discounted, len(counts))
        return contexts, stats

    def compute_weights(
        _shard_id: int, contexts: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        (context_counts, leftover, lower_order_seen), lengths = sums, np.count_nonzero(
            contexts, axis=0
        )
        total = _context_total(context_counts, leftover)
        lower_order_total = np.full(len(lengths), float(unigram_total))
        for length in range(2, len(contexts) + 1):
            indices = np.flatnonzero(lengths == length)
            parent_idx = np.maximum.accumulate(
                np.arange(len(lengths)) * (lengths == length - 1)
            )
            hot_key_idx = hot_keys.places(contexts[: length - 1].take(indices, 1))
            lower_order_total[indices] = total[parent_idx[indices]]
            lower_order_total[indices[hot_key_idx >= 0]] = hot_keys.totals[
                hot_key_idx[hot_key_idx >= 0]
            ]
        unseen_mass = (total - context_counts + leftover) / total
        return np.stack(
            [
                total,
                unseen_mass
                / np.maximum(
                    (lower_order_total - lower_order_seen) / lower_order_total,
                    np.finfo(float).eps,
                ),
            ]
        )

    return sharding.sum_by_key(
        ngrams.withColumnRenamed("shard", "block"), emit_context_stats, compute_weights
    )

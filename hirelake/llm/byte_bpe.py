"""Encode text with a ``tokenizers`` definition, caching token ids per distinct word where the tokenizer allows it."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from hirelake.llm.arrays import WordCache, lengths_to_offsets, to_utf8_buffer

ID_BYTES = 4

# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256))

# Bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
# A space followed by a Latin-script word, whose character classes are stable across Unicode versions.
_LATIN_WORD = r"^ [!-~\x{a1}-\x{24f}][\x00-\x{24f}]*$"


class TextEncoder:
    """A tokenizer that is built lazily on each worker and reused across tasks.

    Standard byte-level BPE never merges across a space that is followed by a visible character, so texts are split
    there and each distinct word is encoded once. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranked = _tokens_by_rank(config)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian 32-bit ids, without adding special tokens. Null is treated as empty."""
        ids = (
            self._cache.encode(texts)
            if self._ranked
            else self._encode_each(texts.fill_null(""))
        )
        offsets = ids.offsets.to_numpy() * ID_BYTES
        values = ids.values.to_numpy().astype("<u4")
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching Latin ones into one ``tiktoken`` call, which gives the same ids several times faster."""
        use_tiktoken = pc.match_substring_regex(words, _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for token in self._added:
            use_tiktoken = use_tiktoken & ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )
        buffer, word_offsets = to_utf8_buffer(words.filter(use_tiktoken))
        encoder, token_lengths = self._merger
        ids = encoder.encode_to_numpy(buffer.tobytes().decode()).astype(np.int32)
        tiktoken_ids = pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(token_lengths[ids]), word_offsets
            ).astype(np.int32),
            ids,
        )
        all_ids = pa.concat_arrays(
            [tiktoken_ids, self._encode_each(words.filter(~use_tiktoken))]
        )
        return all_ids.take(
            np.where(
                use_tiktoken,
                np.cumsum(use_tiktoken),
                len(tiktoken_ids) + np.cumsum(~use_tiktoken),
            )
            - 1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        ranks = {token: rank for rank, token in enumerate(self._ranked)}
        encoder = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoder, np.array(list(map(len, self._ranked)))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            lambda data: (data == 0x20) & _IS_VISIBLE_LEAD_BYTE[np.roll(data, -1)],
            self._encode_words,
        )


def without_special_tokens(tokenizer_json: str) -> str:
    """Remove the special tokens from a tokenizer definition, so their strings are encoded as plain text."""
    config = json.loads(tokenizer_json)
    return json.dumps(
        config
        | {
            "added_tokens": [
                token for token in config["added_tokens"] if not token["special"]
            ]
        }
    )


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """Return the bytes of each token in a byte-level vocabulary, indexed by id. Unused ids map to empty bytes."""
    config = json.loads(tokenizer_json)
    bytes_by_id = {
        token_id: token.translate(_NON_PRINTABLE).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _tokens_by_rank(config: dict) -> list[bytes]:
    """Return token bytes by rank for standard byte-level BPE with ids in merge order, otherwise an empty list."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_standard_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    if not is_standard_bpe:
        return []
    merged_tokens = ("".join(merge).replace(" ", "") for merge in model["merges"])
    tokens = [*map(chr, [*_PRINTABLE, *_NON_PRINTABLE]), *merged_tokens]
    ids_match_ranks = all(
        model["vocab"].get(token) == rank for rank, token in enumerate(tokens)
    )
    return (
        [token.translate(_NON_PRINTABLE).encode("latin-1") for token in tokens]
        if ids_match_ranks
        else []
    )

"""SentencePiece segmentation lattice with Viterbi (max-plus) search for the best path.

A path's score is the sum of its piece scores, which is exactly the unigram model. BPE can also be expressed as a
path search: its output is the only segmentation in which every adjacent pair of pieces is unchanged when encoded
in isolation. Pruning all other transitions from the lattice lets the same search produce the BPE ids.
"""

import re
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hirelake.llm.arrays import (
    WordCache,
    to_list_array,
    lengths_to_offsets,
    segment_indices,
)

# SentencePiece's whitespace marker. Texts and pieces in this module use plain spaces instead.
SPACE_MARK = "▁"

_PIECE_TYPES = ModelProto.SentencePiece
# Sentinel that precedes each text in a batch. It is one above the highest Unicode code point.
_SEPARATOR = 0x110000
_PAIR_CACHE_SIZE = 4_194_301


class PieceVocabulary:
    """A SentencePiece vocabulary. Only the model bytes are pickled; each worker builds the lookup tables lazily."""

    def __init__(self, model: bytes):
        self._model = model
        proto = ModelProto.FromString(model)
        self._is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
        if not (self._is_bpe or proto.trainer_spec.model_type == TrainerSpec.UNIGRAM):
            raise ValueError("only unigram and BPE models are supported")
        if not proto.trainer_spec.byte_fallback or any(
            piece.type == _PIECE_TYPES.USER_DEFINED for piece in proto.pieces
        ):
            raise ValueError(
                "the model must have byte fallback and no user-defined symbols"
            )
        self.adds_space = proto.normalizer_spec.add_dummy_prefix
        self._kinds = [piece.type for piece in proto.pieces]
        self._texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
        self._ordinary = [
            piece_id
            for piece_id, kind in enumerate(self._kinds)
            if kind == _PIECE_TYPES.NORMAL
        ]
        self.unknown = self._kinds.index(_PIECE_TYPES.UNKNOWN)
        self.longest = max(len(self._texts[piece_id]) for piece_id in self._ordinary)
        self.within_words = not any(
            re.search("[^ ] ", self._texts[piece_id]) for piece_id in self._ordinary
        )
        self.byte_ids = np.array(
            [self._texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.scores = np.array([piece.score for piece in proto.pieces])
        self.scores[self.unknown] = self.scores[self._ordinary].min() - 10

    def __reduce__(self):
        return PieceVocabulary, (self._model,)

    def spellings(self) -> list[bytes]:
        """Return the bytes each id decodes to. Control symbols and the unknown piece decode to empty bytes."""
        decoded = [
            text.encode() if kind == _PIECE_TYPES.NORMAL else b""
            for text, kind in zip(self._texts, self._kinds)
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            decoded[piece_id] = bytes([byte])
        return decoded

    def normalise(self, text: str | None) -> str:
        """Apply the model's normalisation rules to the text."""
        return self._processor.normalize(text or "").replace(SPACE_MARK, " ")

    def encode(self, normalised_texts: list[str]) -> pa.ListArray:
        """Return each text's best-path ids. Paths converge at word boundaries, so each distinct word is encoded once."""
        return self._cache.encode(pa.array(normalised_texts, pa.large_string()))

    def matches(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece found in ``code_points``, sorted by end and then start.

        An out-of-vocabulary character matches the unknown piece.
        """
        edges, node_to_piece = self._suffix_trie
        last_pos = np.arange(len(code_points))
        node = np.zeros(len(code_points), np.int64)
        columns = []
        while len(last_pos):
            node = (
                edges.get_indexer(
                    node * (_SEPARATOR + 1) + code_points[last_pos - len(columns)]
                )
                + 1
            )
            columns.insert(0, np.full(len(code_points), -1, np.int32))
            columns[0][last_pos] = node_to_piece[node]
            last_pos = last_pos[node > 0]
            node = node[node > 0]
        columns[-1][columns[-1] < 0] = self.unknown
        match_table = np.column_stack(columns)
        last_pos, col_idx = np.nonzero(match_table >= 0)
        return (
            last_pos + 1 - len(columns) + col_idx,
            last_pos + 1,
            match_table[last_pos, col_idx].astype(np.int64),
        )

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which the model can emit the right piece directly after the left one."""
        if not self._is_bpe:
            return np.ones(len(left_ids), bool)
        pair_keys = left_ids * len(self._texts) + right_ids
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
        new_pairs = np.column_stack(np.divmod(new_keys, len(self._texts))).tolist()
        encoded = self._encode_alone(
            [self._texts[a] + self._texts[b] for a, b in new_pairs]
        )
        is_allowed = np.array(
            [
                pair == ids or self.unknown in pair
                for pair, ids in zip(new_pairs, encoded)
            ],
            bool,
        )
        entries[misses] = self._verdicts[slots[misses]] = (new_keys << 1 | is_allowed)[
            inverse
        ]
        return (entries & 1).astype(bool)

    def _encode_alone(self, texts: list[str]) -> list[list[int]]:
        return self._bare_processor.encode(texts, num_threads=1) if texts else []

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _bare_processor(self) -> SentencePieceProcessor:
        proto = ModelProto.FromString(self._model)
        proto.normalizer_spec.add_dummy_prefix = (
            proto.normalizer_spec.remove_extra_whitespaces
        ) = False
        proto.normalizer_spec.precompiled_charsmap = b""
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    @cached_property
    def _verdicts(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SIZE, -1)

    @cached_property
    def _cache(self) -> WordCache:
        """Per-word encoding cache. Words split at character boundaries whose adjacent byte pair occurs in no piece."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece_id in self._ordinary
            for pair in pairwise(self._texts[piece_id].encode())
        }
        is_boundary[tuple(np.array(list(byte_pairs), int).reshape(-1, 2).T)] = False
        return WordCache(
            lambda data: is_boundary.ravel()[
                np.roll(data, 1).astype(np.uint16) << 8 | data
            ],
            lambda words: Lattice(
                self, words.to_numpy(zero_copy_only=False).tolist()
            ).best_paths(),
            capacity=40 << 20,
        )

    @cached_property
    def _suffix_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie of reversed pieces. Edge n leads to node n + 1; node 0 is both the root and the no-match state."""
        usable_ids = self._ordinary
        if self._is_bpe:
            encoded = self._encode_alone(
                [self._texts[piece_id] for piece_id in usable_ids]
            )
            usable_ids = [
                piece_id
                for piece_id, ids in zip(usable_ids, encoded)
                if ids == [piece_id]
            ]
        edges, terminal_nodes = {}, []
        for piece_id in usable_ids:
            node = 0
            for character in reversed(self._texts[piece_id]):
                node = edges.setdefault(
                    node * (_SEPARATOR + 1) + ord(character), len(edges) + 1
                )
            terminal_nodes.append(node)
        node_to_piece = np.full(len(edges) + 1, -1, np.int32)
        node_to_piece[terminal_nodes] = usable_ids
        return pd.Index(list(edges)), node_to_piece


class Transfer(NamedTuple):
    """Max-plus transfer matrix of a chunk. A state at a chunk boundary is the last piece that starts before it.

    ``scores`` holds the best path score from each entry state to each exit state. ``ranks`` breaks ties between
    paths into the same state, lowest first. ``reach`` is how far each exit state extends past the boundary.
    """

    scores: np.ndarray
    ranks: np.ndarray
    reach: np.ndarray


class Lattice:
    """Segmentation lattice for a batch of texts: matched pieces (*arcs*) and the allowed transitions between them."""

    def __init__(self, vocab: PieceVocabulary, texts: list[str]):
        self._pieces = vocab
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._begins = lengths_to_offsets(lengths + 1)[:-1] + 1
        self._ends = self._begins + lengths
        self._characters = np.frombuffer(
            " ".join(["", *texts]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        self._characters[self._begins - 1] = _SEPARATOR
        self._start, self._end, self._piece = vocab.matches(self._characters)
        self._text = np.repeat(np.arange(len(texts)), lengths + 1)[self._start]
        self._ending_at = lengths_to_offsets(np.bincount(self._end))

    def best_paths(self) -> pa.ListArray:
        """Return each text's ids using a Viterbi forward pass and backtrace. Ties favour longer trailing pieces."""
        best_scores = np.full((len(self._piece), 1), -np.inf)
        best_scores[self._ending_at[self._begins]] = 0
        source, target, _ = self._forward(best_scores, self._begins)
        backpointers = _argmax_per_group(
            source, target, best_scores[source, 0], len(self._piece)
        )
        text_idx, final_arcs = self._arcs_ending_at(self._ends)
        arcs = _argmax_per_group(
            final_arcs, text_idx, best_scores[final_arcs, 0], len(self._ends)
        )
        on_path = np.zeros(len(self._piece), bool)
        while len(arcs := arcs[backpointers[arcs] >= 0]):
            on_path[arcs] = True
            arcs = backpointers[arcs]
        return self._ids(np.flatnonzero(on_path))

    def transfer_matrices(
        self, left_overlap: np.ndarray, right_overlap: np.ndarray
    ) -> list[Transfer]:
        """Compute each chunk's transfer matrix, given how many characters it includes from its neighbours."""
        starts = self._begins + left_overlap
        ends = self._ends - right_overlap
        entry_states = self._states(starts)
        exit_states = self._states(ends)
        best_scores = np.full((len(self._piece), max(map(len, entry_states))), -np.inf)
        for arcs in entry_states:
            best_scores[arcs, np.arange(len(arcs))] = 0
        ranks = self._forward(best_scores, starts)[2]
        return [
            Transfer(
                best_scores[exits, : len(entries)].T,
                ranks[exits, : len(entries)].T,
                self._end[exits] - boundary,
            )
            for entries, exits, boundary in zip(entry_states, exit_states, ends)
        ]

    def _states(self, boundaries: np.ndarray) -> list[np.ndarray]:
        arcs = np.flatnonzero(
            (self._start < boundaries[self._text])
            & (boundaries[self._text] <= self._end)
        )
        return np.split(arcs, np.flatnonzero(np.diff(self._text[arcs])) + 1)

    def _arcs_ending_at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_arcs = self._ending_at[positions]
        position_idx, offsets = segment_indices(
            self._ending_at[positions + 1] - first_arcs
        )
        return position_idx, first_arcs[position_idx] + offsets

    def _forward(
        self, best_scores: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fill ``best_scores[arc, entry_state]`` in place from ``starts`` on, one position at a time across all texts.

        Returns the source and target arc of every transition, and the tie-break ranks of the paths into each arc.
        """
        positions = self._start - starts[self._text]
        arcs = np.flatnonzero(positions >= 0)
        arcs = arcs[
            np.argsort(
                positions[arcs].astype(np.min_scalar_type(positions.max())),
                kind="stable",
            )
        ]
        arc_idx, source = self._arcs_ending_at(self._start[arcs])
        target = arcs[arc_idx]
        is_allowed = self._pieces.may_follow(self._piece[source], self._piece[target])
        source = source[is_allowed]
        target = target[is_allowed]

        group_starts = np.flatnonzero(np.diff(target, prepend=-1))
        unique_targets = target[group_starts]
        bounds = np.append(group_starts, len(target))
        piece_scores = self._pieces.scores[self._piece[target], None]
        levels = np.append(
            np.flatnonzero(np.diff(positions[unique_targets], prepend=-1)),
            len(unique_targets),
        ).tolist()
        ranks = np.zeros(best_scores.shape, np.int16)
        n_states = best_scores.shape[1]
        for low, high in pairwise(levels):
            transitions = slice(bounds[low], bounds[high])
            group_offsets = group_starts[low:high] - bounds[low]
            path_scores = best_scores[source[transitions]] + piece_scores[transitions]
            best_scores[unique_targets[low:high]] = np.maximum.reduceat(
                path_scores, group_offsets
            )
            if n_states > 1:
                sort_keys = (
                    source[transitions, None] * n_states + ranks[source[transitions]]
                )
                sort_keys = np.where(
                    path_scores == best_scores[target[transitions]],
                    sort_keys,
                    len(best_scores) * n_states,
                )
                ranks[unique_targets[low:high]] = (
                    np.minimum.reduceat(sort_keys, group_offsets).argsort().argsort()
                )
        return source, target, ranks

    def _ids(self, arcs: np.ndarray) -> pa.ListArray:
        """Return the arcs' piece ids grouped by text, applying byte fallback to unknown characters."""
        is_unknown = self._piece[arcs] == self._pieces.unknown
        fallback_bytes = [
            chr(code).encode()
            for code in self._characters[self._start[arcs[is_unknown]]].tolist()
        ]
        ids_per_arc = np.ones(len(arcs), np.int64)
        ids_per_arc[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(self._piece[arcs], ids_per_arc).astype(np.int32)
        ids[np.repeat(is_unknown, ids_per_arc)] = self._pieces.byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return to_list_array(
            ids,
            np.bincount(self._text[arcs], ids_per_arc, len(self._ends)).astype(
                np.int64
            ),
        )


def _argmax_per_group(
    candidates: np.ndarray, group_ids: np.ndarray, scores: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return each group's highest-scoring candidate (the smallest on ties), or -1 for an empty group."""
    max_scores = np.full(n_groups, -np.inf)
    sentinel = np.iinfo(np.int64).max
    np.maximum.at(max_scores, group_ids, scores)
    argmax = np.full(n_groups, sentinel)
    is_max = scores == max_scores[group_ids]
    np.minimum.at(argmax, group_ids[is_max], candidates[is_max])
    return np.where(argmax == sentinel, -1, argmax)

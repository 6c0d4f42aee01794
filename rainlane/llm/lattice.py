"""Build SentencePiece segmentation lattices and sample tokenizations from them.

A segmentation's probability is proportional to the product of its pieces' probabilities, each to
the power ``alpha`` (Kudo, "Subword regularization", 2018). Forward filtering sums over all paths
to every byte position. Backward sampling then starts from the end and picks each preceding piece
in proportion to the weight of the paths that use it, which samples exactly from that distribution.

No piece contains a space after a non-space character, so each word has an independent lattice.
Forward filtering runs once per distinct word, and every occurrence is sampled independently.
"""

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rainlane.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    dictionary_encode_slices,
    get_string_buffers,
    lengths_to_offsets,
    mix64,
    expand_ranges,
)

_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Flag bit marking a byte as part of an out-of-vocabulary character, which needs byte fallback.
_FALLBACK = 1 << 8


class _LatticeEdges(NamedTuple):
    """Lattice edges (pieces) grouped by end node, longest first.

    ``bound`` is the cumulative probability within a group; sampling picks the first edge whose
    bound exceeds a uniform draw. ``previous`` is the first incoming edge of the edge's start node,
    or -1 at the start of a word. ``last`` is the first incoming edge of each word's final node.
    """

    piece: np.ndarray
    length: np.ndarray
    bound: np.ndarray
    previous: np.ndarray
    last: np.ndarray


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, stored in a UTF-8 byte trie.

    Unigram scores are log probabilities. BPE scores are only ranks, so they are converted to
    probabilities with Zipf's law. Text is not normalized, so decoding restores it exactly.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        self.byte_piece = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_piece.tolist())):
            raise ValueError("Lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in vocab.values()):
            raise ValueError("The model has pieces that span words")
        self.prefix = " " * model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)

        surfaces = [vocab.get(piece_id, "").encode() for piece_id in piece_ids]
        for byte, piece_id in enumerate(self.byte_piece):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.log_probability = _log_probabilities(
            np.array(model.get_score(list(piece_ids))), vocab
        )
        self.has_piece = np.zeros(sys.maxunicode + 1, bool)
        self.has_piece[[ord(piece) for piece in vocab.values() if len(piece) == 1]] = (
            True
        )

        piece_to_id = {piece.encode(): piece_id for piece_id, piece in vocab.items()}
        paths = sorted(
            {piece[:n] for piece in piece_to_id for n in range(len(piece) + 1)}
        )
        node_ids = {path: node for node, path in enumerate(paths)}
        # Entry n is the trie transition into node n, encoded as parent * 256 + byte.
        self.steps = pd.Index(
            [-1, *(node_ids[path[:-1]] << 8 | path[-1] for path in paths[1:])]
        )
        self.piece_at = np.array(
            [piece_to_id.get(path, -1) for path in paths], np.int32
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample piece ids for each text. Draws depend only on its seed and the byte offset."""
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
        data, starts = get_string_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_by_end = np.full(len(data) + 1, -1, np.int32)

        if len(data):
            words, word_idx = dictionary_encode_slices(data, boundaries)
            edges = self._filter(words, alpha)
            text_seeds = (
                mix64(seeds.view(np.uint64))
                - starts[:-1].astype(np.uint64) * GOLDEN_GAMMA
            )
            word_seeds = np.repeat(
                text_seeds, np.diff(np.searchsorted(boundaries, starts))
            )
            edge, end = edges.last[word_idx], boundaries[1:]
            while len(edge):
                draw = (
                    mix64(word_seeds + end.view(np.uint64) * GOLDEN_GAMMA) >> 11
                ) * 2.0**-53
                pending = np.flatnonzero(draw >= edges.bound[edge])
                while len(pending):
                    edge[pending] += 1
                    pending = pending[draw[pending] >= edges.bound[edge[pending]]]
                piece_by_end[end] = edges.piece[edge]
                edge, end = edges.previous[edge], end - edges.length[edge]
                active = np.flatnonzero(edge >= 0)
                edge = edge[active]
                end = end[active]
                word_seeds = word_seeds[active]

        ends = np.flatnonzero(piece_by_end >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, starts, "right"), piece_by_end[ends]
        )

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids. Control ids are skipped; invalid UTF-8 becomes U+FFFD."""
        data, piece_starts = get_string_buffers(
            self.surfaces.take(ids.flatten()).fill_null(b"")
        )
        starts = piece_starts[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            part.tobytes().decode(errors="replace")
            for part in np.split(data, starts[1:-1])
        )
        return [text.removeprefix(self.prefix) for text in texts]

    def _filter(self, words: pa.Array, alpha: float) -> _LatticeEdges:
        """Run forward filtering, vectorized across words, one byte position at a time.

        The sum over paths to a position depends only on the preceding bytes, so each lattice node
        is a distinct prefix. A node tracks its partial matches: the trie states of its suffixes,
        longest first, with their start nodes. Words are sorted by descending length, so those
        still active at a position come first.
        """
        data, starts = get_string_buffers(words)
        order = np.argsort(-np.diff(starts))
        lengths = np.diff(starts)[order]
        starts = starts[order]
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths[0] + 2), side="right"
        )
        symbols = self._fallback_bytes(data) * np.uint16(_FALLBACK) | data
        weight = alpha * self.log_probability

        # Node 0 is the empty prefix. The previous position's nodes are numbered from ``base``.
        forward = np.zeros(len(data) + 1)
        depth = np.zeros(len(data) + 1, np.int32)
        first_edge = np.full(len(data) + 1, -1, np.int32)
        last_edge = np.empty(len(order), np.int64)
        prefix = np.zeros(len(order), np.int64)
        state = np.array([0])
        start_node = np.array([0])
        match_starts = np.array([0, 1])
        edge_batches, base, n_nodes, n_edges = [], 0, 1, 0
        for position in range(1, lengths[0] + 1):
            n_words, n_longer = active_counts[position : position + 2]
            transitions = (
                prefix[:n_words] << 9 | symbols[starts[:n_words] + position - 1]
            )
            prefix, transitions = pd.factorize(transitions)
            parent = transitions >> 9
            nodes = n_nodes + np.arange(len(transitions))
            node_idx, match = expand_ranges(
                match_starts[parent], np.diff(match_starts)[parent]
            )
            state = self.steps.get_indexer(
                state[match] << 8 | (transitions & 0xFF)[node_idx]
            )
            valid = np.flatnonzero(state >= 0)
            node_idx = node_idx[valid]
            state = state[valid]
            start_node = start_node[match[valid]]

            piece = self.piece_at[state]
            complete = np.flatnonzero(piece >= 0)
            target = node_idx[complete]
            source = start_node[complete]
            piece = piece[complete]
            if len(fallback := np.flatnonzero(transitions & _FALLBACK)):
                insert_at = np.searchsorted(target, fallback, side="right")
                target = np.insert(target, insert_at, fallback)
                source = np.insert(source, insert_at, base + parent[fallback])
                piece = np.insert(
                    piece, insert_at, self.byte_piece[transitions[fallback] & 0xFF]
                )
            if len(target):
                group_starts = np.flatnonzero(np.diff(target, prepend=-1))
                end_nodes = n_nodes + target[group_starts]
                forward[end_nodes], cdf = _normalise_log_weights(
                    forward[source] + weight[piece], group_starts
                )
                first_edge[end_nodes], depth[end_nodes] = (
                    n_edges + group_starts,
                    position,
                )
                edge_batches.append(
                    (piece, position - depth[source], cdf, first_edge[source])
                )
            last_edge[order[n_longer:n_words]] = first_edge[n_nodes + prefix[n_longer:]]

            n_partial = np.bincount(node_idx, minlength=len(nodes))
            slots = np.arange(len(node_idx)) + node_idx
            match_starts = lengths_to_offsets(n_partial + 1)
            partial_matches = state, start_node
            state = np.zeros(match_starts[-1], np.int64)
            start_node = np.repeat(nodes, n_partial + 1)
            state[slots], start_node[slots] = partial_matches
            base = n_nodes
            n_nodes = n_nodes + len(nodes)
            n_edges = n_edges + len(target)
        return _LatticeEdges(
            *map(np.concatenate, zip(*edge_batches, strict=True)), last_edge
        )

    def _fallback_bytes(self, data: np.ndarray) -> np.ndarray:
        """Flag the bytes of out-of-vocabulary characters, including a literal space marker."""
        char_starts = np.flatnonzero((data & 0xC0) != 0x80)
        is_unknown = ~self.has_piece.take(code_points(data.tobytes().decode()))
        return np.repeat(is_unknown, np.diff(char_starts, append=len(data)))


def _normalise_log_weights(
    log_weights: np.ndarray, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and the CDF of each group beginning at ``group_starts``.

    Weights are summed in fixed point, so a group's result does not depend on preceding groups.
    """
    sizes = np.diff(group_starts, append=len(log_weights))
    scale = 2.0**36
    group_max = np.maximum.reduceat(log_weights, group_starts)
    quantized = (np.exp(log_weights - np.repeat(group_max, sizes)) * scale).astype(
        np.int64
    )
    cumulative = np.cumsum(quantized)
    cumulative -= np.repeat(cumulative[group_starts] - quantized[group_starts], sizes)
    totals = cumulative[group_starts + sizes - 1]
    return group_max + np.log(totals / scale), cumulative / np.repeat(totals, sizes)


def _log_probabilities(scores: np.ndarray, vocab: dict[int, str]) -> np.ndarray:
    """Return a log probability per id. Byte and control ids get that of the rarest piece."""
    piece_ids = np.array(list(vocab))
    vocab_scores = scores[piece_ids]
    if np.array_equal(vocab_scores, np.round(vocab_scores)):
        ranks = 1 + np.argsort(np.lexsort([piece_ids, -vocab_scores]))
        vocab_scores = -np.log(ranks * np.sum(1 / ranks))
    log_probability = np.full(len(scores), vocab_scores.min())
    log_probability[piece_ids] = vocab_scores
    return log_probability

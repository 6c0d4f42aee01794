"""Fuzzy matching of words against a lexicon, using Levenshtein automata over a trie.

A word's automaton has one bit vector per edit count, in which bit ``i`` is set if the word's first
``i`` characters can be transformed into the input read so far (Wu and Manber, "Fast text searching
allowing errors", 1992). The trie is traversed breadth-first, and a branch is pruned once no state
is active within the maximum edit distance of its terms. The traversal is vectorized across words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rainlane.llm.arrays import code_points, lengths_to_offsets, expand_ranges

# A term and its allowed edits must fit in a 32-bit state.
MAX_TERM_CHARS = 28

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

_WORD_BATCH_SIZE = 2_048


class Term(NamedTuple):
    """A normalized word matched within ``edits`` edits, or a stem matched as a prefix."""

    text: str
    weight: float = 1.0
    edits: int = 0
    is_stem: bool = False


class Match(NamedTuple):
    """The term that a word matched, with the edit distance and the decayed weight."""

    term: str
    edits: int
    weight: float


def normalize_word(word: str) -> str:
    """Lowercase ``word`` and decode leetspeak. All-digit words are left unchanged."""
    lowered = word.lower()
    return (
        lowered
        if word.isalpha() or word.isdigit()
        else lowered.translate(_LEETSPEAK_TABLE)
    )


class Lexicon:
    """A trie of terms. Weights are multiplied by ``decay`` per edit, and once for a stem match.

    Transposing two adjacent characters counts as one edit.
    """

    def __init__(self, terms: Sequence[Term], decay: float = 0.7):
        if any(
            not 0 <= term.edits < len(term.text) <= MAX_TERM_CHARS for term in terms
        ):
            raise ValueError(
                f"A term has more letters than edits, and at most {MAX_TERM_CHARS}"
            )
        if any(term.edits > 2 for term in terms):
            raise ValueError("A term allows at most 2 edits")
        self.terms, self.decay = sorted(terms), decay
        self.most_edits = max((term.edits for term in terms), default=0)
        self.alphabet = np.unique(code_points("".join(term.text for term in terms)))

        # Sorting by length and then text keeps each node's children contiguous.
        paths = {term.text[:n] for term in terms for n in range(1, len(term.text) + 1)}
        paths = ["", *sorted(paths, key=lambda path: (len(path), path))]
        node_ids = {path: node for node, path in enumerate(paths)}
        parents = np.array([node_ids[path[:-1]] for path in paths[1:]], np.int64)
        self.n_children = np.bincount(parents, minlength=len(paths))
        self.first_child = 1 + lengths_to_offsets(self.n_children)[:-1]
        self.letter = self._symbols("".join(path[-1:] or " " for path in paths))

        self.allowance = np.zeros(len(paths), np.int64)
        self.word_at, self.stem_at = np.full((2, len(paths)), -1)
        for term_idx, term in enumerate(self.terms):
            (self.stem_at if term.is_stem else self.word_at)[
                node_ids[term.text]
            ] = term_idx
            path_nodes = [node_ids[term.text[:n]] for n in range(len(term.text) + 1)]
            self.allowance[path_nodes] = np.maximum(
                self.allowance[path_nodes], term.edits
            )

    def match(self, words: Sequence[str]) -> dict[str, Match]:
        """Return each normalized word's highest-weight match, if any. Ties go to fewer edits."""
        best = {}
        for offset in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[offset : offset + _WORD_BATCH_SIZE]
            for word_idx, edits, term_idx in sorted(self._accepted(batch)):
                term = self.terms[term_idx]
                weight = term.weight * self.decay ** (edits + term.is_stem)
                current = best.get(batch[word_idx])
                if edits <= term.edits and (current is None or weight > current.weight):
                    best[batch[word_idx]] = Match(
                        term.text + "*" * term.is_stem, edits, weight
                    )
        return best

    def _symbols(self, text: str) -> np.ndarray:
        """Map each character to its alphabet index, or to ``len(alphabet)`` if it is unknown."""
        codes = code_points(text)
        indices = np.searchsorted(self.alphabet, codes)
        return np.where(
            np.append(self.alphabet, 0)[indices] == codes, indices, len(self.alphabet)
        )

    def _accepted(self, words: Sequence[str]) -> list[tuple[int, int, int]]:
        """Return ``(word index, edits, term index)`` for each term a word's automaton accepts."""
        # Truncating to the state width is safe: such words are still longer than every term.
        truncated = [word[:31] for word in words]
        lengths = np.fromiter(map(len, truncated), np.int64, len(truncated))
        char_words, positions = expand_ranges(np.zeros_like(lengths), lengths)
        stride = len(self.alphabet) + 1
        char_masks = np.zeros(len(words) * stride, np.uint32)
        mask_idx = char_words * stride + self._symbols("".join(truncated))
        np.add.at(char_masks, mask_idx, (2 << positions).astype(np.uint32))
        accept_bit = (1 << lengths).astype(np.uint32)
        valid_bits = accept_bit | (accept_bit - 1)

        word, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = np.array(
            [valid_bits & ((2 << edits) - 1) for edits in range(self.most_edits + 1)]
        )
        transpositions = np.zeros_like(states[1:])
        matches = []
        while len(word):
            parents, node = expand_ranges(self.first_child[node], self.n_children[node])
            word, prev_states = word[parents], states.take(parents, axis=1)
            match_mask = char_masks[word * stride + self.letter[node]]
            states = (prev_states << 1) & match_mask
            states[1:] |= transpositions.take(parents, axis=1) & (match_mask << 1)
            for edits in range(1, self.most_edits + 1):
                prev = prev_states[edits - 1]
                states[edits] |= (
                    prev | prev << 1 | states[edits - 1] << 1
                ) & valid_bits[word]

            active = np.flatnonzero(np.choose(self.allowance[node], states))
            word, node, states = word[active], node[active], states.take(active, axis=1)
            transpositions = (prev_states[:-1].take(active, axis=1) << 2) & match_mask[
                active
            ]

            full_match = states & accept_bit[word]
            prefix_match = states[:1]
            for term_at, accepting in (
                (self.word_at, full_match),
                (self.stem_at, prefix_match),
            ):
                terms = term_at[node]
                rows = np.flatnonzero((terms >= 0) & (accepting[-1] != 0))
                edits = (accepting[:, rows] == 0).sum(axis=0)
                matches += zip(
                    word[rows].tolist(),
                    edits.tolist(),
                    terms[rows].tolist(),
                    strict=True,
                )
        return matches

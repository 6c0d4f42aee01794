"""Detect benchmark contamination in documents by approximate matching with a q-gram filter.

A passage of ``m`` characters that occurs with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of its q-grams with the text (the q-gram lemma), and these lie on at most
``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping bands of
diagonals, and only bands that reach the threshold are aligned (Rasmussen, Stoye and Myers,
"Efficient q-gram filters for finding all epsilon-matches over a given length", 2006). The filter
has no false negatives.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.arrays import (
    code_points,
    lengths_to_offsets,
    expand_ranges,
    rolling_hashes,
)
from rainlane.llm.frames import materialize_with_stats, unique_column_name, with_lookup
from rainlane.llm.workers import CHUNK_SIZE, chunked_udf, iter_chunk_slices
from rainlane.sources.workspace import stage

# Approximate number of benchmark characters per index block. Each takes about 40 bytes.
BLOCK_CHARS = 1_000_000

_LEAK_FIELDS = ("start", "end", "item_id", "edits")
_LEAKS = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))

_HITS_AT_ONCE = 500_000
_ALIGNMENTS_AT_ONCE = 1_024
_SPACE, _GAP = ord(" "), 0


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds. Lengths refer to normalized text (lowercase, single-spaced).

    An item is split into passages of ``passage_chars`` that start every ``passage_step``
    characters; a shorter item is a single passage. Items under ``min_chars`` are ignored because
    they would match ordinary text.
    """

    passage_chars: int = 80
    passage_step: int = 16
    min_chars: int = 24
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < 2 * self.q <= self.min_chars <= self.passage_chars
            and self.passage_step > 0
        ):
            raise ValueError(
                "Need 0 < 2 * q <= min_chars <= passage_chars, and a positive step"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edits: ``edit_rate * length``, capped so ``q`` q-grams stay intact."""
        return min(int(self.edit_rate * length), (length + 1) // self.q - 2)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
    name: str = "leaks",
) -> DataFrame:
    """Add a column ``name`` listing the spans of each text that match ``benchmark`` passages.

    ``benchmark`` has an integer ``item_id`` and a ``text``; rows with a null text are ignored. Each
    leak is ``(start, end, item_id, edits)``: a span in code points covered by overlapping passages
    of one item, and the minimum edit distance among them. Uncontaminated texts get an empty list.

    Documents are scanned once per benchmark block. With a single block they are not shuffled.
    """
    items = stage(
        benchmark.selectExpr("bigint(item_id)", "text").dropna(subset="text").distinct()
    )
    n_chars = items.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    n_blocks = max(math.ceil(n_chars / block_chars), 1)

    def search_block(block: int) -> Column:
        block_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        index = docs.sparkSession.sparkContext.broadcast(
            PassageIndex(block_df.collect(), rules)
        )

        def search_benchmark(texts: pa.Array) -> list:
            return index.value.search(texts.to_pylist())

        return chunked_udf(docs.sparkSession, search_benchmark, _LEAKS)(column(text))

    if n_blocks == 1:
        return docs.withColumn(name, F.sort_array(search_block(0)))

    key = F.unhex(F.md5(column(text)))
    block_results = (
        docs.select(key.alias("key"), search_block(block).alias("leaks"))
        for block in range(n_blocks)
    )
    leak_dfs = (
        stage(df.select("key", F.explode("leaks").alias("leak")))
        for df in block_results
    )
    by_text = reduce(DataFrame.union, leak_dfs).groupBy("key")
    leaks = materialize_with_stats(
        by_text.agg(F.sort_array(F.collect_set("leak")).alias("value"))
    )
    return with_lookup(
        docs, key, leaks, lambda spans: F.struct(F.nvl(spans, F.array()).alias(name))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
    text: str = "text",
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no benchmark passages."""
    leaks_col = unique_column_name()
    annotated_df = find_contamination(docs, benchmark, rules, text, name=leaks_col)
    return annotated_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


class NormalizedTexts:
    """Concatenated, lowercased texts with each non-alphanumeric run collapsed to one space.

    ``gap`` padding characters that match nothing are inserted before, between and after the texts.
    """

    def __init__(self, texts: list[str], gap: int):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.origins = lengths_to_offsets(lengths + gap) + gap
        chars = _build_normalization_table().take(
            code_points((" " * gap).join(["", *texts, ""]))
        )
        chars[(self.origins[:, None] - np.arange(1, gap + 1)).ravel()] = _GAP
        is_extra_space = chars == _SPACE
        is_extra_space[1:] &= chars[:-1] <= _SPACE
        self.sources = np.flatnonzero(~is_extra_space)
        self.chars = chars.take(self.sources)
        self.starts = np.searchsorted(self.sources, self.origins[:-1])
        self.ends = np.searchsorted(self.sources, self.origins[:-1] + lengths)
        self.ends -= self.chars[self.ends - 1] == _SPACE

    def unfold(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map normalized spans to ``(text index, start, end)`` in the original texts."""
        text_idx = np.searchsorted(self.starts, (start + end) // 2, side="right") - 1
        first = self.sources[np.maximum(start, self.starts[text_idx])]
        last = self.sources[np.minimum(end, self.ends[text_idx]) - 1]
        return (
            text_idx,
            first - self.origins[text_idx],
            last + 1 - self.origins[text_idx],
        )


class PassageIndex:
    """The passages of a set of benchmark items, with a hashed inverted index of their q-grams."""

    def __init__(self, items: list[tuple[int | None, str]], rules: ContaminationConfig):
        self.rules = rules
        self.slack = rules.budget(rules.passage_chars)
        # Band b covers 2 << band_shift diagonals, starting at b << band_shift.
        self.band_shift = self.slack.bit_length()
        self.width = (2 << self.band_shift) + 2 * self.slack

        normalized = NormalizedTexts([text for _, text in items], gap=1)
        self.chars = normalized.chars
        self.item_ids = [item_id for item_id, _ in items]
        spans = zip(normalized.starts.tolist(), normalized.ends.tolist(), strict=True)
        passages = [
            row
            for item_idx, span in enumerate(spans)
            for row in self._cut(item_idx, *span)
        ]
        table = np.array(passages, np.int64).reshape(-1, 4)
        self.item, self.start, self.length, self.budget = table.T.copy()
        self.needed = self.length - rules.q + 1 - self.budget * rules.q
        self.first_passage = np.searchsorted(self.item, np.arange(len(items) + 1))

        lengths = normalized.ends - normalized.starts
        n_grams = np.where(lengths >= rules.min_chars, lengths - rules.q + 1, 0)
        gram_items, offsets = expand_ranges(normalized.starts, n_grams)
        self.slot_bits = min(len(offsets).bit_length() + 4, 22)
        slots = self._slots(self.chars)[offsets]
        order = np.argsort(slots)
        self.owners = gram_items[order].astype(np.int32)
        self.places = offsets[order].astype(np.int32)
        sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.slot_starts = lengths_to_offsets(sizes).astype(np.int32)
        self.occupied = sizes > 0

    def search(self, texts: list[str]) -> list[list[dict]]:
        """Return the contaminated spans of each text."""
        leaks = [[] for _ in texts]
        normalized = NormalizedTexts(texts, gap=self.slack + 1)
        matches = [
            self._align(
                normalized.chars, *candidates[offset : offset + _ALIGNMENTS_AT_ONCE].T
            )
            for hits in self._hits(normalized.chars)
            for candidates in [self._filter(*hits)]
            for offset in range(0, len(candidates), _ALIGNMENTS_AT_ONCE)
        ]
        if not matches:
            return leaks
        passage, start, end, edits = np.unique(np.concatenate(matches), axis=0).T
        text, start, end = normalized.unfold(start, end)
        by_item = defaultdict(list)
        for row in np.column_stack(
            [text, self.item[passage], passage, start, end, edits]
        ).tolist():
            by_item[row[0], row[1]].append(row[2:])
        for (text_idx, item_idx), group in by_item.items():
            leaks[text_idx] += [
                {"item_id": self.item_ids[item_idx], **span}
                for span in _merge_overlapping_matches(group)
            ]
        return leaks

    def _cut(
        self, item_idx: int, start: int, end: int
    ) -> list[tuple[int, int, int, int]]:
        length = min(end - start, self.rules.passage_chars)
        if length < self.rules.min_chars:
            return []
        starts = [*range(start, end - length, self.rules.passage_step), end - length]
        return [
            (item_idx, offset, length, self.rules.budget(length)) for offset in starts
        ]

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only add false hits, which alignment rejects."""
        return (rolling_hashes(chars, self.rules.q) >> (64 - self.slot_bits)).view(
            np.int64
        )

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of text positions and the postings they share a q-gram with.

        Batches overlap by the maximum match length, so every match is fully contained in one.
        """
        overlap = self.rules.passage_chars + self.slack
        for chunk_start in range(0, len(chars), 2 * CHUNK_SIZE):
            slots = self._slots(
                chars[chunk_start : chunk_start + 2 * CHUNK_SIZE + overlap]
            )
            positions = np.flatnonzero(self.occupied.take(slots))
            slots = slots.take(positions)
            posting_starts = self.slot_starts.take(slots)
            sizes = self.slot_starts.take(slots + 1) - posting_starts
            for batch in iter_chunk_slices(sizes, _HITS_AT_ONCE):
                batch = slice(batch.start, batch.stop + overlap)
                position_idx, postings = expand_ranges(
                    posting_starts[batch], sizes[batch]
                )
                yield positions[batch].take(position_idx) + chunk_start, postings

    def _filter(self, positions: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Return ``(passage, first diagonal)`` for bands that meet a passage's q-gram threshold."""
        offsets = self.places.take(postings)
        offset_bits = len(self.chars).bit_length()
        bands = (positions - offsets) >> self.band_shift
        min_band = bands.min() - 1
        n_bands = bands.max() - min_band + 1
        keys = (
            self.owners.take(postings) * n_bands + (bands - min_band)
        ) << offset_bits | offsets
        keys = np.sort(np.concatenate([keys, keys - (1 << offset_bits)]))
        keys = keys[np.append(True, keys[1:] != keys[:-1])]

        bins = keys >> offset_bits
        min_hits = self.needed.min()
        shifted_bins = bins[min_hits - 1 :]
        bins = np.unique(shifted_bins[shifted_bins == bins[: len(shifted_bins)]])
        starts, stops = self.first_passage[[bins // n_bands, bins // n_bands + 1]]
        bin_idx, passage = expand_ranges(starts, stops - starts)
        bins = bins[bin_idx]
        lower = bins << offset_bits | self.start[passage]
        upper = lower + self.length[passage] - self.rules.q + 1
        mask = (
            np.searchsorted(keys, upper) - np.searchsorted(keys, lower)
            >= self.needed[passage]
        )
        return np.column_stack(
            [passage, (bins % n_bands + min_band) << self.band_shift]
        )[mask]

    def _align(
        self, chars: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return ``(passage, start, end, edits)`` of each band's best alignment within the budget.

        The dynamic program is vectorized across bands, one passage character per step. Each cell
        stores ``edits * width + start column``, so a single minimum propagates both values.
        """
        lengths = self.length[passage]
        columns = np.arange(self.width, dtype=np.int32)
        window_start = self.start[passage] + diagonal - self.slack
        patterns = self.chars.take(
            self.start[passage, None] + np.arange(lengths.max()), mode="clip"
        )
        windows = chars.take(
            window_start[:, None] + np.arange(lengths.max() + self.width), mode="clip"
        )
        windows = sliding_window_view(windows, self.width, axis=1)

        edit_cost = np.int32(self.width)
        insertion_costs = columns * self.width
        cells = np.tile(columns, (len(passage), 1))
        last_row = cells.copy()
        for row in range(lengths.max()):
            deletion_costs = cells[:, 1:] + edit_cost
            cells = cells + (windows[:, row] != patterns[:, row, None]) * edit_cost
            np.minimum(cells[:, :-1], deletion_costs, out=cells[:, :-1])
            cells = (
                np.minimum.accumulate(cells - insertion_costs, axis=1) + insertion_costs
            )
            last_row[lengths == row + 1] = cells[lengths == row + 1]

        edits, start = np.divmod(last_row.min(axis=1), self.width)
        end = lengths + last_row.argmin(axis=1)
        alignments = np.column_stack(
            [passage, window_start + start, window_start + end, edits]
        )
        return alignments[edits <= self.budget[passage]]


def _merge_overlapping_matches(matches: list[list[int]]) -> list[dict]:
    """Merge one item's sorted ``(passage, start, end, edits)`` matches where they overlap.

    Adjacent bands can report the same occurrence of a passage, so matches are first deduplicated,
    keeping the one with the fewest edits.
    """
    deduped = []
    for match in matches:
        if (
            not deduped
            or deduped[-1][0] != match[0]
            or deduped[-1][2] <= (match[1] + match[2]) // 2
        ):
            deduped.append(match)
        elif match[3] < deduped[-1][3]:
            deduped[-1] = match
    spans = []
    for start, end, edits in sorted(match[1:] for match in deduped):
        if spans and start <= spans[-1]["end"]:
            spans[-1].update(
                end=max(end, spans[-1]["end"]), edits=min(edits, spans[-1]["edits"])
            )
        else:
            spans.append({"start": start, "end": end, "edits": edits})
    return spans


@cache
def _build_normalization_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to a space if it is not alphanumeric."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    alnum = np.flatnonzero(
        np.strings.isalnum(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[alnum] = [ord(chr(code).lower()[0]) for code in alnum.tolist()]
    return table

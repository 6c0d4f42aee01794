"""Toxicity scoring based on fuzzy lexicon matching and context weighting.

A term inside quotation marks, or after a word such as "said", is likely reported speech and is
down-weighted. A term near "you" targets someone and is up-weighted. Logistic regression converts a
text's weighted matches into a probability. ``toxicity_training`` fits the model and the lexicon.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from rainlane.functions.names import column
from rainlane.llm.arrays import dictionary_encode_slices, get_string_buffers, sigmoid
from rainlane.llm.frames import with_struct_fields
from rainlane.llm.lexicon import Lexicon, Match, normalize_word
from rainlane.llm.memo import ArrowCache
from rainlane.llm.workers import chunked_udf

# Letters and digits, optionally joined by symbols commonly used to obfuscate a letter.
WORD_PATTERN = re.compile(r"[^\W_]+(?:[@$*][^\W_]+)*")

# Lowercases A-Z and replaces ASCII bytes that cannot be part of a word with spaces.
_PRETOKENIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or chr(byte) in "@$*" else ord(" ")
    for byte in bytes(range(256)).lower()
)

# Matches a single-line quotation or an email-style quoted line.
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,500}"|[“„][^“”„\n]{1,500}[”“]|«[^«»\n]{1,500}»'
    r"|\B[\'‘]\b[^\'‘’\n]{1,200}[\'’]\B|^>.*",
    re.MULTILINE,
)

# Cue words for reported speech and second-person address, in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quote word words term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dein bist toi vous eres usted".split()
)

# Default bias and feature weights, used when there are no labels. One insult in a sentence, or a
# few in a page, scores as toxic; a quoted insult does not.
DEFAULT_WEIGHTS = (-4.5, 1.5, 1.5, 2.0)

_HIT_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "term": pa.string(),
        "edits": pa.int32(),
        "quoted": pa.bool_(),
        "weight": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "hits": pa.list_(_HIT_TYPE)})

# Texts are scored in batches of this many bytes. Each distinct word is looked up once per batch.
BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class ContextConfig:
    """Weight multipliers for matches that are quoted, reported or near a second-person word.

    Cue words apply within ``cue_window`` words of a match. Matches within ``burst_window`` words
    form a burst.
    """

    quoted: float = 0.25
    reported: float = 0.5
    addressed: float = 1.5
    cue_window: int = 4
    burst_window: int = 30


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Quickly split texts into coarse tokens of whole words, almost always one word per token.

    Returns the distinct tokens, plus the token ID and text index of every occurrence.
    """
    data, offsets = get_string_buffers(texts)
    data = np.frombuffer(data.tobytes().translate(_PRETOKENIZE_TABLE), np.uint8)
    in_word = data != ord(" ")
    is_boundary = np.append(True, ~in_word)
    is_boundary[offsets] = True
    token_offsets = np.append(
        np.flatnonzero(is_boundary[:-1][in_word]), np.count_nonzero(in_word)
    )
    tokens_before = np.searchsorted(np.flatnonzero(is_boundary[:-1] & in_word), offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(tokens_before))
    return *dictionary_encode_slices(data[in_word], token_offsets), text_indices


def iter_normalized_words(tokens: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(token index, normalized word)`` for every word in ``tokens``."""
    for index, token in enumerate(
        tokens.cast(pa.large_string()).to_numpy(zero_copy_only=False)
    ):
        if token.isalpha():
            yield index, token.lower()
        else:
            yield from (
                (index, normalize_word(word)) for word in WORD_PATTERN.findall(token)
            )


class ToxicityModel:
    """A lexicon, an allowlist of its false-positive matches, and logistic regression weights."""

    def __init__(
        self,
        lexicon: Lexicon,
        innocent: Collection[str] = (),
        weights: Sequence[float] = DEFAULT_WEIGHTS,
        context: ContextConfig = ContextConfig(),
    ):
        self.lexicon = lexicon
        self.innocent = frozenset(innocent)
        self.weights = np.array(weights)
        self.context = context
        self._memo = ArrowCache(pa.bool_())

    def judge(self, texts: pa.Array) -> list[dict]:
        """Return the ``hits``, ``features`` and ``score`` of each text.

        Only the few texts that contain a lexicon match are scanned word by word.
        """
        tokens, token_ids, text_indices = pretokenize(texts)
        has_match = self._memo.lookup(tokens, self._hold_match).to_numpy(
            zero_copy_only=False
        )
        matches = self._matches(
            [word for _, word in iter_normalized_words(tokens.filter(has_match))]
        )
        results = [self._verdict([], 0)] * len(texts)
        for index in np.unique(text_indices[has_match[token_ids]]).tolist():
            text = texts[index].as_py()
            words = WORD_PATTERN.findall(text)
            results[index] = self._verdict(self._hits(text, words, matches), len(words))
        return results

    def _matches(self, words: list[str]) -> dict[str, Match]:
        candidates = self.lexicon.match(words)
        return {
            word: match
            for word, match in candidates.items()
            if word not in self.innocent
        }

    def _hold_match(self, tokens: pa.Array) -> pa.Array:
        indexed_words = list(iter_normalized_words(tokens))
        matches = self._matches([word for _, word in indexed_words])
        has_match = np.zeros(len(tokens), bool)
        has_match[[index for index, word in indexed_words if word in matches]] = True
        return pa.array(has_match)

    def _verdict(self, hits: list[dict], n_words: int) -> dict:
        features = self._features(hits, n_words)
        score = float(sigmoid(self.weights @ features))
        return {"hits": hits, "features": features, "score": score}

    def _hits(
        self, text: str, words: list[str], matches: dict[str, Match]
    ) -> list[dict]:
        config, hits = self.context, []
        matched_words = {word for word in set(words) if normalize_word(word) in matches}
        quote_offsets = [
            offset
            for quote in _QUOTATION_PATTERN.finditer(text)
            for offset in quote.span()
        ]
        is_hit = map(matched_words.__contains__, words)
        for position, word_match in compress(
            enumerate(WORD_PATTERN.finditer(text)), is_hit
        ):
            before = {
                cue.lower()
                for cue in words[max(position - config.cue_window, 0) : position]
            }
            after = {
                cue.lower()
                for cue in words[position + 1 : position + 1 + config.cue_window]
            }
            quoted = bisect_right(quote_offsets, word_match.start()) % 2 == 1
            term, edits, weight = matches[normalize_word(words[position])]
            if quoted:
                weight *= config.quoted
            elif not SECOND_PERSON_WORDS.isdisjoint(before | after):
                weight *= config.addressed
            if not REPORTING_WORDS.isdisjoint(before):
                weight *= config.reported
            span = {
                "place": position,
                "start": word_match.start(),
                "end": word_match.end(),
            }
            hits.append(
                {
                    **span,
                    "term": term,
                    "edits": edits,
                    "quoted": quoted,
                    "weight": weight,
                }
            )
        return hits

    def _features(self, hits: list[dict], n_words: int) -> list[float]:
        """Return a bias term, then log-scaled total, max burst and per-100-word hit weights."""
        if not hits:
            return [1.0, 0.0, 0.0, 0.0]
        positions = np.array([hit["place"] for hit in hits])
        cum_weights = np.cumsum([0, *(hit["weight"] for hit in hits)])
        bursts = (
            cum_weights[
                np.searchsorted(positions, positions + self.context.burst_window)
            ]
            - cum_weights[:-1]
        )
        density = 100 * cum_weights[-1] / (n_words + self.context.burst_window)
        return [1.0, *map(math.log1p, (cum_weights[-1], bursts.max(), density))]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and the ``hits`` that contribute to it.

    A hit is ``(start, end, term, edits, quoted, weight)``, with offsets in code points. A text
    without hits, including a null or empty one, gets the model's base rate. Requires no shuffle.
    """
    return with_struct_fields(docs, _verdict(docs.sparkSession, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.filter(
        _verdict(docs.sparkSession, model, text_column)["score"] < threshold
    )


def _verdict(spark: SparkSession, model: ToxicityModel, text_column: str) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def judge_toxicity(texts: pa.Array) -> list[dict]:
        return broadcast_model.value.judge(texts)

    return chunked_udf(spark, judge_toxicity, _RESULT_TYPE, BATCH_BYTES)(
        column(text_column)
    )

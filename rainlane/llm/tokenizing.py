"""Text encoding with a ``tokenizers`` model, memoized per distinct word.

A byte-level BPE model never merges across the start of whitespace or from a letter into
punctuation. Texts can therefore be split into spans at those boundaries, and the token ids of
repeated spans can be cached.
"""

import json
import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rainlane.llm.arrays import (
    dictionary_encode_slices,
    get_string_buffers,
    lengths_to_offsets,
)
from rainlane.llm.memo import ArrowCache
from rainlane.llm.workers import iter_chunk_slices

_BYTES_PER_CALL = 1 << 14

# Each split rule is a (before, after) pair of byte sets: no token contains a "before" byte followed
# by an "after" byte. The "before" sets exclude any byte that can end a whitespace character,
# including multi-byte ones.
_WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_SPLIT_RULES = (
    (set(range(256)) - _WHITESPACE_END_BYTES, b" \t\n\r"),
    (string.ascii_letters.encode(), b'.,;:!?)"#$%&*'),
)

# Per-byte bitmasks with one bit per split rule, set if the byte can precede or follow that split.
_BEFORE, _AFTER = (
    bytes(
        sum((byte in rule[side]) << bit for bit, rule in enumerate(_SPLIT_RULES))
        for byte in range(256)
    )
    for side in (0, 1)
)

# Matches Latin, Greek or Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"

# Byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from 256 up.
_IS_REMAPPED_BYTE = np.array(
    [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_REMAPPED_BYTE, 255 + np.cumsum(_IS_REMAPPED_BYTE), range(256)
).astype("<u2")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


class TextEncoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read at construction time, so executors do not need access to it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cuttable = _is_plain_byte_level(json.loads(self._definition))
        self.n_ids = 1 + max(Tokenizer.from_str(self._definition).get_vocab().values())
        self._memo = ArrowCache(pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        if not self._cuttable:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()

        data, text_offsets = get_string_buffers(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[1 : len(data)] = _find_safe_splits(data.tobytes())
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        distinct_spans, span_indices = dictionary_encode_slices(data, split_points)
        ids = self._memo.lookup(distinct_spans, self._encode_runs).take(span_indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, text_offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        byte_lengths = np.zeros(self.n_ids, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            byte_lengths[token_id] = len(token)
        return byte_lengths

    def _encode_runs(self, spans: pa.Array) -> pa.Array:
        """Return the token ids of each span.

        Plain words skip pre-tokenization and go directly to the model, at a third of the cost.
        """
        spans = spans.cast(pa.large_string())
        is_plain = pc.match_substring_regex(spans, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_plain, kind="stable")
        ids = []
        plain_words = spans.filter(is_plain)
        other_spans = spans.filter(~is_plain)
        for chunk in iter_chunk_slices(pc.binary_length(plain_words), _BYTES_PER_CALL):
            data, word_offsets = get_string_buffers(plain_words[chunk])
            byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
            words = [
                byte_level_text[start:stop]
                for start, stop in pairwise(word_offsets.tolist())
            ]
            tokenized = map(self._tokenizer.model.tokenize, words)
            ids += [token.id for tokens in tokenized for token in tokens]
        for chunk in iter_chunk_slices(pc.binary_length(other_spans), _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [other_spans[chunk].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        ids = np.array(ids, np.uint32)
        list_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            get_string_buffers(spans.take(order))[1],
        )
        return pa.ListArray.from_arrays(list_offsets, ids).take(np.argsort(order))


def _find_safe_splits(data: bytes) -> np.ndarray:
    """Return a mask over adjacent byte pairs that is true where no token can span the pair."""
    before, after = (
        np.frombuffer(data.translate(bitmasks), np.uint8)
        for bitmasks in (_BEFORE, _AFTER)
    )
    return before[:-1] & after[1:] != 0


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a standard byte-level BPE whose input is safe to split.

    It must preserve every byte, use the default pre-tokenizer regex, and have no added token that
    splitting could affect.
    """

    def is_split_safe(token: dict) -> bool:
        data = token["content"].encode()
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        is_word_or_whitespace = data.strip().isalpha() or data.isspace()
        return data.isascii() and not (
            _find_safe_splits(data).any()
            or is_context_sensitive
            or is_word_or_whitespace
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(map(is_split_safe, config["added_tokens"]))
    )

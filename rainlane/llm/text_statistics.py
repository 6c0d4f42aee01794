"""Per-document text statistics used as features by the quality models.

Words are split on ASCII whitespace and compared exactly, without normalization.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rainlane.functions.names import column
from rainlane.llm.arrays import code_points
from rainlane.llm.frames import with_struct_fields
from rainlane.llm.workers import chunked_udf

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Each code point belongs to exactly one of these classes.
_CHAR_CLASSES = (
    "other",
    "space",
    "lower",
    "upper",
    "digits",
    "symbols",
    "stops",
    "exclamations",
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stutters",
    "n_letters",
    "n_upper",
    "n_digits",
    "n_stops",
    "n_exclamations",
)

# SQL expressions that derive features from the counts. All but the first two are ratios in [0, 1].
FEATURE_EXPRESSIONS = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "letters": "n_letters / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "stops": "n_stops / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(word_chars, 1)",
    "capitals": "n_upper / greatest(n_letters, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "stutters": "n_stutters / greatest(n_words, 1)",
    "variety": "n_distinct_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS`` to each row. Counts are exact, and 0 for null or empty text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``SYMBOLS``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs at least twice, and
    ``n_stutters`` counts words equal to the previous word. ``n_stops`` counts full stops and
    question marks.
    """
    counts_type = pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64()))
    return with_struct_fields(
        docs,
        chunked_udf(docs.sparkSession, _count_texts, counts_type)(column(text_column)),
    )


def _count_texts(texts: pa.Array) -> pa.Array:
    counts = {**_character_counts(texts), **_word_counts(texts), **_line_counts(texts)}
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(_CHAR_CLASSES), pc.utf8_length(texts)
    )
    bin_indices += _build_char_class_table().take(
        code_points("".join(texts.to_pylist()))
    )
    histogram = np.bincount(
        bin_indices, minlength=len(texts) * len(_CHAR_CLASSES)
    ).reshape(len(texts), -1)
    counts = {
        f"n_{name}": values
        for name, values in zip(_CHAR_CLASSES, histogram.T, strict=True)
    }
    counts["word_chars"] = histogram.sum(axis=1) - counts["n_space"]
    counts["n_letters"] = counts["n_lower"] + counts["n_upper"]
    return counts


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    doc_indices = word_lists.value_parent_indices().to_numpy()[is_word]
    word_ids = _factorize_pairs(
        doc_indices,
        word_lists.flatten().dictionary_encode().indices.to_numpy()[is_word],
    )

    # Build n-gram ids by prefix doubling: two n-grams are equal if both their halves are. Word ids
    # are scoped to a document, so an n-gram that crosses a document boundary never matches another.
    ngram_ids, ngram_size = word_ids, 1
    while ngram_size < REPEAT_WINDOW:
        step = min(ngram_size, REPEAT_WINDOW - ngram_size)
        ngram_ids = _factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        ngram_size = ngram_size + step
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True

    is_first_occurrence = np.diff(np.maximum.accumulate(word_ids), prepend=-1) > 0
    doc_indices_by_metric = {
        "n_words": doc_indices,
        "n_repeat_words": doc_indices[in_repeated_ngram],
        "n_distinct_words": doc_indices[is_first_occurrence],
        "n_stutters": doc_indices[1:][word_ids[1:] == word_ids[:-1]],
    }
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in doc_indices_by_metric.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = np.zeros((2, len(texts)), np.int64)
    for doc_index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts[:, doc_index] = len(lines), len(lines) - len(set(lines))
    return {"n_lines": counts[0], "n_dup_lines": counts[1]}


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based id, in order of first occurrence."""
    packed_pairs = first.astype(np.int64) << 32 | second
    return pa.array(packed_pairs).dictionary_encode().indices.to_numpy()


@cache
def _build_char_class_table() -> np.ndarray:
    chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    selectors_by_class = {
        "space": code_points(" \t\n\v\f\r"),
        "lower": np.strings.isalpha(chars),
        "upper": np.strings.isalpha(chars) & np.strings.isupper(chars),
        "digits": np.strings.isdigit(chars),
        "symbols": code_points(SYMBOLS),
        "stops": code_points(".?"),
        "exclamations": code_points("!"),
    }
    table = np.zeros(len(chars), np.uint8)
    for name, selector in selectors_by_class.items():
        table[selector] = _CHAR_CLASSES.index(name)
    return table

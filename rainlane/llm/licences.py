"""Detect licence notices with a positional index of rare words, using only Spark SQL.

Each text is reduced to the words in the licence vocabulary, preserving their positions. The rarest
words of each template, by corpus-wide inverse document frequency (IDF), are used as anchors. Anchor
words in a text are joined to the template postings, and each hit implies a start position for its
template. Where enough hits agree on a start position, the template's key phrases are verified.
"""

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.names import column, sql_array, sql_double, sql_text
from rainlane.llm.licence_templates import STANDARD_TEMPLATES, LicenceTemplate
from rainlane.sources.workspace import stage

# After lower-casing A-Z, a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_LOWER_CASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenceScanConfig:
    """Settings that control how closely a text must match a template.

    Up to ``anchors`` of a template's rarest words are indexed. Key phrases may be up to ``slack``
    words from their expected position. A match must contain at least a ``min_score`` fraction of
    the template's words, weighted by IDF.
    """

    anchors: int = 4
    slack: int = 8
    min_score: float = 0.6


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = STANDARD_TEMPLATES,
    config: LicenceScanConfig = LicenceScanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words`` and licence ``matches`` of every row, dropping other columns.

    A match is ``(word, label, template, score)``, where ``word`` is the zero-based position of the
    template's first key phrase. Matches are sorted and may overlap. Only A-Z is case-folded. A
    null or empty text has no words and an empty list. Texts are read once and never shuffled.
    """
    spark = docs.sparkSession
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    if not vocabulary:
        raise ValueError("The templates hold no word")

    lowercased = F.translate(
        column(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(WORD_PATTERN), 0
    )
    index = stage(
        docs.select(column(id_column).alias("id"), words.alias("words")).selectExpr(
            "monotonically_increasing_id() AS row",
            "id",
            "bigint(size(words)) AS n_words",
            f"transform(words, w -> IF(w IN ({', '.join(map(sql_text, vocabulary))}), w, NULL))"
            " AS words",
        )
    )

    idf = _compute_idf(index, vocabulary)
    compiled = [
        _CompiledTemplate(template, idf, config.anchors) for template in templates
    ]
    candidates = _find_candidate_matches(index, compiled, config.slack)
    templates_df = _create_literal_df(
        spark, (t.as_sql(i) for i, t in enumerate(compiled))
    )
    matches = (
        _verify_candidates(candidates.join(F.broadcast(templates_df), "number"), config)
        .groupBy("row", "word", "label", "template")
        .agg(F.max("score").alias("score"))
        .groupBy("row")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(word, label, template, score))) AS matches"
            )
        )
    )
    return index.join(matches, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("matches", F.array()).alias("matches"),
    )


class _CompiledTemplate:
    """A tokenized template with its IDF weights and the offsets of its key phrases and anchors."""

    def __init__(
        self, template: LicenceTemplate, idf: Mapping[str, float], n_anchors: int
    ):
        self.template = template
        self.words = _tokenize(template.text)
        self.weights = [idf[word] for word in self.words]
        self.phrases = [
            self._placed(_tokenize(key))
            for key in template.key_phrases or [template.text]
        ]

        # Every match contains the first key phrase, so two anchors inside it always agree on the
        # start position. Indexing words more common than those two would only add candidates.
        offset, phrase = self.phrases[0]
        required = self._rarest(range(offset, offset + len(phrase)), 2)
        self.votes_needed = len(required)
        eligible = [
            pos for pos, w in enumerate(self.weights) if w >= self.weights[required[-1]]
        ]
        self.anchors = sorted({*required, *self._rarest(eligible, n_anchors)})

    def as_sql(self, template_id: int) -> str:
        """Return the SQL field list for this template's row in a literal table."""
        phrases = (
            f"struct({i} AS at, {sql_array(words)} AS words)"
            for i, words in self.phrases
        )
        return f"""
            {template_id} AS number,
            {sql_text(self.template.name)} AS template,
            {sql_text(self.template.label)} AS label,
            {self.votes_needed} AS votes_needed,
            {sql_array(self.words)} AS expected,
            array({", ".join(map(sql_double, self.weights))}) AS weights,
            array({", ".join(phrases)}) AS phrases"""

    def _rarest(self, offsets: Iterable[int], n: int) -> list[int]:
        return sorted(offsets, key=lambda offset: -self.weights[offset])[:n]

    def _placed(self, phrase: list[str]) -> tuple[int, list[str]]:
        for offset in range(len(self.words)):
            if phrase and self.words[offset : offset + len(phrase)] == phrase:
                return offset, phrase
        raise ValueError(
            f"{self.template.name} lacks its key phrase {' '.join(phrase)!r}"
        )


def _compute_idf(index: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, adding an empty-string sentinel to count the documents."""
    distinct_words = F.explode(F.array_union("words", F.array(F.lit("")))).alias("word")
    doc_freqs = dict(index.select(distinct_words).groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _find_candidate_matches(
    index: DataFrame, compiled: Sequence[_CompiledTemplate], slack: int
) -> DataFrame:
    """Count anchor ``votes`` per text, template and implied ``start`` position.

    Each row also includes the surrounding window of words, which begins at position ``base``.
    """
    entries = [
        (template.words[offset], template_id, offset)
        for template_id, template in enumerate(compiled)
        for offset in template.anchors
    ]
    postings = _create_literal_df(
        index.sparkSession,
        (
            f"{sql_text(word)} AS anchor, {i} AS number, {pos} AS offset"
            for word, i, pos in entries
        ),
    )
    anchors = ", ".join(map(sql_text, sorted({word for word, _, _ in entries})))
    radius = max(len(template.words) for template in compiled) + slack
    positions = (
        f"array_compact(transform(words, (w, at) -> IF(w IN ({anchors}), at, NULL)))"
    )
    anchor_hit = f"""struct(
        at AS at, words[at] AS anchor, greatest(at - {radius}, 0) AS base,
        slice(words, greatest(at - {radius}, 0) + 1, {2 * radius}) AS nearby)"""
    window_start = f"greatest(start - {slack}, 0)"
    return (
        index.selectExpr("row", f"inline(transform({positions}, at -> {anchor_hit}))")
        .join(F.broadcast(postings), "anchor")
        .selectExpr("*", "at - offset AS start")
        .selectExpr(
            "row",
            "number",
            "start",
            f"{window_start} AS base",
            f"slice(nearby, {window_start} - base + 1, start + {radius} - {window_start}) AS nearby",
        )
        .groupBy("row", "number", "start", "base", "nearby")
        .agg(F.count("*").alias("votes"))
    )


def _verify_candidates(candidates: DataFrame, config: LicenceScanConfig) -> DataFrame:
    """Add ``score`` and keep candidates that contain all key phrases and reach ``min_score``."""
    shifts = F.lit(sorted(range(-config.slack, config.slack + 1), key=abs))

    def locate_phrase(phrase: Column) -> Column:
        def matches_at(pos: Column) -> Column:
            actual = F.slice(
                "nearby", F.greatest(pos, F.lit(0)) + 1, F.size(phrase["words"])
            )
            return (pos >= 0) & (actual == phrase["words"])

        expected_pos = F.col("start") + phrase["at"] - F.col("base")
        positions = F.filter(
            F.transform(shifts, lambda shift: expected_pos + shift), matches_at
        )
        return F.col("base") + F.get(positions, 0)

    span = f"slice(nearby, 1, start + size(expected) + {config.slack} - base)"
    matched = f"zip_with(expected, weights, (w, idf) -> IF(array_contains({span}, w), idf, 0))"
    sum_sql = "aggregate({}, double(0), (sum, idf) -> sum + idf)".format
    return (
        candidates.filter("votes >= votes_needed")
        .withColumn("places", F.transform("phrases", locate_phrase))
        .filter("forall(places, place -> place IS NOT NULL)")
        .selectExpr(
            "*",
            "bigint(places[0]) AS word",
            f"{sum_sql(matched)} / {sum_sql('weights')} AS score",
        )
        .filter(F.col("score") >= config.min_score)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE_TABLE))


def _create_literal_df(spark: SparkSession, rows: Iterable[str]) -> DataFrame:
    structs = ", ".join(f"struct({fields})" for fields in rows)
    return spark.range(1, numPartitions=1).selectExpr(f"inline(array({structs}))")

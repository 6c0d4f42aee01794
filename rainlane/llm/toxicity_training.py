"""Train a toxicity lexicon and its scoring weights from labelled texts in any language."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.arrays import sigmoid
from rainlane.llm.labels import sample_labelled_rows
from rainlane.llm.lexicon import MAX_TERM_CHARS, Lexicon, Term, normalize_word
from rainlane.llm.toxicity import (
    DEFAULT_WEIGHTS,
    BATCH_BYTES,
    ContextConfig,
    ToxicityModel,
    iter_normalized_words,
    pretokenize,
)
from rainlane.llm.workers import chunked_udf, iter_chunk_slices, prepare_workers
from rainlane.runtime import run_together
from rainlane.sources.workspace import stage

# Common English insults that seed the lexicon, even when there are too few labels to learn them.
COMMON_INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dimwit",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "scum",
    "scumbag",
    "stupid",
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Size limits for the training sample and the model, and thresholds for term selection.

    A word becomes a term if at least ``min_precision`` of the texts containing it are toxic and
    the association is significant given the vocabulary size. A stem with a length in
    ``stem_chars`` must also be a prefix of at least ``min_forms`` distinct words in toxic texts.
    ``edit_lengths`` gives the minimum term lengths that allow an edit distance of one and two.
    """

    max_rows: int = 50_000
    max_terms: int = 2_000
    max_innocent: int = 100_000
    min_precision: float = 0.75
    stem_chars: range = range(4, 11)
    min_forms: int = 3
    edit_lengths: tuple[int, int] = (5, 9)
    seed_terms: Sequence[str] = COMMON_INSULTS
    context: ContextConfig = ContextConfig()

    def word_term(self, word: str, weight: float) -> Term:
        """Build a whole-word term whose maximum edit distance depends on its length."""
        return Term(
            word, weight, sum(len(word) >= length for length in self.edit_lengths)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on the texts of at most ``max_rows`` ``(doc_id, label)`` rows.

    Texts are deduplicated so that ordinary words in a repeated toxic text do not become terms.

    A lexicon overfits its training texts, so the scoring weights are fitted on a held-out third
    of the sample, using a lexicon trained on the rest. The final lexicon is trained on the full
    sample. Without labels, the model uses the seed terms and the default weights.
    """
    spark = docs.sparkSession
    texts = docs.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    ).dropna()
    sample = stage(
        sample_labelled_rows(texts, labels, config.max_rows)
        .groupBy(_near_duplicate_key(F.col("text")), "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .withColumn("kept_back", F.pmod(F.xxhash64("text"), F.lit(3)) == 0)
    )
    doc_freqs = stage(_compute_document_frequencies(sample))

    def fit_weights() -> np.ndarray:
        train_freqs = doc_freqs.selectExpr(
            "word", "toxic - kept_toxic AS toxic", "clean - kept_clean AS clean"
        )
        broadcast_model = spark.sparkContext.broadcast(
            _fit_lexicon(train_freqs.filter("toxic + clean > 0"), config)
        )

        def toxicity_features(texts: pa.Array) -> list:
            return [result["features"] for result in broadcast_model.value.judge(texts)]

        features_udf = chunked_udf(
            spark, toxicity_features, pa.list_(pa.float64()), BATCH_BYTES
        )
        holdout = sample.filter("kept_back").select(
            features_udf("text").alias("features"), "label"
        )
        counts = holdout.groupBy("features", "label").count()
        return _fit_logistic(
            counts.orderBy(F.desc("count"), *holdout.columns).take(config.max_rows)
        )

    weights, model = run_together(
        spark, fit_weights, lambda: _fit_lexicon(doc_freqs, config)
    )
    return ToxicityModel(model.lexicon, model.innocent, weights, config.context)


def _near_duplicate_key(text: Column) -> Column:
    """Build a MinHash-style key shared by identical texts and most near-duplicates.

    The key is derived from the two smallest hashes of the text's long words.
    """
    long_words = F.filter(F.split(text, " "), lambda word: F.octet_length(word) >= 10)
    hashes = F.sort_array(
        F.array_distinct(F.transform(long_words, lambda word: F.xxhash64(word)))
    )
    return F.xxhash64(F.slice(F.array_append(hashes, F.xxhash64(text)), 1, 2))


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count clean and toxic texts per normalized ``word``, overall and in the holdout set."""
    prepare_workers(sample.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                pc.binary_length(batch["text"]), 2 * BATCH_BYTES
            ):
                yield _count_word_documents(batch[chunk])

    count_columns = ("clean", "toxic", "kept_clean", "kept_toxic")
    return (
        sample.mapInArrow(
            count_words,
            "word string, " + ", ".join(f"{n} bigint" for n in count_columns),
        )
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def _count_word_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens, token_ids, text_indices = pretokenize(batch["text"])
    packed_pairs = np.sort(text_indices << 32 | token_ids)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    text_indices, token_ids = packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
    toxic, held_out = (
        np.asarray(batch[name]).astype(bool)[text_indices]
        for name in ("label", "kept_back")
    )
    masks = {
        "clean": ~toxic,
        "toxic": toxic,
        "kept_clean": held_out & ~toxic,
        "kept_toxic": held_out & toxic,
    }

    indexed_words = list(iter_normalized_words(tokens))
    word_token_ids = np.array([index for index, _ in indexed_words], np.int64)
    counts = {
        name: np.bincount(token_ids[mask], minlength=len(tokens))[word_token_ids]
        for name, mask in masks.items()
    }
    return pa.record_batch(
        {"word": pa.array([word for _, word in indexed_words], pa.string()), **counts}
    )


def _fit_lexicon(doc_freqs: DataFrame, config: ToxicityTrainingConfig) -> ToxicityModel:
    """Fit the lexicon and an allowlist of words that match it but occur mostly in clean texts."""
    spark = doc_freqs.sparkSession
    seeds = [config.word_term(normalize_word(word), 1.0) for word in config.seed_terms]
    lexicon = Lexicon([*_select_predictive_terms(doc_freqs, config), *seeds])
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def resembles_term(words: pa.Array) -> list[bool]:
        words = words.to_pylist()
        return list(map(broadcast_lexicon.value.match(words).__contains__, words))

    match_udf = chunked_udf(spark, resembles_term, pa.bool_())
    false_positives = doc_freqs.filter("clean >= toxic").filter(match_udf("word"))
    allowlist = (
        false_positives.orderBy(F.desc("clean"), "word")
        .select("word")
        .take(config.max_innocent)
    )
    return ToxicityModel(
        lexicon, [row.word for row in allowlist], context=config.context
    )


def _select_predictive_terms(
    doc_freqs: DataFrame, config: ToxicityTrainingConfig
) -> list[Term]:
    n_words, n_toxic, n_clean = doc_freqs.selectExpr(
        "count(1)", "sum(toxic)", "sum(clean)"
    ).first()
    if not n_toxic or not n_clean:
        return []
    base_rate = n_toxic / (n_toxic + n_clean)
    stem_lengths = F.filter(
        F.lit([0, *config.stem_chars]), lambda n: n < F.length("word")
    )
    total = F.col("toxic") + F.col("clean")

    def log_likelihood_ratio(name: str, rate: float) -> Column:
        return F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / total / rate)
        ).otherwise(0)

    top_terms = (
        doc_freqs.filter(F.length("word").between(2, MAX_TERM_CHARS))
        .select("*", F.explode(stem_lengths).alias("n"))
        .groupBy(
            F.expr("IF(n = 0, word, left(word, n)) AS text"), F.expr("n > 0 AS is_stem")
        )
        .agg(
            *map(
                F.expr,
                ["sum(toxic) toxic", "sum(clean) clean", "count_if(toxic > 0) forms"],
            )
        )
        .filter(f"NOT is_stem OR forms >= {config.min_forms}")
        .filter(F.col("toxic") / total >= max(config.min_precision, base_rate))
        .withColumn(
            "evidence",
            log_likelihood_ratio("toxic", base_rate)
            + log_likelihood_ratio("clean", 1 - base_rate),
        )
        .filter(F.col("evidence") >= math.log(n_words))
        .orderBy(F.desc("evidence"), "text", "is_stem")
        .select("text", F.col("toxic") / (total + 1), "is_stem")
        .take(config.max_terms)
    )
    return [
        Term(text, weight, is_stem=True) if is_stem else config.word_term(text, weight)
        for text, weight, is_stem in top_terms
    ]


def _fit_logistic(examples: Sequence[tuple[list[float], int, int]]) -> np.ndarray:
    """Fit logistic regression weights to ``(features, label, count)`` rows.

    Returns the MAP estimate under a unit-variance normal prior centred on ``DEFAULT_WEIGHTS``.
    """
    prior = np.array(DEFAULT_WEIGHTS)
    if not examples:
        return prior
    features, labels, counts = map(np.array, zip(*examples, strict=True))

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + np.sum((weights - prior) ** 2) / 2

    # The loss is strictly convex, so Newton's method with backtracking line search converges.
    weights, step = prior, np.ones_like(prior)
    while np.abs(step).max() > 1e-6:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + weights - prior
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights

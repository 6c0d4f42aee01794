"""Queries that run each text operator on a corpus directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.llm.decontamination import find_contamination
from rainlane.llm.labels import is_held_out, training_labels
from rainlane.llm.licence_templates import BASE_PHRASES
from rainlane.llm.licences import scan_licences
from rainlane.llm.line_dedup import dedupe_lines
from rainlane.llm.pieces import encode_pieces
from rainlane.llm.quality_classifier import fit_discriminant, score_quality
from rainlane.llm.quality_rules import apply_quality_rules, fit_quality_trees
from rainlane.llm.simhash import simhash_groups
from rainlane.llm.text_statistics import text_statistics
from rainlane.llm.token_store import read_tokens, write_tokens
from rainlane.llm.tokenizing import tokenizer_path
from rainlane.llm.toxicity import score_toxicity
from rainlane.llm.toxicity_training import fit_toxicity
from rainlane.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from rainlane.runtime import repartition_small_scan
from rainlane.sources.catalog import table_path
from rainlane.sources.workspace import scratch_folder, stage

BYTE_PAIR_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licences and highest match score."""
    base_template_names = [template.name for template in BASE_PHRASES]

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{matches_column}.label")), ","
        )

    return (
        scan_licences(read_corpus_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter(
                "matches", lambda match: match["template"].isin(base_template_names)
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and verdict, using the models if no rule matches."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and min edit distance."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark_df
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "sort_array(array_distinct(leaks.item_id)) AS item_ids",
        "array_min(leaks.edits) AS fewest_edits",
        "array_min(leaks.start) AS first_char",
        "array_max(leaks.end) AS end_char",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(docs, _read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        *_prediction_columns(0.5), F.size("hits").cast("bigint").alias("n_hits")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    store_path = scratch_folder(spark, "token-store")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_tokens(docs, store_path, tokenizer_path(BYTE_PAIR_MODEL), END_ID)
    return read_tokens(spark, store_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are near-duplicates of an earlier line in the corpus."""
    return dedupe_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "bigint(n_lines) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a subword segmentation per document and check that it decodes to the original text."""
    return piece_round_trip(_read_documents(spark, data_dir))


def piece_round_trip(docs: DataFrame) -> DataFrame:
    """Encode documents and return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text.
    """
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), verify=True).selectExpr(
        "doc_id", "piece_ids", "bigint(size(piece_ids)) AS n_pieces", "round_trip"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its threshold and boosted-tree filter results."""
    stats_df = _compute_text_statistics(spark, data_dir)
    model = fit_quality_trees(
        stats_df, _read_training_labels(spark, data_dir, "quality")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = apply_quality_rules(stats_df, model)
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a discriminant model.

    Held-out labels are excluded from training.
    """
    stats_df = _compute_text_statistics(spark, data_dir)
    model = fit_discriminant(
        stats_df, _read_training_labels(spark, data_dir, "quality")
    )
    return score_quality(stats_df, model).select(*_prediction_columns(0.3))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return training_labels(read_corpus_table(spark, data_dir, "labels"), label_column)


def _compute_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize text statistics once, for reuse in training and scoring."""
    return stage(text_statistics(_read_documents(spark, data_dir)).drop("text"))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), F.col("score"), predicted]

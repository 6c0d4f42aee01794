"""Training data pipeline: filter, deduplicate and encode raw documents as sampled token ids.

``data_dir`` contains the tables described in ``rainlane.llm.queries``. Every stage except the
last preserves the columns of its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.llm.decontamination import drop_contaminated
from rainlane.llm.labels import training_labels
from rainlane.llm.line_dedup import dedupe_lines
from rainlane.llm.queries import piece_round_trip, read_corpus_table
from rainlane.llm.simhash import drop_near_duplicates
from rainlane.llm.toxicity import drop_toxic
from rainlane.llm.toxicity_training import fit_toxicity
from rainlane.runtime import repartition_small_scan
from rainlane.sources.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and drop the documents it flags."""
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents whose lines are all removed."""
    deduped_df = dedupe_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    filtered_df = deduped_df.filter("n_lines = 0 OR size(removed_lines) < n_lines")
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample SentencePiece ids for each document and check that they decode back to its text."""
    return piece_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, repartition_small_scan(docs), data_dir))
    return docs

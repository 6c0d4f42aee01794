"""Split labels into training and held-out sets, and join them to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column

NUM_FOLDS = 5

# Sampled ids and labels are broadcast, at 16 bytes per row.
MAX_SAMPLE_ROWS = 2_000_000


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return true if the id string's CRC-32 is divisible by 5 (20% of ids); null for a null id."""
    return F.crc32(column(id_column).cast("string").cast("binary")) % NUM_FOLDS == 0


def training_labels(
    labels: DataFrame, label_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return one ``(doc_id, label)`` row for each labelled id that is not held out.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels resolve to 1.
    """
    return (
        labels.select(
            column(id_column).alias("doc_id"),
            column(label_column).cast("int").alias("label"),
        )
        .filter(~is_held_out() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows of ``df`` for at most ``max_rows`` labelled ids, with their ``label``.

    Ids are sampled by hash, so the result does not depend on input order or partitioning.
    """
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"A training sample holds 1 to {MAX_SAMPLE_ROWS} rows")
    ordered_labels = labels.select("doc_id", "label").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    return df.join(F.broadcast(ordered_labels.limit(max_rows)), "doc_id")

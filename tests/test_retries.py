"""Tests that results are unchanged when tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rainlane.functions.randomness import RowRandomizer
from rainlane.operators.joins import salted_join
from rainlane.operators.quantiles import exact_quantiles
from rainlane.operators.sampling import assign_random_ids
from rainlane.sources.snapshots import SnapshotTable
from rainlane.sources.workspace import scratch_folder, stage
from tests.support import assert_same_rows, collect_rows


def inject_task_failures(df):
    """Return the same rows, but fail each odd partition's first attempt after it emits them."""

    def yield_then_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise RuntimeError("task lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def joined(df):
    right_df = df.sparkSession.range(6).selectExpr("id % 3 AS k", "id AS partner")
    return salted_join(df, right_df.hint("merge"), ["k"], rows_per_task=50)


def stored(df):
    spark = df.sparkSession
    table = SnapshotTable(spark, scratch_folder(spark, "test"), df.schema, F.col("k"))
    table.commit(df)
    return table.read()


def medians(df):
    return exact_quantiles(df, ["id"], {"median": 0.5}, ["k"])


def renumbered(df):
    return assign_random_ids(df, RowRandomizer(["id"]), "number")


@pytest.mark.parametrize("operator", [stage, joined, stored, medians, renumbered])
def test_task_retries_do_not_change_results(spark, operator):
    df = spark.range(600, numPartitions=4).withColumn("k", F.col("id") % 3)
    assert_same_rows(operator(inject_task_failures(df)), collect_rows(operator(df)))

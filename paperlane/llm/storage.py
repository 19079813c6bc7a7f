"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paperlane.session import checkpoint_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


#: Lets Spark delete a query's shuffle files as soon as it ends, not when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps then neither repeat the work nor depend on executors that may
    be lost, and what was shuffled to make the table takes no more room.
    """
    spark = df.sparkSession
    path, before = shared_folder(spark, name), spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

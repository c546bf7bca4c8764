"""Input tables, and results that are kept between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracefold import session as sessions


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; the session gets the settings the operators rely on first."""
    sessions.prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, under the shared state folder."""
    return sessions.run_folder(spark, name)


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps use to the shared state folder, and read it back.

    A lost executor then costs no more than the current step.
    """
    folder = new_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)

"""Intermediate tables in the shared folder that the session names.

A written table cuts the lineage: when an executor is lost, later steps read the
files again instead of repeating the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, and read from there."""
    spark = df.sparkSession
    path = run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

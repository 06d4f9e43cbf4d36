"""Intermediate tables in the cluster's shared folder.

A written table cuts lineage: tasks that an executor loss repeats read the table again
instead of recomputing everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from netvigil.session import output_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder below the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = output_path(spark, "intermediate", name, unique=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `df` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name

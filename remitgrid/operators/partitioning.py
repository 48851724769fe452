"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over the cluster when its scan yields too few partitions.

    Raw feeds sometimes arrive as a few large files (or one row group), which
    Spark reads in as many tasks; per-row work such as title-casing and JSON
    parsing would then run on a few cores. Below the default parallelism the rows
    are redistributed round-robin; a feed already split into many files is left
    as it is, so no shuffle is added at scale.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the layout to the planner.
        return df
    return df.repartition(target) if current < target else df

"""Repartition small inputs so that expensive parsing uses every core.

Large tables already have more input splits than there are cores and are left unchanged.
"""

from pyspark.sql import DataFrame


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether `df` has fewer partitions than there are cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a batch or streaming DataFrame evenly into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` to one partition per core if it is underpartitioned."""
    return repartition_to_cores(df) if is_underpartitioned(df) else df

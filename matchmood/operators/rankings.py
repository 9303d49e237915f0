"""Exact top-k per group without funnelling a group into one task.

Stage one ranks inside (group, salt) slices, where the salt is a hash of the
row's tie-break key, and keeps k rows per slice; stage two ranks the at most
``k x salts`` survivors of each group.  Both stages are exact because every
row of the global top k is also in the top k of its slice.  A hot group is
spread over ``salts`` tasks in stage one, and stage two sees a bounded number
of rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_cols: list[str], salts: int = DEFAULT_SALTS, rank_col: str = "rank") -> DataFrame:
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    sliced = df.withColumn("__salt", salt)
    first = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    survivors = (sliced.withColumn("__r", F.row_number().over(first))
                 .where(F.col("__r") <= k).drop("__r", "__salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))

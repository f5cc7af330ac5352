"""Intermediate tables in the cluster's shared folder, and small filters made from large key sets."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmgraph.plans.workspace import shared_dir

#: Bits of a key filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26
_MAP_BITS = 8 * 4096


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder path below the shared folder, removed when the application ends."""
    path = f"{shared_dir(spark)}/corpus/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows starts from the stored rows: a lost executor repeats no
    earlier stage, and Spark knows the table's size when it picks a join.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap that has a bit for every 64-bit key of a table (null keys have none).

    Keys have to be hashes: numbers that differ in their upper bits only share a bit.

    It is ``FILTER_BITS`` long however many keys there are; a crowded filter
    only lets more rows through, so an exact join has to follow.
    """
    position = F.pmod(F.col(column), F.lit(FILTER_BITS))
    maps = (
        keys.where(F.col(column).isNotNull())
        .select(position.alias("p"))
        .groupBy(F.expr(f"p div {_MAP_BITS}").alias("at"))
        .agg(F.expr(f"bitmap_construct_agg(p % {_MAP_BITS})").alias("bits"))
        .collect()  # at most FILTER_BITS / _MAP_BITS rows of 4 kB
    )
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in maps:
        bits[row["at"] * 4096 : (row["at"] + 1) * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit keys may be in the filter; no key of the table is missed."""
    at = keys.astype(np.uint64) & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def lower_ascii(text: Column) -> Column:
    """A-Z as a-z, every other character as it is."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower())
    )

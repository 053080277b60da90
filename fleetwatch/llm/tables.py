"""Tables that a job writes for itself while it runs.

An operator that reads an intermediate result more than once writes it under the session's shared
checkpoint folder and reads it back. That cuts the lineage, survives lost executors, and lets Spark
plan the next join from the table's real size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.session import input_bytes, scratch_path

#: Largest table, in bytes of compressed Parquet, that is sent whole to every executor.
BROADCAST_BYTES = 8 << 20

#: Bits of a filter on hashes, 8 MB in all, and of the parts it is put together from.
FILTER_BITS, PART_BITS = 26, 20


class Scratch:
    """Tables of one run. ``drop`` removes a table once everything that reads it has been written."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.label = label
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, self.label)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = path
        return saved

    def small(self, saved: DataFrame) -> DataFrame:
        """The table, marked for broadcast if its files are within ``BROADCAST_BYTES``."""
        fits = input_bytes(self.spark, self._paths[id(saved)]) <= BROADCAST_BYTES
        return F.broadcast(saved) if fits else saved

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote."""
        for table in tables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(table)))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_rows(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joins on ``id`` and ``content``, where rows without an id match each other."""
    named = right.withColumnsRenamed({"id": "_id", "content": "_content"})
    return left.join(named, F.col("id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), how).drop("_id", "_content")


def matched(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str, how: str) -> DataFrame:
    """Joins whole documents, as one column ``doc``, to rows that name them by ``id`` and ``content``.

    ``content`` is the hash of the text, which tells rows apart that share an id. Keeping a document
    in one column keeps its own columns from clashing with those of ``rows``.
    """
    whole = docs.select(F.struct("*").alias("doc"))
    content = F.xxhash64(F.coalesce(F.col(f"doc.{text_col}"), F.lit("")))
    return whole.join(rows, F.col(f"doc.{id_col}").eqNullSafe(F.col("id")) & (content == F.col("content")), how)


def hash_filter(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test for whether a 64-bit hash is among those in the only column of ``hashes``; it lets a few others pass.

    Put before a join it spares most rows without a partner the shuffle. Its size is fixed, so a very long
    list only lets more rows pass.
    """
    bit = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - FILTER_BITS)
    places = hashes.select(F.shiftright(bit, PART_BITS).alias("part"), bit.bitwiseAND((1 << PART_BITS) - 1).alias("place")).distinct()

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << PART_BITS, bool)
        bits[rows["place"]] = True
        return pd.DataFrame({"part": rows["part"][:1], "bits": [np.packbits(bits).tobytes()]})

    field = np.zeros((1 << (FILTER_BITS - PART_BITS), 1 << (PART_BITS - 3)), np.uint8)
    for row in places.groupBy("part").applyInPandas(packed, "part long, bits binary").toLocalIterator():
        field[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(field.reshape(-1))

    def listed(values: pd.Series) -> pd.Series:
        bits = values.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return pd.Series((shared.value[bits >> np.uint64(3)] >> (7 - (bits & np.uint64(7)).astype(np.uint8))) & 1 == 1)

    return F.pandas_udf(listed, "boolean")

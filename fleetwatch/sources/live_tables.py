"""Parquet tables that a stream goes on appending to while other jobs rewrite them.

A live table is a folder of *parts*, one per micro-batch, named ``part=<first>-<last>-<revision>`` after the
micro-batches they hold. A part is written aside and appears by one rename, so readers see all of it or
nothing, and a micro-batch that is run again after a failure finds its part and adds nothing. A rewritten
part covers the micro-batches of the parts it replaces under a higher revision: from the moment it appears,
:func:`read_parts` reads it in their place, and a rewrite that is stopped before leaves the table as it was.

Replaced parts are moved to ``_replaced`` in the table's folder, where Spark's own readers don't look either.
They are never deleted here: remove that folder by the means of your storage once no query reads it.
Run one rewrite of a table at a time. The stream may go on meanwhile.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME = re.compile(r"part=(\d+)-(\d+)-(\d+)")
REPLACED = "_replaced"
#: Glob of the parts as the stream wrote them, for streams that follow the table.
AS_WRITTEN = "part=*-0"
#: A part of this size is not merged with others again.
LARGE_PART_BYTES = 4 << 30
FILE_BYTES = 128 << 20


class Part(NamedTuple):
    """The rows of micro-batches ``first`` to ``last``."""

    first: int
    last: int
    revision: int = 0

    @property
    def name(self) -> str:
        return f"part={self.first:012d}-{self.last:012d}-{self.revision}"

    def replaces(self, other: Part) -> bool:
        return self.revision > other.revision and self.first <= other.first and other.last <= self.last


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    path, system = _file_system(spark, folder)
    return [status.getPath().getName() for status in system.listStatus(path)] if system.exists(path) else []


def _rename(spark: SparkSession, source: str, target: str) -> None:
    old, system = _file_system(spark, source)
    new, _ = _file_system(spark, target)
    system.mkdirs(new.getParent())
    if system.exists(new) or not system.rename(old, new):
        raise FileExistsError(f"{source} can't become {target}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder a new place, where it appears as a whole."""
    _rename(spark, source, target)


def _all_parts(spark: SparkSession, table: str) -> list[Part]:
    return sorted(Part(*map(int, found.groups())) for name in _names(spark, table) if (found := NAME.fullmatch(name)))


def _current(parts: Iterable[Part]) -> list[Part]:
    return [part for part in parts if not any(other.replaces(part) for other in parts)]


def current_parts(spark: SparkSession, table: str) -> list[Part]:
    """The parts that make up the table, in the order of their micro-batches."""
    return _current(_all_parts(spark, table))


def is_live(spark: SparkSession, folder: str) -> bool:
    return hasattr(spark, "_jvm") and bool(_all_parts(spark, folder))


def read_parts(spark: SparkSession, table: str, schema: T.StructType | str | None = None, fmt: str = "parquet", parts: list[Part] | None = None) -> DataFrame:
    """The rows of the table, or of some of its parts."""
    chosen = current_parts(spark, table) if parts is None else parts
    reader = spark.read.format(fmt) if schema is None else spark.read.format(fmt).schema(schema)
    return reader.load([f"{table}/{part.name}" for part in chosen])


def read_batch(spark: SparkSession, table: str, batch_id: int, schema: T.StructType | str) -> DataFrame:
    """The rows of a micro-batch just appended."""
    return read_parts(spark, table, schema, parts=[Part(batch_id, batch_id)])


def read_folders(spark: SparkSession, table: str, names: set[str], schema: T.StructType | str) -> DataFrame:
    """The rows in those of the named subfolders that exist. Only these are listed, however many there are."""
    there = [f"{table}/{name}" for name in names & set(_names(spark, table))]
    return spark.read.schema(schema).parquet(*there) if there else spark.createDataFrame([], schema)


def _publish(rows: DataFrame, table: str, part: Part, fmt: str) -> None:
    aside = f"{table}/_writing-{uuid.uuid4().hex}"
    rows.write.format(fmt).save(aside)
    _rename(rows.sparkSession, aside, f"{table}/{part.name}")


def append_batch(rows: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Append the rows of a micro-batch, unless the table holds that micro-batch already."""
    if not any(part.first <= batch_id <= part.last for part in current_parts(rows.sparkSession, table)):
        _publish(rows, table, Part(batch_id, batch_id), fmt)


def add_part(rows: DataFrame, table: str) -> None:
    """Append rows to a table that batch jobs feed and no stream appends to."""
    now = time.time_ns()
    _publish(rows, table, Part(now, now), "parquet")


def _replace(spark: SparkSession, table: str, old: list[Part], rows: DataFrame) -> None:
    merged = Part(old[0].first, old[-1].last, max(part.revision for part in old) + 1)
    _publish(rows, table, merged, "parquet")
    set_aside_replaced(spark, table)


def _bytes(spark: SparkSession, table: str, part: Part) -> int:
    path, system = _file_system(spark, f"{table}/{part.name}")
    return system.getContentSummary(path).getLength()


def set_aside_replaced(spark: SparkSession, table: str) -> None:
    """Move replaced parts out of sight of plain Parquet readers; also finishes what a stopped rewrite left."""
    parts = _all_parts(spark, table)
    for part in set(parts) - set(_current(parts)):
        _rename(spark, f"{table}/{part.name}", f"{table}/{REPLACED}/{part.name}")


def compact(spark: SparkSession, table: str, large: int = LARGE_PART_BYTES) -> None:
    """Merge neighbouring parts into one with few files; parts of ``large`` bytes or more stay as they are.

    The cost is that of the parts written since the last run, not that of the table.
    """
    set_aside_replaced(spark, table)
    run: list[Part] = []
    for part in current_parts(spark, table):
        small = _bytes(spark, table, part) < large
        # Only micro-batches without a gap: a merged part stands for all those in its range.
        if small and run and part.first == run[-1].last + 1:
            run.append(part)
            continue
        _merge(spark, table, run)
        run = [part] if small else []
    _merge(spark, table, run)


def _merge(spark: SparkSession, table: str, parts: list[Part]) -> None:
    if len(parts) > 1:
        files = sum(_bytes(spark, table, part) for part in parts) // FILE_BYTES + 1
        _replace(spark, table, parts, read_parts(spark, table, parts=parts).coalesce(files))


def remove_rows(spark: SparkSession, table: str, unwanted: Column | DataFrame) -> None:
    """Rewrite the parts that hold unwanted rows without them; other parts are not touched.

    ``unwanted`` is a condition, or a table of keys: rows that match one in all its columns go.
    """
    set_aside_replaced(spark, table)
    parts = current_parts(spark, table)
    if not parts:
        return
    part_of_row = F.regexp_extract(F.input_file_name(), NAME.pattern, 0)
    touched = {row[0] for row in _split(read_parts(spark, table).withColumn("_part", part_of_row), unwanted)[0].select("_part").distinct().collect()}
    for part in parts:
        if part.name in touched:
            _replace(spark, table, [part], _split(read_parts(spark, table, parts=[part]), unwanted)[1])


def _split(rows: DataFrame, unwanted: Column | DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that go and those that stay."""
    if isinstance(unwanted, DataFrame):
        return rows.join(unwanted, unwanted.columns, "left_semi"), rows.join(unwanted, unwanted.columns, "left_anti")
    goes = F.coalesce(unwanted, F.lit(False))
    return rows.filter(goes), rows.filter(~goes)

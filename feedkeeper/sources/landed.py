"""Checking landed files one by one, so that a bad file doesn't spoil the others.

A table read takes a column that one file lacks as NULL there. Messages of such
a file would be dropped as empty without a word. Here each file's own schema is
compared with the declared one, and a file that differs is left out whole.

For a running stream, :func:`landed_file_names` streams the names of files as
they land, and :func:`open_landed_files` checks and reads those of a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Files whose schemas are read at the same time.
AT_ONCE = 16
#: Spark's columns for whole files, which a stream has to be told.
FILE = "path string, modificationTime timestamp, length long, content binary"
CHECKED = "path string, problem string, column_name string"


def schema_problem(actual: T.StructType, declared: T.StructType) -> tuple[str, str] | None:
    """The first difference: a column that is ``missing``, ``extra`` or of another ``type`` (out of place: ``order``)."""
    got, want = ({f.name: f.dataType for f in s.fields} for s in (actual, declared))
    found = [("missing", c) for c in want if c not in got] + [("extra", c) for c in got if c not in want]
    found += [("type", c) for c in want if c in got and got[c] != want[c]]
    found += [("order", a) for a, b in zip(got, want) if a != b]
    return found[0] if found else None


def file_problems(spark: SparkSession, files: list[str], schema: T.StructType, fmt: str = "parquet"
                  ) -> dict[str, tuple[str, str] | None]:
    """For each file what is wrong with its schema, None if nothing is. Only footers are read, by Spark's tasks."""
    def problem(file: str) -> tuple[str, str] | None:
        return schema_problem(spark.read.format(fmt).load(file).schema, schema)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return dict(zip(files, pool.map(inheritable_thread_target(spark)(problem), files)))


def landed_file_names(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files that land in a folder: one row ``(path)`` each, oldest first. Their content isn't read."""
    reader = spark.readStream.format("binaryFile").schema(FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select("path")


def open_landed_files(files: DataFrame, schema: T.StructType, fmt: str = "parquet",
                      report: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The rows of all ``files`` (column ``path``) that have exactly the declared schema.

    ``report`` gets a row for each file: its ``path``, and for a refused one the
    ``problem`` and the ``column_name`` concerned. The names reach the driver,
    where Spark plans reads from them anyway.
    """
    spark = files.sparkSession
    problems = file_problems(spark, sorted(row["path"] for row in files.select("path").distinct().collect()), schema, fmt)
    if report:
        report(spark.createDataFrame([(file, *(problem or (None, None))) for file, problem in problems.items()], CHECKED))
    accepted = [file for file, problem in problems.items() if problem is None]
    return spark.read.format(fmt).schema(schema).load(accepted) if accepted else spark.createDataFrame([], schema)

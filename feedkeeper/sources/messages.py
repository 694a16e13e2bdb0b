"""Landed queue messages: reading, combining readers, dropping empty messages.

A landed message is one row ``(source, message_id, received_at, value)``:
the reader that took it, the queue's id for that delivery, the arrival time
and the raw bytes. The same reader code serves a batch backfill and a stream.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeeper.sinks.store import list_children
from feedkeeper.sources.landed import FILE, file_problems

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when landed files do not carry the declared message schema."""


def _same_fields(actual: T.StructType, declared: T.StructType) -> bool:
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    return got == want


def check_schema(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType = MESSAGE_SCHEMA) -> None:
    """Refuse landed files if the columns or types of any of them differ from ``schema``; no data is read.

    To leave out such files and read the others, see
    :func:`feedkeeper.sources.landed.open_landed_files`.
    """
    actual = spark.read.format(fmt).load(path).schema
    if not _same_fields(actual, schema):
        raise SchemaMismatch(
            f"landed files at {path} have schema {actual.simpleString()}, "
            f"expected {schema.simpleString()}"
        )
    files = [unquote(file) for file in spark.read.format(fmt).schema(schema).load(path).inputFiles()]
    for file, problem in (file_problems(spark, files, schema, fmt) if len(files) > 1 else {}).items():
        if problem:
            raise SchemaMismatch(f"landed file {file}: column {problem[1]}, {problem[0]}")


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                  max_files_per_trigger: int | None = None,
                  schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Read landed messages with the declared schema, as a table or a stream.

    Values are returned as stored: bytes are never decoded or trimmed and
    repeated rows stay. The schema is enforced, never inferred: files with other
    columns or types are refused. A stream picks up files landed later in later
    micro-batches; ``max_files_per_trigger`` bounds the size of a micro-batch. It
    can start on a folder that is still empty.
    """
    if not streaming or list_children(spark, path):
        check_schema(spark, path, fmt, schema)
    if not streaming:
        return spark.read.format(fmt).schema(schema).load(path)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_message_files(spark: SparkSession, path: str, source: str, streaming: bool = False,
                       max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Messages landed one per file (``binaryFile``), as landed-message rows.

    ``value`` is the file's bytes, ``received_at`` its modification time and
    ``message_id`` its path, which is unique per landed file; ``source`` names
    the reader that landed the folder. Files landed later arrive in later
    micro-batches when streaming.
    """
    if streaming:
        reader = spark.readStream.format("binaryFile").schema(FILE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select(
        F.lit(source).alias("source"),
        F.col("path").alias("message_id"),
        F.col("modificationTime").cast("timestamp").alias("received_at"),
        F.col("content").alias("value"),
    )


def spread_messages(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal messages over the cluster by their id, before parsing.

    Parsing costs far more per message than moving it, and a landing file can
    hold many messages that would be parsed by one task. Copies of a message
    come together, so dropping them afterwards needs no further shuffle.

    The number of parts is fixed, as Spark would otherwise merge parts by their
    bytes into little more than one for each core, and the few left over would
    be parsed while most cores wait. By default it is several for each core, or
    ``spark.sql.shuffle.partitions`` if that is more.
    """
    if not partitions:
        spark = df.sparkSession
        partitions = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(partitions, "message_id")


def union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of several readers' messages, each tagged with its reader name.

    Duplicates within and across readers stay. Each reader is read separately,
    so every input keeps its own scan and pushdown.
    """
    if not sources:
        raise ValueError("union_sources needs at least one source")
    tagged = [
        df.select(F.lit(name).alias("source"), *[c for c in MESSAGE_SCHEMA.fieldNames() if c != "source"])
        for name, df in sources.items()
    ]
    result = tagged[0]
    for df in tagged[1:]:
        result = result.unionByName(df)
    return result


def non_empty(value: Column) -> Column:
    """True for a value of at least one byte (NULL counts as empty)."""
    return F.coalesce(F.octet_length(value) > 0, F.lit(False))


def drop_empty_messages(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop zero-byte (and NULL) messages; they are neither processed nor counted."""
    return df.where(non_empty(F.col(col)))


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per message_id: rows stored under one id are identical copies.

    Because copies are equal in every column, this is a DISTINCT over all
    columns: a hash aggregate with no aggregate buffer and a map-side partial
    step, so copies in the same input split collapse before the shuffle and no
    sort is needed (a ``first(value)`` per id would force a sort aggregate).
    """
    return df.distinct()

"""The streaming load: landed messages in, roster changes and side outputs out.

``ingest_stream`` runs the stateless steps (decode, unwrap, parse, extract,
filter, accept) inside the streaming query itself, planned once. Every
micro-batch then writes its own last writes per key, and
:func:`feedkeeper.streaming.roster.latest_roster` merges them into the roster when
it is read, so a batch costs what its messages cost, however large the roster is.

Sink settings are looked up at the start of every micro-batch, so a change
applies from the next batch on. The folders in use are recorded beside the
checkpoint: changes written to an earlier folder stay part of the roster, and a
batch that runs again after a failure replaces its own outputs, even if the
settings changed in between.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedkeeper.layout import CREW_LAYOUT, FeedLayout
from feedkeeper.operators.atomic import ColumnLimit
from feedkeeper.operators.merge import last_write_wins
from feedkeeper.plans.load import tag_messages
from feedkeeper.plans.stage import accepted_rows
from feedkeeper.sinks.outcomes import dead_letters, outcome_counts
from feedkeeper.sinks.store import list_children, read_text, write_batch_output, write_text
from feedkeeper.sources.messages import spread_messages
from feedkeeper.streaming.roster import recorded_folders

DEFAULT_TRIGGER = {"processingTime": "1 second"}


@dataclass
class SinkSettings:
    """Where a micro-batch writes.

    ``out_root`` holds dead letters, counts and tagged messages, ``roster_path``
    the roster changes (None: none are kept). ``database`` gets tagged
    deliveries, the time and the micro-batch's id; it upserts them and returns
    ``(message_id, status, reason)`` for them, as
    :func:`feedkeeper.sinks.database.database_upsert` does. Its outcomes then
    decide the dead letters and counts. A micro-batch that runs again keeps its
    id, which can serve as the ``load_id``.
    """

    out_root: str
    roster_path: str | None = None
    database: Callable[[DataFrame, datetime, int], DataFrame] | None = None


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def read_settings_file(spark: SparkSession, path: str) -> dict:
    """Read a small JSON settings document (one object) from any Hadoop file system."""
    return json.loads(read_text(spark, path))


def _fixed_folders(spark: SparkSession, checkpoint: str, batch_id: int, wanted: SinkSettings) -> SinkSettings:
    """The wanted settings; for a batch that ran before, with the folders of that run."""
    earlier = {n: f for n, f in recorded_folders(spark, checkpoint).items() if n <= batch_id}
    last = earlier[max(earlier)] if earlier else None
    new = {"out_root": wanted.out_root, "roster_path": wanted.roster_path}
    if last == new:
        return wanted
    if last and (batch_id in earlier or f"batch_id={batch_id}" in list_children(spark, f"{last['out_root']}/tagged")):
        return SinkSettings(**last, database=wanted.database)
    write_text(spark, f"{checkpoint.rstrip('/')}/folders/{batch_id}", json.dumps(new))
    return wanted


def stop_at_malformed(tagged: DataFrame) -> DataFrame:
    """The same rows; reading one whose payload is missing or malformed raises an error that names the message."""
    named = F.concat(F.lit("message "), F.coalesce("message_id", F.lit("without an id")), F.lit(" is malformed: "), "reason")
    return tagged.withColumn("reason", F.when(F.col("reason").isin("envelope", "xml"), F.raise_error(named)).otherwise(F.col("reason")))


def ingest_stream(spark: SparkSession, messages: DataFrame, settings: Callable[[], SinkSettings],
                  limits: dict[str, ColumnLimit], checkpoint: str,
                  trigger: dict | None = None, layout: FeedLayout = CREW_LAYOUT,
                  clock: Callable[[], datetime] = utc_now,
                  after_batch: Callable[[int], None] | None = None,
                  query_name: str | None = None, charset: str = "UTF-8", on_error: str = "keep",
                  read_batch: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start the streaming load of ``messages`` (a streaming DataFrame of landed messages).

    Each micro-batch resolves ``settings()`` and reads the clock once (one time
    for every row it writes). ``after_batch`` runs once the batch's outputs are
    written and before Spark records the batch as complete. Read the roster with
    :func:`feedkeeper.streaming.roster.latest_roster`.

    A message without a payload or with malformed XML becomes a dead letter. With
    ``on_error="fail"`` it stops the stream instead: nothing of its micro-batch is
    stored, and a restart begins with that micro-batch.

    ``read_batch`` turns the rows of a micro-batch into messages, for streams of
    something else, such as the names of landed files.
    """
    if on_error not in ("keep", "fail"):
        raise ValueError("on_error must be 'keep' or 'fail'")

    def tag(found: DataFrame) -> DataFrame:
        # A landed file can hold many messages, which one task would parse alone.
        found = spread_messages(found, spark.sparkContext.defaultParallelism)
        rows = tag_messages(found, limits, layout, charset)
        return stop_at_malformed(rows) if on_error == "fail" else rows

    def process(batch: DataFrame, batch_id: int) -> None:
        if read_batch:
            batch = tag(read_batch(batch))
        to, now = _fixed_folders(spark, checkpoint, batch_id, settings()), clock()
        # This write parses the messages; what stops it leaves nothing of the batch behind.
        batch = spark.read.schema(batch.schema).parquet(write_batch_output(batch, to.out_root, "tagged", batch_id))
        outputs = []
        if to.roster_path:
            rows = last_write_wins(accepted_rows(batch, layout), layout).withColumn("written_at", F.lit(now).cast("timestamp"))
            outputs.append((rows, to.roster_path, "changes"))
        if to.database:
            found = to.database(batch, now, batch_id)
            path = write_batch_output(found, to.out_root, "database_outcomes", batch_id)
            outcome = spark.read.schema(found.schema).parquet(path).groupBy("message_id").agg(
                F.max(F.struct("status", "reason")).alias("outcome"))
            batch = batch.drop("status", "reason").join(outcome, "message_id").select("*", "outcome.*")
        outputs += [(dead_letters(batch), to.out_root, "dead_letters"), (outcome_counts(batch), to.out_root, "outcome_counts")]
        # Small jobs, whose fixed cost would add up one after the other.
        write = inheritable_thread_target(spark)(lambda output: write_batch_output(*output, batch_id))
        with ThreadPoolExecutor(len(outputs)) as pool:
            list(pool.map(write, outputs))
        if after_batch is not None:
            after_batch(batch_id)

    writer = (messages if read_batch else tag(messages)).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def batch_ids(spark: SparkSession, out_root: str, name: str) -> list[int]:
    """Batch ids that wrote side output ``name`` (dead_letters, outcome_counts, tagged)."""
    ids = []
    for child in list_children(spark, f"{out_root.rstrip('/')}/{name}"):
        if child.startswith("batch_id="):
            ids.append(int(child.split("=", 1)[1]))
    return sorted(ids)

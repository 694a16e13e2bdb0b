"""Jobs over the landed feed: each step of the load on its own, and feed reports.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs keyed by
``message_id`` read each stored message once (copies under one id are
identical); jobs about deliveries count every stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedkeeper.functions import text as tx
from feedkeeper.layout import CREW_LAYOUT
from feedkeeper.operators.envelope import check_envelope, decode_messages, split_strip_bom, unwrap_envelope
from feedkeeper.operators.records import exclusion_hits_sql, flatten_crew, parse_messages
from feedkeeper.plans.load import tag_messages
from feedkeeper.plans.stage import crew_rows, stage_deliveries
from feedkeeper.plans.tables import read_feed, read_limits
from feedkeeper.sinks.outcomes import dead_letters, outcome_counts
from feedkeeper.sinks.store import new_run_dir, written
from feedkeeper.sources.messages import distinct_deliveries, drop_empty_messages, union_sources

LAYOUT = CREW_LAYOUT


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty stored messages, one row per message_id."""
    return distinct_deliveries(drop_empty_messages(read_feed(spark, tables_dir, spread=True)))


def _staged_messages(spark: SparkSession, tables_dir: str, limits: bool = False) -> DataFrame:
    lim = read_limits(spark, tables_dir) if limits else {}
    return stage_deliveries(distinct_deliveries(read_feed(spark, tables_dir, spread=True)), lim)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged_messages(spark, tables_dir).where(F.col("xml_ok"))


# ---------------------------------------------------------------- sources


def crew_feed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed messages exactly as stored, with the declared schema enforced."""
    return read_feed(spark, tables_dir)


def union_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readers' messages as one set: each reader's rows read separately, tagged, combined.

    The reader names are the distinct ``source`` values (one per reader, a
    handful); each reader's share is a filtered scan of the landing table.
    """
    feed = read_feed(spark, tables_dir)
    names = sorted(r["source"] for r in feed.select("source").distinct().collect())
    return union_sources({n: feed.where(F.col("source") == n) for n in names})


def drop_empty_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with at least one byte, unchanged and as often as stored."""
    return drop_empty_messages(read_feed(spark, tables_dir))


def decode_messages_job(spark: SparkSession, tables_dir: str, charset: str = "UTF-8") -> DataFrame:
    """``(message_id, text)``: each non-empty message decoded in ``charset``."""
    return decode_messages(_messages(spark, tables_dir), charset=charset).select("message_id", "text")


def split_strip_bom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(message_id, tokens)``: decoded text split on the envelope's opening marker."""
    text = decode_messages_job(spark, tables_dir)
    return split_strip_bom(text, "text", LAYOUT.open_marker).select("message_id", "tokens")


def unwrap_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(message_id, payload)``: the XML between the envelope markers, NULL when absent."""
    return unwrap_envelope(decode_messages_job(spark, tables_dir), LAYOUT).select("message_id", "payload")


def check_envelope_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(message_id, payload, envelope_ok)``: payload and the envelope warning flag."""
    return check_envelope(decode_messages_job(spark, tables_dir), LAYOUT).select(
        "message_id", "payload", "envelope_ok"
    )


def parse_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(message_id, payload, xml_ok)``: whether each payload is well-formed XML."""
    parsed = parse_messages(unwrap_envelope_job(spark, tables_dir), LAYOUT)
    return parsed.select("message_id", "payload", "xml_ok")


# ---------------------------------------------------------------- records


def extract_header_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five header fields of each parsed message."""
    return _parsed(spark, tables_dir).select("message_id", *LAYOUT.header_columns)


def extract_flight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve flight-leg fields of each parsed message."""
    return _parsed(spark, tables_dir).select("message_id", *LAYOUT.parent_columns)


def _entries(df: DataFrame, col: str) -> DataFrame:
    e = df.select("message_id", F.explode_outer(col).alias("_e")).where(F.col("_e").isNotNull())
    return e.select("message_id", "_e.crew_pos", *[f"_e.{c}" for c in LAYOUT.item_columns])


def extract_crew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crew entry of each parsed message, in document order, with its 27 fields."""
    return _entries(_parsed(spark, tables_dir), "crew")


def filter_crew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crew entries that are kept (ride-along entries dropped), positions unchanged."""
    return _entries(_parsed(spark, tables_dir), "kept")


def flatten_crew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 41-column row per kept entry, '' kept as ''."""
    return flatten_crew(_parsed(spark, tables_dir), LAYOUT)


def crew_rows_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crew row the feed would load, before acceptance checks and merging.

    One row per kept entry of each parsed message (each stored message once),
    with header and flight fields repeated and '' stored as NULL.
    """
    return crew_rows(_staged_messages(spark, tables_dir), LAYOUT)


def blank_to_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened rows with '' stored as NULL in the 41 text columns."""
    return crew_rows_preview(spark, tables_dir)


# ---------------------------------------------------------------- acceptance and merge


def atomic_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(message_id, status, reason)``: each message accepted (1) or rejected (-1) whole."""
    return _staged_messages(spark, tables_dir, limits=True).select("message_id", "status", "reason")


def _deliveries_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored non-empty row (a delivery), tagged with its outcome."""
    return tag_messages(read_feed(spark, tables_dir, spread=True), read_limits(spark, tables_dir), LAYOUT)




def batch_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per one-second micro-batch (``batch_start``) and status."""
    return outcome_counts(_deliveries_tagged(spark, tables_dir))


def dead_letter_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed delivery with its reason and text, written as a dead-letter table.

    The table is written once, one folder per received UTC date, under the shared
    root and read back, so the payloads never pass through logs or the driver.
    """
    out = new_run_dir(spark, "dead_letters")
    letters = dead_letters(_deliveries_tagged(spark, tables_dir)).withColumn("received_date", tx.utc_date("batch_start"))
    letters.write.partitionBy("received_date").parquet(out)
    return spark.read.parquet(out).drop("received_date")


# ---------------------------------------------------------------- feed reports


def _day():
    return tx.utc_date("received_at")


def feed_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and reader: deliveries and how each ended, in one pass over the feed."""
    st = stage_deliveries(read_feed(spark, tables_dir, spread=True), read_limits(spark, tables_dir), LAYOUT,
                          keep_empty=True)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    reason = F.col("reason")
    return st.groupBy(_day().alias("day"), "source").agg(
        F.count(F.lit(1)).alias("deliveries"),
        n(F.col("empty")).alias("empty"),
        n(reason == "envelope").alias("envelope_errors"),
        n(reason == "xml").alias("xml_errors"),
        n(reason == "rejected").alias("rejected"),
        n(F.col("status") == 1).alias("loaded"),
        n((F.col("status") == 1) & ~F.col("envelope_ok")).alias("warnings"),
    )


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message sequence numbers carried by two or more deliveries, and whether copies differ.

    Payloads are compared by their SHA-256 digest, so the shuffle moves 32
    bytes per message instead of the payload.
    """
    p = _parsed(spark, tables_dir).where(F.col("messagesequenceid") != "")
    g = p.groupBy("messagesequenceid").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.sha2(F.col("payload"), 256)).alias("variants"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return g.where(F.col("deliveries") >= 2)


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids stored in more than one row, with the number of copies.

    Copies are identical, so grouping by id, source and time is grouping by id.
    """
    feed = read_feed(spark, tables_dir)
    g = feed.groupBy("message_id", "source", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def _latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed(spark, tables_dir)
    sent = tx.parse_send_time(F.col("senddatetime"))
    lag = (F.unix_micros("received_at") - F.unix_micros(sent)) / F.lit(1_000_000.0)
    return p.select("message_id", "source", sent.alias("sent_at"), lag.cast("double").alias("lag_seconds"))


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: the sender's send time and the lag until receipt, in seconds."""
    return _latency(spark, tables_dir).select("message_id", "sent_at", "lag_seconds")


def approx_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per reader: approximate median, 95th and 99th percentile delivery lag.

    ``percentile_approx`` merges per-split sketches, so a dominant reader adds
    no skew; with accuracy 10,000 the rank error is at most 0.01% of the rows.
    """
    lat = _latency(spark, tables_dir).where(F.col("lag_seconds").isNotNull())
    q = lat.groupBy("source").agg(F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return q.select("source", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def out_of_order_revisions(spark: SparkSession, tables_dir: str, bucket: str = "hour") -> DataFrame:
    """Messages received after a newer message of the same flight leg had arrived.

    For each delivery the greatest number seen earlier on its leg is the larger
    of (a) the running maximum over earlier time buckets of the leg, computed on
    a per-(leg, bucket) summary, and (b) the maximum over deliveries received
    strictly earlier in its own bucket. Sorting is then per (leg, bucket), so a
    leg that recurs all month never lands in one task.
    """
    p = _parsed(spark, tables_dir).where(
        (F.col("flight_id") != "") & (F.col("mm_leg_id") != "") & F.col("messagesequenceid").rlike(r"^[0-9]+\z")
    )
    num = tx.digits_number(F.col("messagesequenceid"))
    m = written(p.select(
        "message_id", "flight_id", "mm_leg_id", "messagesequenceid",
        F.struct(num["digits"].alias("d"), num["value"].alias("v"),
                 F.col("messagesequenceid").alias("s")).alias("num"),
        F.unix_micros("received_at").alias("t"),
        F.date_trunc(bucket, "received_at").alias("b"),
    ), "numbered_messages")
    leg = ["flight_id", "mm_leg_id"]
    per_bucket = m.groupBy(*leg, "b").agg(F.max("num").alias("bmax"))
    earlier_buckets = per_bucket.select(
        *leg, "b",
        F.max("bmax").over(Window.partitionBy(*leg).orderBy("b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
    )
    within = m.join(earlier_buckets, [*leg, "b"]).select(
        "*",
        F.max("num").over(Window.partitionBy(*leg, "b").orderBy("t").rangeBetween(Window.unboundedPreceding, -1))
        .alias("inside"),
    )
    newest = F.greatest("before", "inside")
    # Numbers are compared without the text: '011' is not newer than '11'.
    newer = F.struct(newest["d"], newest["v"]) > F.struct(F.col("num.d"), F.col("num.v"))
    return within.where(newest.isNotNull() & newer).select(
        "message_id", "flight_id", "mm_leg_id", "messagesequenceid", newest["s"].alias("newest_seen")
    )


def ride_along_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: crew entries, those dropped as ride-alongs, and near misses (two of three tests)."""
    p = _parsed(spark, tables_dir)

    def hits(k: int):
        return F.expr(f"size(filter(crew, e -> {exclusion_hits_sql('e', LAYOUT)} = {k}))")

    per_msg = p.select(_day().alias("day"), F.size("crew").alias("n"), hits(3).alias("d"), hits(2).alias("nm"))
    g = per_msg.groupBy("day").agg(
        F.sum("n").cast("long").alias("entries"),
        F.sum("d").cast("long").alias("dropped"),
        F.sum("nm").cast("long").alias("near_miss"),
    )
    return g.where(F.col("entries") > 0)


def message_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed deliveries per UTC day and message type as written (every stored row counts)."""
    st = stage_deliveries(read_feed(spark, tables_dir, spread=True), {}, LAYOUT).where(F.col("xml_ok"))
    return st.groupBy(_day().alias("day"), "messagetype").agg(F.count(F.lit(1)).alias("messages"))


def replacement_char_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose UTF-8 decoding holds U+FFFD, with how many."""
    m = decode_messages(_messages(spark, tables_dir))
    n = tx.count_char(F.col("text"), tx.REPLACEMENT_CHAR).cast("long")
    return m.select("message_id", "source", "received_at", n.alias("replacements")).where(
        F.col("replacements") > 0
    )


def charset_decode_legacy(spark: SparkSession, tables_dir: str, charset: str = "GB18030") -> DataFrame:
    """Each message decoded in a legacy charset, and whether its bytes are valid UTF-8."""
    m = _messages(spark, tables_dir)
    return m.select(
        "message_id",
        tx.decode_text(F.col("value"), charset).alias("text"),
        tx.is_valid_utf8(F.col("value")).alias("utf8_valid"),
    )


def limit_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per limited roster column: rows too long, rows missing a required value, the
    longest value, and messages with a violation.

    Two aggregation levels: per message (combined map-side, since a message's
    rows come from one exploded record) and then global, so the distinct
    message count needs no per-column distinct aggregate.
    """
    limits = read_limits(spark, tables_dir)
    rows = crew_rows_preview(spark, tables_dir)
    cols = [c for c in LAYOUT.text_columns if c in limits
            and (limits[c].max_length is not None or limits[c].not_null)]
    if not cols:
        return spark.createDataFrame([], "column_name string, too_long bigint, missing bigint, longest int, messages bigint")
    aggs = []
    for i, c in enumerate(cols):
        lim = limits[c]
        length = F.char_length(F.col(c))
        long_ = (F.coalesce(length > lim.max_length, F.lit(False)) if lim.max_length is not None else F.lit(False))
        miss = F.col(c).isNull() if lim.not_null else F.lit(False)
        aggs += [
            F.sum(long_.cast("long")).alias(f"l{i}"),
            F.sum(miss.cast("long")).alias(f"m{i}"),
            F.max(length).alias(f"x{i}"),
        ]
    per_msg = rows.groupBy("message_id").agg(*aggs)
    totals = per_msg.agg(*[
        e for i in range(len(cols)) for e in (
            F.sum(f"l{i}").alias(f"l{i}"), F.sum(f"m{i}").alias(f"m{i}"), F.max(f"x{i}").alias(f"x{i}"),
            F.sum(((F.col(f"l{i}") + F.col(f"m{i}")) > 0).cast("long")).alias(f"v{i}"),
        )
    ])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"l{i}").alias("too_long"), F.col(f"m{i}").alias("missing"),
                 F.col(f"x{i}").alias("longest"), F.col(f"v{i}").alias("messages"))
        for i, c in enumerate(cols)
    ])).alias("r")).select("r.*")
    return stacked.select(
        "column_name",
        F.coalesce("too_long", F.lit(0)).cast("long").alias("too_long"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.col("longest").cast("int").alias("longest"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
    ).where((F.col("too_long") > 0) | (F.col("missing") > 0))

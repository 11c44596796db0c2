"""Streaming jobs.  Each reads a folder of files as a stream, keeps its state and source position in
a checkpoint and writes through an idempotent sink, so it can be stopped at any point and restarted
from the same checkpoint without losing or double-counting input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellstream.functions.calls import success_only
from cellstream.operators.aggregates import tokenize
from cellstream.sources.schemas import CALL_RECORD
from cellstream.sources.tables import stream_table
from cellstream.streaming import sinks
from cellstream.streaming.keyed_table import current_rows, table_writer


PARSED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                              *CALL_RECORD.fields])


def run_available(stream: DataFrame, checkpoint: str, writer: Callable[[DataFrame, int], None],
                  output_mode: str = "update", name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.
    Calling it again with the same checkpoint continues where the last run stopped."""
    w = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(writer).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Running count per token over a stream of lines (update mode emits changed counts)."""
    return tokenize(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def text_line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """``text_lines`` rows from Parquet files landing in ``source``."""
    return stream_table(spark, source, "text_lines", files_per_batch)


def stream_word_count(spark: SparkSession, source: str, checkpoint: str, target: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Count tokens of lines arriving in ``source``; every batch upserts the changed counts into
    ``target``.  Returns the current counts."""
    run_available(word_counts(text_line_stream(spark, source, files_per_batch)), checkpoint, table_writer(target, ["word"]))
    return current_rows(spark, target, ["word"])


def upgraded_word_count(spark: SparkSession, source: str, checkpoint: str, target: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """A changed version of :func:`stream_word_count` (it also records each word's length) that
    resumes from the older version's checkpoint: the aggregation keeps its place in the plan, so
    its saved state and source position carry over and only unread files are processed."""
    counts = word_counts(text_line_stream(spark, source, files_per_batch))
    counts = counts.withColumn("word_length", F.char_length("word"))
    run_available(counts, checkpoint, table_writer(target, ["word"]))
    return current_rows(spark, target, ["word"]).select("word", "cnt")


def station_totals(calls: DataFrame) -> DataFrame:
    """Running success seconds per station over a stream of call records."""
    return calls.filter(success_only()).groupBy("sid").agg(F.sum("duration").alias("total_duration"))


def resumable_station_totals(spark: SparkSession, source: str, checkpoint: str, target: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per-station success totals from call-log files landing in ``source``; restartable."""
    calls = stream_table(spark, source, "call_log", files_per_batch)
    run_available(station_totals(calls), checkpoint, table_writer(target, ["sid"]))
    return current_rows(spark, target, ["sid"])



def call_feed_ingest(spark: SparkSession, folder: str, checkpoint: str, target: str, quarantine: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Watch ``folder`` for call-log files, parse every new line and append typed rows to
    ``target`` and unparsable lines (with file, line number and reason) to ``quarantine``.

    A file is read once; both outputs of a batch come from one parse of it and are written per
    batch, so a restart neither loses nor repeats lines."""
    from cellstream.plans.feed import parse_feed, quarantined, valid_calls
    from cellstream.sources.text import numbered_line_stream

    lines = numbered_line_stream(spark, folder, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch).persist()
        try:
            sinks.write_batch(valid_calls(parsed), target, batch_id)
            sinks.write_batch(quarantined(parsed), quarantine, batch_id)
        finally:
            parsed.unpersist()

    run_available(lines, checkpoint, write, output_mode="append")
    return sinks.all_batches(spark, target, PARSED_SCHEMA).drop(sinks.BATCH)


def count_records(counts: DataFrame) -> DataFrame:
    """Broker records of running counts: key = word, value = count as decimal text."""
    return counts.select(F.col("word").alias("key"), F.col("cnt").cast("string").alias("value"))


def publish_word_counts(spark: SparkSession, source: str, checkpoint: str,
                        writer: Callable[[DataFrame, int], None], files_per_batch: int | None = None) -> None:
    """Publish every count update of a streaming word count as a keyed record through ``writer``
    (for a live topic: ``sinks.format_writer("kafka", {...})``)."""
    counts = word_counts(text_line_stream(spark, source, files_per_batch))
    run_available(count_records(counts), checkpoint, writer)


def topic_latest_counts(records: DataFrame) -> DataFrame:
    """State of a count topic: per key, the value of its record with the highest count."""
    return (records.groupBy("key").agg(F.max(F.col("value").cast("long")).alias("_c"))
            .select("key", F.col("_c").cast("string").alias("value")))


def token_records(lines: DataFrame, col: str = "line") -> DataFrame:
    """One keyless broker record per token occurrence (value = the token)."""
    return tokenize(lines, col).select(F.lit(None).cast("string").alias("key"), F.col("word").alias("value"))


def publish_tokens(spark: SparkSession, source: str, checkpoint: str, writer: Callable[[DataFrame, int], None],
                   files_per_batch: int | None = None) -> None:
    """Publish every token of lines landing in ``source`` as one keyless record."""
    run_available(token_records(text_line_stream(spark, source, files_per_batch)), checkpoint, writer,
                  output_mode="append")


def word_counts_to_hash(spark: SparkSession, source: str, checkpoint: str, client_factory, hash_name: str = "t_wc",
                        files_per_batch: int | None = None) -> None:
    """Keep running word counts in the key-value hash ``hash_name`` (field = word, value = count
    as decimal text), upserting the changed counts of every batch."""
    counts = word_counts(text_line_stream(spark, source, files_per_batch))
    run_available(counts, checkpoint, sinks.hash_upsert_writer(client_factory, hash_name, "word", "cnt"))


def call_lines(calls: DataFrame) -> DataFrame:
    """Call records as comma-joined text lines (a null written as ``null``) with the UTC hour
    bucket ``yyyy-MM-dd--HH`` of their processing time (``arrival_time``)."""
    from cellstream.functions.timefmt import format_epoch_ms
    from cellstream.sources.schemas import CALL_COLUMNS

    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in CALL_COLUMNS]
    return calls.select(format_epoch_ms(F.col("arrival_time"), "yyyy-MM-dd--HH").alias("bucket"),
                        F.concat_ws(",", *parts).alias("value"))


def rolling_call_files(spark: SparkSession, source: str, checkpoint: str, path: str, roll: str = "2 seconds",
                       files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Write call records arriving in ``source`` as UTF-8 lines under hourly bucket folders of
    ``path``.  Every micro-batch starts new files, and the trigger runs one every ``roll`` when
    live (``available_now=False``), so files roll every ``roll`` of processing time.  Returns the
    written lines with their bucket, read through the sink's commit log."""
    lines = call_lines(stream_table(spark, source, "call_log", files_per_batch))
    w = (lines.writeStream.format("text").partitionBy("bucket").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=roll)
    q = w.start()
    q.awaitTermination()
    return spark.read.text(path).select("bucket", F.col("value").alias("line"))


def drop_out_of_order(spark: SparkSession, source: str, checkpoint: str, kept: str, late: str, carry: str,
                      order: str = "id", time: str = "event_time", schema_name: str = "login_events",
                      files_per_batch: int | None = None,
                      then: Callable[[DataFrame, int, int | None], None] | None = None) -> None:
    """In-order event-time stream: an event is late when an event earlier in ``order`` (any key) has
    a larger ``time``.  Kept events go to ``kept`` and late ones to ``late``, one folder per batch;
    the highest time seen so far is carried per batch in ``carry`` so a retried batch sees the same
    value.  ``then`` gets each batch's kept events as a whole, its number and that highest time."""
    from cellstream.operators.lateness import first_reach_table

    stream = stream_table(spark, source, schema_name, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            carried = (spark.read.parquet(sinks.batch_folder(carry, batch_id - 1)).first()["max_time"]
                       if batch_id > 0 else None)
            needed = batch.select(F.col(time).alias("k"))
            reach = first_reach_table(batch, time, [order], 1, 1, needed, "_reach")
            flagged = batch.join(reach, batch[time] == reach["k"], "left").drop("k")
            late_flag = F.coalesce(F.col("_reach")[order] < F.col(order), F.lit(False))
            if carried is not None:
                late_flag = late_flag | (F.col(time) < F.lit(carried))
            flagged = flagged.withColumn("_late", late_flag).drop("_reach")
            sinks.write_batch(flagged.filter(~F.col("_late")).drop("_late"), kept, batch_id)
            sinks.write_batch(flagged.filter(F.col("_late")).drop("_late"), late, batch_id)
            top = batch.agg(F.max(time).alias("m")).first()["m"]
            seen = [x for x in (carried, top) if x is not None]
            new_max = max(seen) if seen else None
            if then is not None:
                then(spark.read.schema(batch.schema).parquet(sinks.batch_folder(kept, batch_id)), batch_id, new_max)
            spark.createDataFrame([(new_max,)], "max_time long").write.mode("overwrite").parquet(
                sinks.batch_folder(carry, batch_id))
        finally:
            batch.unpersist()

    run_available(stream, checkpoint, write, output_mode="append")


def login_failure_alerts(spark: SparkSession, source: str, work: str, within: int = 10,
                         files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Three adjacent failed logins within ``within`` seconds on a live login stream whose event
    time must arrive in order.  Returns (matches, late events).

    Out-of-order events are reported, not matched.  Each batch is matched as a whole, however many
    files it came in, together with the last two kept events of every user; of these, only events
    young enough to be part of a later match are carried on, so the carried table stays small."""
    import os

    from cellstream.plans.logins import match_failures
    from cellstream.sources.schemas import LOGIN_EVENTS

    p = {k: os.path.join(work, k) for k in ("checkpoint", "kept", "late", "carry", "recent", "matches")}

    def match(kept: DataFrame, batch_id: int, newest: int | None) -> None:
        events = kept.filter(F.col("user_name").isNotNull())
        if batch_id > 0:
            events = events.unionByName(spark.read.schema(kept.schema).parquet(sinks.batch_folder(p["recent"], batch_id - 1)))
        sinks.write_batch(match_failures(events, within), p["matches"], batch_id)
        place = F.row_number().over(Window.partitionBy("user_name").orderBy(F.desc("event_time"), F.desc("id")))
        young = events.filter(F.col("event_time") > F.lit(newest) - F.lit(within)).withColumn("_place", place)
        sinks.write_batch(young.filter("_place <= 2").drop("_place"), p["recent"], batch_id)

    drop_out_of_order(spark, source, p["checkpoint"], p["kept"], p["late"], p["carry"], files_per_batch=files_per_batch, then=match)
    out_schema = T.StructType([T.StructField(c, T.StringType() if c == "user_name" else T.LongType())
                               for c in ("user_name", "first_id", "second_id", "third_id", "first_time", "last_time")])
    return (sinks.all_batches(spark, p["matches"], out_schema).drop(sinks.BATCH),
            sinks.all_batches(spark, p["late"], LOGIN_EVENTS).drop(sinks.BATCH))


def greedy_pattern_stream(spark: SparkSession, source: str, checkpoint: str, target: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """The greedy a-events-then-three-character-names pattern run continuously over operation
    events landing in ``source``, keyed by source id, with partial matches in the state store."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from cellstream.operators.patterns import has_length, starts_with
    from cellstream.streaming.state import GREEDY_OUT, GREEDY_STATE, greedy_pattern

    events = stream_table(spark, source, "op_events", files_per_batch).select(
        "source_id", "id", starts_with("name", "a").alias("is_a"), has_length("name", 3).alias("is_t3"))
    matches = events.groupBy("source_id").applyInPandasWithState(
        greedy_pattern(), GREEDY_OUT, GREEDY_STATE, "append", GroupStateTimeout.NoTimeout)
    run_available(matches, checkpoint, sinks.batch_writer(target), output_mode="append")
    schema = T.StructType([T.StructField("source_id", T.LongType()),
                           T.StructField("start_ids", T.ArrayType(T.LongType())),
                           T.StructField("next_ids", T.ArrayType(T.LongType()))])
    return sinks.all_batches(spark, target, schema).drop(sinks.BATCH)


def inactivity_alert_stream(spark: SparkSession, source: str, checkpoint: str, target: str, gap: int = 5000,
                            delay: str = "3 seconds", files_per_batch: int | None = None, buckets: int = 1024) -> DataFrame:
    """User logic with keyed state and an event-time timer per (station, caller): alert when the
    caller makes no further call within ``gap`` ms.  Timers fire as the watermark (highest call
    time minus ``delay``) passes them, and ``target`` then gets a silent span of calls.

    Calls behind the watermark are kept as spans of their own.  The returned alerts are those of all
    spans together, so a late call moves or withdraws an alert that was raised without it, and callers
    whose timers are pending when the input ends count as silent."""
    from cellstream.functions.windows import floor_div
    from cellstream.operators.alarms import inactivity_alert_of_spans
    from cellstream.operators.udfs import keyed_process
    from cellstream.streaming.state import INACTIVITY_OUT, INACTIVITY_STATE, inactivity_timers

    rows = (stream_table(spark, source, "call_log", files_per_batch)
            .select("sid", "call_out", "call_time", "seq", F.timestamp_millis("call_time").alias("event_ts"),
                    F.pmod(F.xxhash64("sid", "call_out"), F.lit(buckets)).alias("_bucket")))
    spans = keyed_process(rows, ["_bucket"], inactivity_timers(gap), INACTIVITY_OUT, INACTIVITY_STATE,
                          event_time="event_ts", delay=delay, keep_late=True)
    run_available(spans, checkpoint, sinks.batch_writer(target), output_mode="append")
    written = sinks.all_batches(spark, target, T.StructType.fromDDL(INACTIVITY_OUT))
    return inactivity_alert_of_spans(written, ["sid", "call_out"], "first_time", "last_time", floor_div(F.col("first_time"), 60_000), gap)


def station_window_counts(spark: SparkSession, source: str, checkpoint: str, target: str, size: str = "5 seconds",
                          slide: str | None = None, delay: str = "3 seconds", files_per_batch: int | None = None) -> DataFrame:
    """Calls per station and event-time window on a live call stream with Spark's watermark;
    every batch upserts the changed windows into ``target``.  Returns the current counts."""
    from cellstream.streaming.windows import event_window_stream

    calls = stream_table(spark, source, "call_log", files_per_batch).withColumn(
        "event_ts", F.timestamp_millis("call_time"))
    counts = event_window_stream(calls, ["sid"], "event_ts", size, slide, delay, [F.count(F.lit(1)).alias("call_count")])
    run_available(counts, checkpoint, table_writer(target, ["sid", "window_start", "window_end"]))
    return current_rows(spark, target, ["sid", "window_start", "window_end"])


def dedup_stream(spark: SparkSession, source: str, checkpoint: str, target: str, keys: tuple[str, ...] = ("seq",),
                 table: str = "call_log", files_per_batch: int | None = None, horizon: str | None = None,
                 arrival: str = "arrival_time") -> DataFrame:
    """Keep one row per key of records landing in ``source``.

    Seen keys live in the query's state store (partitioned by key hash, so no key is hot) and
    survive restarts with the checkpoint; each batch appends only first sightings to ``target``.
    Without ``horizon`` every key is remembered, so copies are caught however far apart they
    arrive.  With ``horizon`` (such as ``"1 hour"``) a key is forgotten once the arrival-time
    watermark passes it by that much, which bounds the state and stays exact for copies that
    arrive within the horizon of each other."""
    from cellstream.sources.schemas import SCHEMAS

    rows = stream_table(spark, source, table, files_per_batch)
    if horizon is None:
        rows = rows.dropDuplicates(list(keys))
    else:
        stamped = rows.withColumn("_arrival_ts", F.timestamp_millis(arrival)).withWatermark("_arrival_ts", horizon)
        rows = stamped.dropDuplicatesWithinWatermark(list(keys)).drop("_arrival_ts")
    run_available(rows, checkpoint, sinks.batch_writer(target), output_mode="append")
    return sinks.all_batches(spark, target, SCHEMAS[table]).drop(sinks.BATCH)


def enrich_stream(calls: DataFrame, phone_book: DataFrame) -> DataFrame:
    """Stream-static lookup: successful calls on a stream with numbers replaced by names from a
    static phone book (the book is reduced to one row per number before the join)."""
    from cellstream.operators.joins import lookup_replace

    return lookup_replace(calls.filter(success_only()), phone_book, ["call_out", "call_in"], "phone_number", "name")


def longest_call_windows_stream(spark: SparkSession, source: str, checkpoint: str, target: str,
                                size: str = "10 seconds", slide: str = "5 seconds", delay: str = "3 seconds",
                                files_per_batch: int | None = None) -> DataFrame:
    """Longest successful call per station and sliding event-time window on a live stream (ties
    to the later arrival), upserted per batch into ``target``."""
    from cellstream.streaming.windows import event_window_stream

    calls = (stream_table(spark, source, "call_log", files_per_batch)
             .filter(success_only() & F.col("duration").isNotNull())
             .withColumn("event_ts", F.timestamp_millis("call_time")))
    best = F.max(F.struct("duration", "arrival_time", "seq", "call_out", "call_in", "call_time")).alias("best")
    agg = event_window_stream(calls, ["sid"], "event_ts", size, slide, delay, [best])
    run_available(agg, checkpoint, table_writer(target, ["sid", "window_start", "window_end"]))
    latest = current_rows(spark, target, ["sid", "window_start", "window_end"])
    return latest.select("sid", "window_start", "window_end", *[F.col(f"best.{c}").alias(c) for c in
                                                                ("seq", "call_out", "call_in", "call_time", "duration")])


def consume_values(spark: SparkSession, source: str, checkpoint: str, target: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Consume broker records landing in ``source`` as ``partition, offset, value`` text.

    A consumer with no stored position starts at the latest one: records that are there when it
    first runs are passed over.  Positions are stored in the checkpoint, so a restart continues
    after them.  (For a live topic use :func:`cellstream.sources.broker.kafka_stream` with
    ``startingOffsets=latest``.)"""
    from cellstream.sources.broker import value_strings

    started = f"{checkpoint}/started"
    if not (sinks.path_exists(spark, started) or sinks.path_exists(spark, f"{checkpoint}/commits/0")):
        # One batch over all files that nothing reads, so that only their names are stored.
        run_available(stream_table(spark, source, "kv_records", 2**31 - 1), checkpoint, lambda batch, number: None,
                      output_mode="append")
        spark.range(1).write.mode("overwrite").parquet(started)
    records = stream_table(spark, source, "kv_records", files_per_batch)
    run_available(value_strings(records), checkpoint, sinks.batch_writer(target), output_mode="append")
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("value", T.StringType())])
    return sinks.all_batches(spark, target, schema).drop(sinks.BATCH)


def merge_latest_grid_state(spark: SparkSession, source: str, checkpoint: str, target: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Maintain the latest state of every voltage level from broker records landing in
    ``source``: each micro-batch merges its newest record per mRID into the table.

    Version ``N`` of the table is written from version ``N - 1`` and batch ``N`` (the newer record
    per mRID wins: later timestamp, then partition, then offset), so re-running a batch rewrites the
    same version and replaying records already merged changes nothing.  Returns the newest version."""
    from cellstream.plans.grid import decode_grid, latest_state

    records = stream_table(spark, source, "grid_messages", files_per_batch)
    state_cols = ["mRID", "timestamp", "partition", "offset", "ok",
                  "pathName", "Substation", "BaseVoltage", "system_id", "Num", "name", "lowkV", "type", "highkV"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = decode_grid(batch).filter(F.col("ok") & F.col("mRID").isNotNull()).select(*state_cols)
        prev = sinks.batch_folder(target, batch_id - 1)
        if batch_id > 0:
            new = new.unionByName(spark.read.parquet(prev).select(*state_cols))
        newest = F.max(F.struct("timestamp", "partition", "offset", *[c for c in state_cols if c not in
                                                                     ("mRID", "timestamp", "partition", "offset")]))
        merged = new.groupBy("mRID").agg(newest.alias("_n")).select("mRID", "_n.*")
        sinks.write_batch(merged.select(*state_cols), target, batch_id)

    run_available(records, checkpoint, merge, output_mode="append")
    versions = sinks.all_batches(spark, target)
    last = versions.agg(F.max(sinks.BATCH)).first()[0]
    return latest_state(versions.filter(F.col(sinks.BATCH) == F.lit(last)))


def ingest_grid_json(spark: SparkSession, source: str, checkpoint: str, target: str, quarantine: str,
                     strict: bool = False, jdbc: dict[str, str] | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Read voltage-level records landing in ``source`` from the first one on, decode them with the
    fixed schema, stamp the load time and append them; records that do not decode (or, with
    ``strict``, lack a declared field) go to ``quarantine`` with the reason.

    With ``jdbc`` options (see :func:`cellstream.streaming.sinks.jdbc_options`, batches of 10 rows
    by default) rows are inserted into that database table; otherwise each batch is written to its
    own folder under ``target``.  Returns what ``target`` holds (folder form)."""
    from cellstream.plans.grid import LOADED_OUT, decode_grid, rejected

    records = stream_table(spark, source, "grid_messages", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_grid(batch, strict=strict).persist()
        try:
            good = decoded.filter("ok").select(*LOADED_OUT)
            if jdbc:
                sinks.jdbc_append(good, jdbc)
            else:
                sinks.write_batch(good, target, batch_id)
            sinks.write_batch(rejected(decoded), quarantine, batch_id)
        finally:
            decoded.unpersist()

    run_available(records, checkpoint, write, output_mode="append")
    return sinks.all_batches(spark, target).drop(sinks.BATCH)

"""Structured Streaming versions of the audit, booking, validation and upsert jobs.

Each ``*_query`` function takes a streaming DataFrame and output folders and starts a query;
each job function of ``(spark, root)`` reads a table as a file stream, runs its query to the
end of the input twice (the second run restarts from the checkpoint and must add nothing),
and returns the sink's content.

State: redelivered copies are dropped with streaming deduplication on the row key, whose
state grows with the number of distinct keys and lives in the checkpoint (RocksDB state store
by default in ``tablewright.session``), as a copy or a late row may come at any time.  What a batch
carries on from earlier ones is read from the last batch alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.catalog import BOOKING_STATUSES, BOOKINGS, PRODUCTS
from tablewright.functions.columns import exceeds_length
from tablewright.operators.audit import TRACKED, audit_columns, logged
from tablewright.operators.changes import fold_aggregates, fold_finish
from tablewright.operators.identity import assign_ids
from tablewright.operators.ordered import max_before
from tablewright.plans.airline import booking_rows, request_rules
from tablewright.plans.common import Tables, write_context
from tablewright.plans.inventory import PRODUCT_VALUES
from tablewright.session import new_location
from tablewright.sources.parted import PartedTable
from tablewright.streaming.sinks import BatchSink, read_stream


def _start(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run_twice(start) -> None:
    """Run a query to the end of its input, then restart it from the checkpoint."""
    for _ in range(2):
        q = start()
        q.awaitTermination()


# ---------------------------------------------------------------- audit


def audit_stream_query(changes: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append audit rows of a streaming change feed to a Parquet folder sink, exactly once.

    Copies are dropped by ``change_id`` across batches and restarts; changes that log nothing keep no state.  No watermark: late rows
    are kept, however late.
    """
    rows = changes.where(logged(TRACKED)).dropDuplicates(["change_id"])
    op = F.col("op")
    out = rows.select(
        "stmt_seq", "product_id", op.alias("change_type"),
        F.when(op != "INSERT", F.col("old.name")).alias("old_name"),
        F.when(op != "DELETE", F.col("new.name")).alias("new_name"),
        F.when(op != "INSERT", F.col("old.price")).alias("old_price"),
        F.when(op != "DELETE", F.col("new.price")).alias("new_price"),
        F.col("changed_at").alias("change_timestamp"), F.col("changed_by").alias("db_user"))
    return _start(out.writeStream.format("parquet").option("path", sink), checkpoint, once)


def audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """The audit sink after streaming the whole product change feed (and one restart)."""
    base = new_location(spark, "audit_stream")
    _run_twice(lambda: audit_stream_query(read_stream(spark, root, "product_changes"),
                                          f"{base}/sink", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/sink").select("stmt_seq", *audit_columns())


# ---------------------------------------------------------------- bookings


def booking_counts_query(bookings: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running distinct-booking counts per flight and status; each batch commits its updates."""
    counts = (bookings.dropDuplicates(["booking_id"])
              .groupBy("flight_id", "status").agg(F.count(F.lit(1)).alias("bookings")))
    out = BatchSink(sink)
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: out.write(bid, {"counts": df}))
    return _start(writer, checkpoint, once)


def read_booking_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest committed count of every (flight, status) group."""
    data = BatchSink(sink).read(spark, "counts")
    latest = data.groupBy("flight_id", "status").agg(F.max(F.struct("batch_id", "bookings")).alias("v"))
    return latest.select("flight_id", "status", F.col("v.bookings").cast("bigint").alias("bookings"))


def bookings_stream_counts(spark: SparkSession, root: str) -> DataFrame:
    base = new_location(spark, "bookings_stream_counts")
    _run_twice(lambda: booking_counts_query(read_stream(spark, root, "bookings"), f"{base}/sink",
                                            f"{base}/checkpoint"))
    return read_booking_counts(spark, f"{base}/sink")


def booking_rules(bookings: DataFrame, flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Bookings with the sorted rules they break: flight_fk, passenger_fk, seat_length, status."""
    f = flights.select(F.col("flight_id").alias("__flight")).withColumn("__has_flight", F.lit(True))
    p = (passengers.select(F.col("passenger_id").alias("__passenger"))
         .withColumn("__has_passenger", F.lit(True)))
    joined = (bookings.join(f, F.col("flight_id") == F.col("__flight"), "left")
                      .join(p, F.col("passenger_id") == F.col("__passenger"), "left"))
    rules = F.array_sort(F.array_compact(F.array(
        F.when(F.col("flight_id").isNotNull() & F.col("__has_flight").isNull(), F.lit("flight_fk")),
        F.when(F.col("passenger_id").isNotNull() & F.col("__has_passenger").isNull(), F.lit("passenger_fk")),
        F.when(exceeds_length("seat_number", 4), F.lit("seat_length")),
        F.when(~F.col("status").isin(list(BOOKING_STATUSES)), F.lit("status")))))
    return joined.select(*bookings.columns, rules.alias("rules"))


def quarantine_query(bookings: DataFrame, flights: DataFrame, passengers: DataFrame, sink: str,
                     checkpoint: str, once: bool = True) -> StreamingQuery:
    """Validate arriving bookings; clean rows and rejected rows with their rules, once each."""
    out = BatchSink(sink)

    def each(df: DataFrame, batch_id: int) -> None:
        arrived = out.stage(batch_id, df, flights.sparkSession)
        df = out.stage(batch_id, booking_rules(arrived, flights, passengers))
        out.write(batch_id, {"clean": df.where(F.size("rules") == 0).drop("rules"),
                             "quarantine": df.where(F.size("rules") > 0).select("booking_id", "rules")})

    return _start(bookings.dropDuplicates(["booking_id"]).writeStream.foreachBatch(each), checkpoint, once)


def quarantine_bookings_stream(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = new_location(spark, "quarantine_bookings_stream")
    _run_twice(lambda: quarantine_query(read_stream(spark, root, "bookings"), t.raw("flights"),
                                        t.raw("passengers"), f"{base}/sink", f"{base}/checkpoint"))
    return BatchSink(f"{base}/sink").read(spark, "quarantine").select("booking_id", "rules")


def book_query(requests: DataFrame, flights: DataFrame, passengers: DataFrame, run_date: dt.date,
               last_id: int, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Book arriving requests with the batch job's rules; ids continue across batches.

    Each batch numbers its accepted requests after the last id issued by the batch before it (kept
    in a one-row ``ledger`` output), so a replayed batch issues the same ids and no id is ever reused.
    """
    out = BatchSink(sink)

    def each(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        ledger = out.previous(spark, "ledger", batch_id)
        prev = last_id if ledger is None else ledger.first()["last_id"]
        arrived = out.stage(batch_id, df, flights.sparkSession)
        df = out.stage(batch_id, request_rules(arrived, flights, passengers))
        accepted = df.where(F.size("rules") == 0).drop("rules")
        count = accepted.count()
        booked = booking_rows(assign_ids(accepted, "booking_id", ["requested_at", "request_id"], prev), run_date)
        mark = spark.createDataFrame([(prev + count,)], "last_id bigint")
        out.write(batch_id, {"bookings": booked, "rejects": df.where(F.size("rules") > 0), "ledger": mark})

    return _start(requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(each), checkpoint, once)


def book_flights_stream(spark: SparkSession, root: str, run_date: dt.date | None = None,
                        last_id: int | None = None) -> DataFrame:
    t = Tables(spark, root)
    day = run_date or write_context().today
    if last_id is None:
        row = t.raw("bookings").agg(F.max("booking_id").alias("m")).first()
        last_id = int(row["m"] or 0)
    base = new_location(spark, "book_flights_stream")
    _run_twice(lambda: book_query(read_stream(spark, root, "booking_requests"), t.raw("flights"),
                                  t.raw("passengers"), day, last_id, f"{base}/sink", f"{base}/checkpoint"))
    return BatchSink(f"{base}/sink").read(spark, "bookings").select(
        "request_id", "booking_id", "flight_id", "passenger_id", "booking_date", "seat_number", "status")


# ---------------------------------------------------------------- requests over time


def hourly_requests_query(requests: DataFrame, sink: str, checkpoint: str, waiting: str = "14 days",
                          once: bool = True) -> StreamingQuery:
    """Distinct requests per hour of request time, late ones included.

    A window is reported once the latest request time seen is more than ``waiting`` past its end; a
    request that arrives for it later has its row reported again, corrected.  Until then it is kept
    in the ``pending`` output, which each batch takes over from the one before.
    """
    hour = F.window("requested_at", "1 hour")
    counts = (requests.dropDuplicates(["request_id"]).groupBy(hour.alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("latest"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "requests", "latest"))
    out = BatchSink(sink)

    def each(df: DataFrame, batch_id: int) -> None:
        df = out.stage(batch_id, df)
        waited = out.previous(df.sparkSession, "pending", batch_id)
        seen = df.agg(F.max("latest").alias("latest"))
        if waited is not None:
            seen = seen.union(out.previous(df.sparkSession, "seen", batch_id)).agg(F.max("latest").alias("latest"))
            df = df.unionByName(waited.join(df, "window_start", "left_anti"))
        latest = seen.first()["latest"]
        over = F.col("window_end") + F.expr(f"INTERVAL {waiting}") < F.lit(latest).cast("timestamp_ntz")
        over = F.coalesce(over, F.lit(False))
        out.write(batch_id, {"reported": df.where(over), "pending": df.where(~over), "seen": seen})

    return _start(counts.writeStream.outputMode("update").foreachBatch(each), checkpoint, once)


def read_hourly_requests(spark: SparkSession, sink: str) -> DataFrame:
    """The latest report of every window, and the windows still pending now that the input has ended."""
    reports = BatchSink(sink).read(spark, "reported").unionByName(BatchSink(sink).read(spark, "pending"))
    last = reports.groupBy("window_start", "window_end").agg(F.max_by("requests", "batch_id").alias("requests"))
    return last.select("window_start", "window_end", F.col("requests").cast("bigint").alias("requests"))


def request_counts_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour after the whole input has been streamed, however late some of them came."""
    base = new_location(spark, "request_counts_hourly_stream")
    _run_twice(lambda: hourly_requests_query(read_stream(spark, root, "booking_requests"),
                                             f"{base}/sink", f"{base}/checkpoint"))
    return read_hourly_requests(spark, f"{base}/sink")


def lateness_query(requests: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Flag each arriving request whose time is behind the latest request time seen before it.

    Arrival order is file order and, within a file, row order.  Each batch carries the latest
    time of all batches before it in a one-row ``high_water`` output.
    """
    arrivals = requests.select(
        "*", F.col("_metadata.file_modification_time").alias("__file_time"),
        F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    out = BatchSink(sink)

    def each(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        mark = out.previous(spark, "high_water", batch_id)
        prev = None if mark is None else mark.first()["latest"]
        flagged = out.stage(batch_id, flag_late(df, ["__file_time", "__file", "__row"], prev))
        latest = flagged.agg(F.max("requested_at").alias("latest"))
        if prev is not None:
            latest = latest.select(F.greatest("latest", F.lit(prev).cast("timestamp_ntz")).alias("latest"))
        out.write(batch_id, {"flags": flagged.drop("__file_time", "__file", "__row"), "high_water": latest})

    return _start(arrivals.writeStream.foreachBatch(each), checkpoint, once)


def flag_late(df: DataFrame, arrival_order: list[str], before=None) -> DataFrame:
    """Add ``latest_seen`` (latest request time among earlier arrivals), ``late`` and ``behind``."""
    marked = max_before(df, "requested_at", arrival_order, "latest_seen")
    if before is not None:
        seen = F.greatest(F.col("latest_seen"), F.lit(before).cast("timestamp_ntz"))
        marked = marked.withColumn("latest_seen", seen)
    late = F.coalesce(F.col("requested_at") < F.col("latest_seen"), F.lit(False))
    return marked.withColumns({
        "late": late,
        "behind": F.when(late, F.col("latest_seen") - F.col("requested_at")),
    })


def request_lateness_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the latest time seen before it arrived and whether it is late."""
    base = new_location(spark, "request_lateness_stream")
    _run_twice(lambda: lateness_query(read_stream(spark, root, "booking_requests"), f"{base}/sink",
                                      f"{base}/checkpoint"))
    flags = BatchSink(f"{base}/sink").read(spark, "flags")
    return flags.select("request_id", "requested_at", "latest_seen", "late", "behind")


# ---------------------------------------------------------------- products upsert


def upsert_query(products: DataFrame, changes: DataFrame, target: str, checkpoint: str,
                 once: bool = True) -> StreamingQuery:
    """Merge a streaming, out-of-order change feed into the products table at ``target``.

    The per-product aggregates of the batch fold are maxima and sets, so the streaming
    aggregation merges batches in any arrival order and a copy changes nothing.  In update
    mode a batch yields the complete aggregate of each product it touched.  The table is kept in
    parts, of which only those with a touched product are rewritten, with these products refolded
    from their starting rows.  A replayed batch refolds the same products from the same aggregates,
    which gives the same rows.
    """
    state = fold_aggregates(changes, "product_id", PRODUCT_VALUES, with_inserts=True)
    table = products_table(products, target)
    batches = BatchSink(f"{target}/_batches")

    def each(df: DataFrame, batch_id: int) -> None:
        df = batches.stage(batch_id, df)
        touched = df.select("product_id")

        def refold(rows: DataFrame) -> DataFrame:
            starting = products.join(touched, "product_id", "left_semi")
            refolded = fold_finish(starting, df, "product_id", PRODUCT_VALUES)
            return rows.join(touched, "product_id", "left_anti").unionByName(refolded).select(*PRODUCTS.names)

        table.update(touched, refold)

    return _start(state.writeStream.outputMode("update").foreachBatch(each), checkpoint, once)


def products_table(products: DataFrame, target: str) -> PartedTable:
    """The upserted products at ``target``, which start as ``products``."""
    return PartedTable(products.select(*PRODUCTS.names), target, "products", "product_id")


def products_apply_changes_stream(spark: SparkSession, root: str) -> DataFrame:
    products = Tables(spark, root).raw("products")
    base = new_location(spark, "products_apply_changes_stream")
    _run_twice(lambda: upsert_query(products, read_stream(spark, root, "product_changes"),
                                    f"{base}/table", f"{base}/checkpoint"))
    return products_table(products, f"{base}/table").read(spark)


__all__ = ["BOOKINGS", "audit_stream", "book_flights_stream", "bookings_stream_counts",
           "products_apply_changes_stream", "quarantine_bookings_stream", "request_counts_hourly_stream",
           "request_lateness_stream"]

"""Structured Streaming jobs fed by arriving receipt and order-line files.

Sources are folders of staged Parquet files (all-text, the staging schema);
new files are picked up as they land.  Every job keeps its progress and its
state in a checkpoint folder, so a stopped job restarted on the same
checkpoint continues without losing or double counting rows:

* receipts are deduplicated by ``receipt_id`` in streaming state, so a
  repeated receipt never counts twice;
* no watermark is set: late receipts are never dropped, at the price of
  keeping one state entry per receipt id (or per order line);
* supplier lateness is maintained incrementally: the last receipt date of each
  line is stored, only the change of a line's contribution is passed on, and
  per-supplier totals absorb it;
* results are written by ``foreachBatch`` into a
  :class:`~supplyscope.sources.tables.TableStore`; replacing a result table
  is idempotent, so a micro-batch replayed after a failure gives the same
  table.

Order-line cleansing keeps the surviving raw row per line in streaming state
(``max`` over the whole row, the same survivor rule as batch cleansing, so
the result does not depend on arrival order) and adds changed lines to a
table whose newest row per line is current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplyscope.functions.domain import delay_days, week_start
from supplyscope.functions.ratios import percent
from supplyscope.plans.cleanse import flag_lines, load_ts_column, typed_columns
from supplyscope.sources.specs import PO_LINES, RECEIPTS
from supplyscope.sources.tables import TableStore


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source_dir: str, spec, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of staged rows from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(spec.staging_schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def run(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str, until_done: bool = True
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``until_done`` process what is
    available now and return when it is done.

    State grows with the number of receipts and order lines, so it is kept in
    RocksDB on the executors' disks; Spark's default store holds it on their heaps."""
    writer = stream.writeStream.foreachBatch(on_batch).outputMode(mode).option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    usual = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        conf.set(STATE_STORE, usual)
    if until_done:
        query.awaitTermination()
    return query


def _clean_receipts(stream: DataFrame) -> DataFrame:
    """Repeated receipt ids dropped (first arrival kept), then typed."""
    return stream.dropDuplicates(["receipt_id"]).select(*typed_columns(stream, RECEIPTS))


def receipts_rejects_stream(
    spark: SparkSession, source_dir: str, lines: DataFrame, store: TableStore, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running received and rejected quantity and reject share per supplier.

    ``lines`` is the stored table of kept lines (one per line id); unpaired
    receipts drop out.
    """
    receipts = _clean_receipts(read_stream(spark, source_dir, RECEIPTS, files_per_trigger))
    paired = receipts.where(F.col("po_line_id").isNotNull()).join(lines.select("po_line_id", "supplier_id"), "po_line_id")
    totals = paired.groupBy("supplier_id").agg(
        F.sum("qty_received").cast("bigint").alias("qty_received_total"),
        F.sum("qty_rejected").cast("bigint").alias("qty_rejected_total"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(
            "supplier_id",
            "qty_received_total",
            "qty_rejected_total",
            percent(F.col("qty_rejected_total"), F.col("qty_received_total")).alias("reject_share_pct"),
        )
        store.replace_layer("stream", {"supplier_rejects": result})

    return run(totals, publish, checkpoint, "complete")


def weekly_receipts_stream(
    spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Receipts and received quantity per warehouse and calendar week."""
    receipts = _clean_receipts(read_stream(spark, source_dir, RECEIPTS, files_per_trigger))
    weekly = receipts.groupBy("warehouse", week_start(F.col("receipt_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("qty_received").cast("bigint").alias("qty_received_total")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace_layer("stream", {"warehouse_weekly_receipts": batch})

    return run(weekly, publish, checkpoint, "complete")


def _lines_changed(newest: DataFrame, lines: DataFrame, before: DataFrame) -> DataFrame:
    """Order lines whose last receipt date is new or later than ``before``, with
    the change in what each adds to its supplier's totals."""
    known = before.groupBy("po_line_id").agg(F.max("last_receipt_date").alias("_before"), F.count(F.lit(1)).alias("_times"))
    found = newest.join(known, "po_line_id", "left").join(lines.select("po_line_id", "supplier_id", "promised_delivery_date"), "po_line_id")
    is_new, last, old = F.col("_times").isNull(), F.col("last_receipt_date"), F.col("_before")
    later = last.isNotNull() & (old.isNull() | (last > old))
    delay, old_delay = delay_days(last, F.col("promised_delivery_date")), delay_days(old, F.col("promised_delivery_date"))
    return found.where(is_new | later).select(
        "po_line_id",
        "last_receipt_date",
        "supplier_id",
        is_new.cast("long").alias("d_lines"),
        ((delay > 0).cast("long") - (old_delay > 0).cast("long")).alias("d_delayed"),
        (delay - old_delay).cast("long").alias("d_delay_sum"),
        delay.alias("delay"),
    )


def supplier_delay_stream(
    spark: SparkSession, source_dir: str, lines: DataFrame, store: TableStore, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Supplier lateness kept current as receipts arrive, incrementally.

    A stored table holds the last receipt date of every received order line, a
    batch per trigger.  A receipt that raises it changes the line's
    contribution (a new received line, a line turning late, more days late).
    Each micro-batch adds its changes, summed per supplier, to the stored
    per-supplier totals; of the lines received earlier it reads only ids and
    dates.  The totals record the last applied batch, and a batch is compared
    with the dates of the batches before it, so one replayed after a failure is
    not added twice.  Days late only grow, so the maximum is kept with ``max``.
    """
    receipts = read_stream(spark, source_dir, RECEIPTS, files_per_trigger)
    typed = receipts.where(F.col("po_line_id").isNotNull()).select(*typed_columns(receipts, RECEIPTS))
    dated = typed.select("po_line_id", "receipt_date")

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = None
        if store.exists("stream", "supplier_delay_totals"):
            previous = store.read("stream", "supplier_delay_totals")
            applied = previous.agg(F.max("_batch")).first()[0]
            if applied is not None and applied >= batch_id:
                return
        newest = batch.groupBy("po_line_id").agg(F.max("receipt_date").alias("last_receipt_date"))
        before = newest.where(F.lit(False))
        if store.exists("stream", "line_receipt_dates"):
            before = store.read("stream", "line_receipt_dates").where(F.col("_batch") < batch_id)
        changes = _lines_changed(newest, lines, before).withColumn("_batch", F.lit(batch_id).cast("long"))
        deltas = store.append_batch("stream", "line_receipt_dates", changes, batch_id).groupBy("supplier_id").agg(
            F.sum("d_lines").alias("lines_total"),
            F.sum("d_delayed").alias("lines_delayed"),
            F.sum("d_delay_sum").alias("delay_sum"),
            F.max("delay").alias("max_delay_days"),
        )
        if previous is not None:
            deltas = previous.drop("_batch").unionByName(deltas)
        totals = deltas.groupBy("supplier_id").agg(
            F.sum("lines_total").cast("bigint").alias("lines_total"),
            F.sum("lines_delayed").cast("bigint").alias("lines_delayed"),
            F.sum("delay_sum").cast("bigint").alias("delay_sum"),
            F.max("max_delay_days").cast("int").alias("max_delay_days"),
        )
        store.replace_layer("stream", {"supplier_delay_totals": totals.withColumn("_batch", F.lit(batch_id).cast("long"))})

    return run(dated, publish, checkpoint, "append")


def current_supplier_delay(store: TableStore) -> DataFrame:
    """The running lateness per supplier from the stored totals."""
    totals = store.read("stream", "supplier_delay_totals")
    return totals.select(
        "supplier_id",
        "lines_total",
        "lines_delayed",
        percent(F.col("lines_delayed"), F.col("lines_total")).alias("delayed_share_pct"),
        "max_delay_days",
    )


def lines_cleanse_stream(
    spark: SparkSession,
    source_dir: str,
    stg_contracts: DataFrame,
    store: TableStore,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Cleanse arriving order lines into a table with one current row per
    line id, upserted per micro-batch.

    Streaming state keeps the surviving raw row per line; each micro-batch
    cleanses the lines whose survivor changed and adds them, as a partition of
    their own, to a table of changes.  :func:`current_lines` reads the newest
    change per line.  Replaying a batch appends identical rows, which the
    read resolves to one.
    """
    stream = read_stream(spark, source_dir, PO_LINES, files_per_trigger)
    cols = PO_LINES.column_names
    survivors = stream.groupBy("po_line_id").agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_row")).select("_row.*")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The state has left one row per line, so nothing is deduplicated here.
        cleansed = flag_lines(batch.select(*typed_columns(batch, PO_LINES)), stg_contracts, "exists").withColumn("load_dttm", load_ts_column(None))
        store.append_batch("stream", "po_line_changes", cleansed.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    return run(survivors, publish, checkpoint, "update")


def current_lines(store: TableStore) -> DataFrame:
    """The newest row per line id."""
    changes = store.read("stream", "po_line_changes")
    cols = [c for c in changes.columns if c != "_batch"]
    newest = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in cols])).alias("_row")
    return changes.groupBy("po_line_id").agg(newest).select(*[F.col(f"_row.{c}").alias(c) for c in cols])

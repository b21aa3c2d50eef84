"""Streaming versions of the lending jobs.

* ``start_collateral_status``  values pledges as they land (stream-static joins
  against the client master and the quote moves) and appends the status rows.
* ``start_pledge_dedup``       passes each distinct pledge row on once.
* ``DayExposure``              per-stock, per-day totals, each day emitted when
  it closes (three days after it ends); late rows are counted and ignored.
* ``ClientDailyTotals``        each client's daily totals, kept current as
  pledges (late ones included) land.
* ``LoanMarginCalls``          margin calls on clients whose loans outgrow their
  pledged value, opened, escalated and closed as pledges land.
* ``QuoteMoves``               current quotes and their day-over-day moves, as
  quotes and restatements land.

The last four run per micro-batch (``foreachBatch``).  Each batch adds its
partial aggregates to a table as a partition of its own (``Partials``), so a
retried batch replaces exactly its own contribution; now and then, earlier
partitions are merged.  The current totals are the sums of all partials, so
they are the same however the rows are batched, and a stop at any moment
neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmark import lending
from lendmark.functions.expressions import is_iso_date, iso_date, money_decimal
from lendmark.loans import daily_pledges, latest_prices, loan_to_value, margin_calls
from lendmark.operators.joins import bounded_broadcast, lookup_left
from lendmark.risk import reported_in_time
from lendmark.sources.files import overwrite_parquet
from lendmark.sources.schemas import (
    BORROWER_COLUMNS,
    PLEDGE_COLUMNS,
    PLEDGE_FEED_COLUMNS,
    PLEDGES_SCHEMA,
    QUOTE_COLUMNS,
    QUOTE_FEED_COLUMNS,
    QUOTES_SCHEMA,
)
from lendmark.streaming.partials import BATCH, DistinctRows, Partials, dealt, sums_by

DAY = "day"  # partition column: 'd' + the day text
SECONDS_PER_DAY = 86_400


def _day_key(column: str = "date"):
    return F.concat(F.lit("d"), F.col(column))


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


# ---------------------------------------------------------------- status ---


def collateral_status_stream(pledges: DataFrame, borrowers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Status rows of landing pledges whose client is known: the same 17
    columns and rules as the batch valuation, borrowers without pledges aside
    (a stream cannot show absence)."""
    b = bounded_broadcast(borrowers.select(*BORROWER_COLUMNS))
    known = pledges.select(*PLEDGE_FEED_COLUMNS).join(b, "client_id", "inner")
    return (
        lookup_left(known, lending.quotes_with_moves(quotes), lending.QUOTE_KEY)
        .withColumn("collateral_value", F.col("quantity") * F.col("price"))
        .withColumn("collateral_fluctuation", F.col("collateral_value") - F.col("prev_close"))
        .select(*lending.COLLATERAL_STATUS_COLUMNS)
    )


def start_collateral_status(
    pledges: DataFrame, borrowers: DataFrame, quotes: DataFrame, output_path: str, checkpoint: str
) -> StreamingQuery:
    """Append status rows to a Parquet table (exactly-once file sink)."""
    return (
        collateral_status_stream(pledges, borrowers, quotes)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output_path)
    )


# ----------------------------------------------------------------- dedup ---


def start_pledge_dedup(pledges: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct pledge row (all seven columns, NULLs equal) once.

    A resent copy may arrive any time later, so seen rows are kept in the
    checkpointed state store without an expiry; the state is partitioned by
    row across the shuffle partitions, and kept on disk, as it outgrows memory.
    """
    conf, setting = pledges.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(setting, None)
    conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return (
            pledges.select(*PLEDGE_COLUMNS)
            .dropDuplicates(PLEDGE_COLUMNS)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(output_path)
        )
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


# ---------------------------------------------------------- day exposure ---


class DayExposure:
    """Per (symbol, day) pledge totals from the landing stream.

    A row counts when its symbol is set, its day is a valid yyyy-MM-dd date
    and it landed before 00:00 UTC three days after that day; other valid
    rows are late and only counted in the late-row table.  A day is closed once
    some landed row is at or past its closing time; closed days are written to the
    ``exposure`` table, partitioned by day, and again only if a counted row lands
    later.  ``read`` returns all days, those still open included.
    """

    def __init__(self, output_dir: str, close_after_days: int = 3):
        self.output_dir = output_dir
        self.close_after_days = close_after_days
        self.partials = Partials(os.path.join(output_dir, "partials"), sums_by(DAY, "symbol", "date", "client_id"))
        self.late = Partials(os.path.join(output_dir, "late_rows"), sums_by(DAY, "date"))
        self.clock = os.path.join(output_dir, "clock")
        self.result = os.path.join(output_dir, "exposure")

    def _closing_time(self):
        days = F.unix_date(iso_date("date")).cast("bigint") + F.lit(self.close_after_days)
        return F.timestamp_seconds(days * F.lit(SECONDS_PER_DAY))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The closing time is NULL, and the row neither counted nor late, unless its day is a date.
        rows = batch.withColumn("_closes", F.when(F.col("symbol").isNotNull(), self._closing_time()))
        counted = F.col("received_at") < F.col("_closes")
        # A row per day with late rows, and one for all other rows: what else is asked of the batch follows from them.
        landed = (
            rows.groupBy(F.when(~counted, F.col("date")).alias("date"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.count_if(counted).alias("counted"), F.max("received_at").alias("latest"))
            .persist()
        )
        self.late.add(landed.where(F.col("date").isNotNull()).select("date", "late_rows", _day_key().alias(DAY)), batch_id)
        count, seen = landed.agg(F.coalesce(F.sum("counted"), F.lit(0)), F.max("latest")).first()
        landed.unpersist()
        partials = (
            dealt(rows.where(counted).select("symbol", "date", "client_id", "quantity"), "symbol", "date", "client_id", count=count)
            .groupBy("symbol", "date", "client_id")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("quantity").cast("bigint").alias("q"),
                F.count("quantity").alias("qn"),
            )
            .withColumn(DAY, _day_key())
        )
        self.partials.add(partials, batch_id)
        now = self._advance_clock(spark, seen)
        self._emit_closed_days(spark, batch_id, now)

    def _advance_clock(self, spark: SparkSession, seen):
        """The latest landing time seen so far, kept as a single row; taking
        the maximum again on a retried batch changes nothing."""
        stored = _read_or_none(spark, self.clock)
        before = stored.agg(F.max("clock")).first()[0] if stored is not None else None
        now = max([t for t in (before, seen) if t is not None], default=None)
        if now is not None and now != before:
            spark.createDataFrame([(now,)], "clock timestamp").write.mode("overwrite").parquet(self.clock)
        return now

    def _emit_closed_days(self, spark: SparkSession, batch_id: int, now) -> None:
        known = self.partials.read(spark)
        if now is None or known is None:
            return
        closing = F.timestamp_seconds(
            (F.unix_date(F.to_date(F.substring(F.col(DAY), 2, 10))).cast("bigint") + F.lit(self.close_after_days))
            * F.lit(SECONDS_PER_DAY)
        )
        totals = self._unwritten_totals(known, _read_or_none(spark, self.result), closing <= F.lit(now), F.col(BATCH) == batch_id)
        if totals is not None:
            _overwrite_partitions(totals.hint("rebalance", DAY), self.result, DAY)

    def _unwritten_totals(self, known: DataFrame, emitted: DataFrame | None, wanted: Column, again: Column) -> DataFrame | None:
        """The totals of the ``wanted`` days that aren't written yet, or have a row to be written ``again``."""
        days = known.groupBy(DAY).agg(F.max(again).alias("again"), F.count(F.lit(1)).alias("rows")).where(wanted)
        if emitted is not None:
            written = emitted.select(DAY).distinct().withColumn("written", F.lit(True))
            days = days.join(written, DAY, "left").where(F.col("again") | F.col("written").isNull())
        # The days may come from the table that is about to be written: settle them first.
        days = days.select(DAY, "rows").checkpoint(eager=True)
        count = days.agg(F.sum("rows")).first()[0]
        # Days are few, however many rows they have.
        return self._totals(known.join(F.broadcast(days.select(DAY)), DAY, "left_semi"), count) if count else None

    @staticmethod
    def _totals(partials: DataFrame, count: int | None = None) -> DataFrame:
        per_client = dealt(partials, "symbol", "date", "client_id", count=count).groupBy("symbol", "date", "client_id").agg(
            F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum("qn").alias("qn")
        )
        totals = per_client.groupBy("symbol", "date").agg(
            F.sum("n").cast("bigint").alias("positions"),
            F.when(F.sum("qn") > 0, F.sum("q")).cast("bigint").alias("total_quantity"),
            F.count("client_id").alias("clients"),
        )
        return totals.select(_day_key().alias(DAY), "*")

    def start(self, pledges: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            pledges.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The totals of every day with a counted row, closed or still open.

        Closed days come from the ``exposure`` table, only the others are added up here.
        """
        cols = ["symbol", "date", "positions", "total_quantity", "clients"]
        partials = self.partials.read(spark)
        if partials is None:
            return spark.createDataFrame(
                [], "symbol string, date string, positions bigint, total_quantity bigint, clients bigint"
            )
        emitted = _read_or_none(spark, self.result)
        if emitted is None:
            return self._totals(partials).select(*cols)
        still_open = self._unwritten_totals(partials, emitted, F.lit(True), F.lit(False))
        return emitted.select(*cols) if still_open is None else emitted.select(*cols).unionByName(still_open.select(*cols))

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """Late rows dropped so far, per day."""
        late = self.late.read(spark)
        if late is None:
            return spark.createDataFrame([], "date string, late_rows bigint")
        return late.groupBy("date").agg(F.sum("late_rows").cast("bigint").alias("late_rows"))


# ------------------------------------------------------ client day totals ---


class ClientDailyTotals:
    """Each client's daily pledged quantity and value, kept current as pledges
    land (late rows update their day).  The client master and the quotes are
    fixed tables joined to each micro-batch."""

    def __init__(self, output_dir: str, borrowers: DataFrame, quotes: DataFrame):
        # The lookups are size-checked once, not in every micro-batch.
        self.client_ids = bounded_broadcast(borrowers.select("client_id"))
        self.quotes = bounded_broadcast(quotes.select(*QUOTE_FEED_COLUMNS))
        self.partials = Partials(os.path.join(output_dir, "partials"), sums_by("client_id", "date"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        known = batch.select(*PLEDGE_FEED_COLUMNS).join(self.client_ids, "client_id", "left_semi")
        valued = (
            known.join(self.quotes, lending.QUOTE_KEY, "left")
            .withColumn("collateral_value", F.col("quantity") * F.col("price"))
            .where(F.col("date").isNotNull())
        )
        partials = valued.groupBy("client_id", "date").agg(
            F.count(F.lit(1)).alias("positions"),
            F.count("collateral_value").alias("priced_positions"),
            F.sum("quantity").cast("bigint").alias("q"),
            F.count("quantity").alias("qn"),
            F.sum(money_decimal("collateral_value")).alias("v"),
        )
        self.partials.add(partials, batch_id)

    def start(self, pledges: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            pledges.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Every client's totals by day, from all batches so far."""
        partials = self.partials.read(spark)
        if partials is None:
            return spark.createDataFrame(
                [],
                "client_id bigint, date string, positions bigint, priced_positions bigint, "
                "total_quantity bigint, total_value double",
            )
        return dealt(partials, "client_id", "date").groupBy("client_id", "date").agg(
            F.sum("positions").cast("bigint").alias("positions"),
            F.sum("priced_positions").cast("bigint").alias("priced_positions"),
            F.when(F.sum("qn") > 0, F.sum("q")).cast("bigint").alias("total_quantity"),
            F.sum("v").cast("double").alias("total_value"),
        )


# ------------------------------------------------------ loan margin calls ---


class LoanMarginCalls:
    """Margin calls on clients whose loans outgrow their pledged value, as pledges land.

    A pledge counts if it is received before midnight UTC three days after its date, and
    resent rows count once: each batch is compared with the rows stored before.  Each batch adds its
    sums per client and day; the calls then follow from the sums of all batches, so a late
    pledge also corrects calls that it should have opened, closed or changed.  The ``calls``
    table holds each call once and is written anew with every batch.  A call escalates once
    any client's pledges reach the day it is due.
    """

    def __init__(
        self, output_dir: str, borrowers: DataFrame, quotes: DataFrame, loans: DataFrame,
        *, limit: float = 0.8, escalate_after: int = 7, count_days: int = 3,
    ):
        # The prices are size-checked once, not in every micro-batch.
        self.borrowers, self.prices, self.loans = borrowers, latest_prices(quotes), loans
        self.limit, self.escalate_after, self.count_days = limit, escalate_after, count_days
        self.partials = Partials(os.path.join(output_dir, "partials"), sums_by("client_id", "date"))
        self.seen = DistinctRows(os.path.join(output_dir, "pledges_seen"), PLEDGES_SCHEMA)
        self.calls = os.path.join(output_dir, "calls")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(is_iso_date("date") & reported_in_time(self.count_days))
        # Counting all rows of the batch is cheap, as no dates are parsed for it.
        new = self.seen.add(counted, batch_id, count=batch.count())
        self.partials.add(daily_pledges(new, self.prices), batch_id)
        partials = self.partials.read(batch.sparkSession)
        if partials is not None:
            overwrite_parquet(self._current(partials), self.calls)

    def _current(self, partials: DataFrame) -> DataFrame:
        latest, count = partials.agg(F.max("date"), F.count(F.lit(1))).first()
        daily = dealt(partials, "client_id", "date", count=count).groupBy("client_id", "date").agg(F.sum("value").alias("value"), F.sum("unpriced").alias("unpriced"))
        return margin_calls(loan_to_value(self.borrowers, daily, self.loans), latest, self.limit, self.escalate_after)

    def start(self, pledges: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            pledges.select(*PLEDGE_COLUMNS).writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All calls so far."""
        stored = _read_or_none(spark, self.calls)
        kinds = "client_id bigint, call int, opened_date string, escalated_date string, closed_date string, peak double"
        return spark.createDataFrame([], kinds) if stored is None else stored


# ------------------------------------------------------------ quote moves ---


class QuoteMoves:
    """Current quotes (one per symbol and day, latest landed) and their moves.

    Each batch stores its own latest quotes.  The moves are computed over the
    latest of all batches, so a restated low also corrects the next day's
    ``prev_close``.
    """

    def __init__(self, output_dir: str):
        self.quotes = Partials(os.path.join(output_dir, "quotes"), lending.latest_quotes)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quotes.add(lending.latest_quotes(batch.select(*QUOTE_COLUMNS)), batch_id)

    def start(self, quotes: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            quotes.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        stored = self.quotes.read(spark)
        quotes = spark.createDataFrame([], QUOTES_SCHEMA) if stored is None else stored.select(*QUOTE_COLUMNS)
        return lending.quote_price_change(lending.latest_quotes(quotes)).select(*lending.QUOTE_MOVE_COLUMNS)

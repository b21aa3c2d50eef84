"""Pledges valued while both pledges and quotes are still landing.

Both feeds are one stream, so each micro-batch holds new rows of either kind.  New pledges meet
all quotes remembered so far, and new quotes all pledges that still wait; every pair is found
in the batch that brings its later half, and only there.  A batch writes its pledges, its
quotes and its results as partitions of its own, so a retried one replaces just these.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmark.functions.expressions import market_value
from lendmark.operators.joins import bounded_broadcast

BATCH = "batch"
PLEDGE = ["client_id", "symbol", "date", "quantity", "received_at"]
QUOTE = ["symbol", "date", "price", "quote_received_at"]
PLEDGE_ID = ["from_batch", "row"]
PLEDGES = "client_id bigint, symbol string, date string, quantity int, received_at timestamp, row bigint, batch bigint"
QUOTES = "symbol string, date string, price double, quote_received_at timestamp, batch bigint"
VALUED = "from_batch bigint, row bigint, client_id bigint, symbol string, date string, quantity int, received_at timestamp, price double, quote_received_at timestamp, batch bigint"


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


class LiveValuation:
    """Every pledge of a known client with each quote of its stock and day that lands in time.

    A quote counts if it is received at most ``wait_days`` after the pledge and at most
    ``look_back_days`` before it; k such quotes give k rows.  A pledge without any gets one row
    with null quote columns once its wait is over, and until then ``read`` shows it that way.

    Rows may land in any order, as long as none lands after rows that are more than
    ``disorder_days`` younger.  What can't find a partner any more is never read again.
    """

    def __init__(self, output_dir: str, borrowers: DataFrame, *, wait_days: int = 2, look_back_days: int = 90, disorder_days: int = 800):
        self.client_ids = bounded_broadcast(borrowers.select("client_id"))
        self.wait_days, self.look_back_days, self.disorder_days = wait_days, look_back_days, disorder_days
        self.pledges, self.quotes, self.results, self.clock = (os.path.join(output_dir, name) for name in ("pledges", "quotes", "valued", "clock"))

    @staticmethod
    def _add(rows: DataFrame, table: str, batch_id: int) -> None:
        writer = rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BATCH).parquet(table)

    def _latest(self, spark: SparkSession, before: int | None = None) -> Column:
        """When the youngest row was received, of all batches or those ``before`` one."""
        clock = spark.read.schema(f"latest timestamp, {BATCH} bigint").parquet(self.clock)
        latest = clock.where(F.lit(True) if before is None else F.col(BATCH) < before).agg(F.max("latest")).first()[0]
        return F.coalesce(F.lit(latest).cast("timestamp"), F.lit("0001-01-01").cast("timestamp"))

    def _over(self) -> Column:
        return F.col("received_at") + _days(self.wait_days + self.disorder_days)

    @staticmethod
    def _unvalued(pledges: DataFrame) -> DataFrame:
        return pledges.select(*PLEDGE_ID, *PLEDGE, F.lit(None).cast("double").alias("price"), F.lit(None).cast("timestamp").alias("quote_received_at"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.where("is_pledge").join(self.client_ids, "client_id", "left_semi").select(*PLEDGE)
        self._add(known.withColumn("row", F.monotonically_increasing_id()), self.pledges, batch_id)
        self._add(batch.where("NOT is_pledge").select("symbol", "date", "price", F.col("received_at").alias("quote_received_at")), self.quotes, batch_id)
        self._add(batch.agg(F.max("received_at").alias("latest")), self.clock, batch_id)
        before, now = self._latest(spark, batch_id), self._latest(spark, batch_id + 1)

        new = F.col(BATCH) == batch_id
        pledges = self._stored_pledges(spark).where(F.col("from_batch") <= batch_id).where((F.col("from_batch") == batch_id) | (self._over() > before))
        useful = F.col("quote_received_at") + _days(self.look_back_days + self.disorder_days) > before
        quotes = spark.read.schema(QUOTES).parquet(self.quotes).where(F.col(BATCH) <= batch_id).where(new | useful)
        in_time = F.col("quote_received_at").between(F.col("received_at") - _days(self.look_back_days), F.col("received_at") + _days(self.wait_days))
        pairs = pledges.join(quotes, ["symbol", "date"]).where(in_time & ((F.col("from_batch") == batch_id) | new))
        pairs = pairs.select(*PLEDGE_ID, *PLEDGE, "price", "quote_received_at")
        self._add(pairs, self.results, batch_id)

        # Their wait is over and they have found no quote in this batch or an earlier one.
        ended = pledges.where(self._over() <= now)
        if not ended.isEmpty():
            valued = spark.read.schema(VALUED).parquet(self.results).where((F.col(BATCH) <= batch_id) & F.col("quote_received_at").isNotNull())
            alone = self._unvalued(ended.join(valued, PLEDGE_ID, "left_anti"))
            # Settled first, as they join the partition that they are worked out from.
            self._add(pairs.union(alone).checkpoint(), self.results, batch_id)

    def _stored_pledges(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PLEDGES).parquet(self.pledges).withColumnRenamed(BATCH, "from_batch")

    def start(self, pledges: DataFrame, quotes: DataFrame, checkpoint: str) -> StreamingQuery:
        landed = pledges.select(F.lit(True).alias("is_pledge"), *PLEDGE, F.lit(None).cast("double").alias("price")).unionByName(
            quotes.select(F.lit(False).alias("is_pledge"), "symbol", "date", "received_at", "price"), allowMissingColumns=True
        )
        return landed.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """All valued pledges, and those that have found no quote so far; needs a batch to have run."""
        results = spark.read.schema(VALUED).parquet(self.results)
        waiting = self._stored_pledges(spark).where(self._over() > self._latest(spark)).join(results, PLEDGE_ID, "left_anti")
        rows = results.drop(BATCH).unionByName(self._unvalued(waiting))
        valued_at = F.when(F.col("quote_received_at").isNotNull(), F.greatest("received_at", "quote_received_at"))
        return rows.select(*PLEDGE, "price", "quote_received_at", valued_at.alias("valued_at"), market_value().alias("collateral_value"))

"""Declared schemas of the lending feeds and the stored tables.

Every field is nullable: feeds arrive dirty, and a value that does not fit its
declared type must become NULL while its row stays.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Client master feed: one row per client.
BORROWERS_SCHEMA = StructType(
    [
        StructField("client_id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("email", StringType(), True),
    ]
)

# Pledged-position feed as the valuation job declares it (no landing time).
PLEDGE_FEED_SCHEMA = StructType(
    [
        StructField("client_id", LongType(), True),
        StructField("collateral_type", StringType(), True),
        StructField("symbol", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("collateral_price", DoubleType(), True),
        StructField("date", StringType(), True),
    ]
)

# Stored pledges table: the feed plus the landing timestamp.
PLEDGES_SCHEMA = StructType(
    PLEDGE_FEED_SCHEMA.fields + [StructField("received_at", TimestampType(), True)]
)

# Daily reports of pledged lots, which carry the lot's own id.
PLEDGED_LOTS_SCHEMA = StructType([StructField("position_id", LongType(), True)] + PLEDGES_SCHEMA.fields)

# Money lent to clients; repaid_date is null while a loan is owed.
LOANS_SCHEMA = StructType(
    [
        StructField("loan_id", LongType(), True),
        StructField("client_id", LongType(), True),
        StructField("amount", DoubleType(), True),
        StructField("date", StringType(), True),
        StructField("repaid_date", StringType(), True),
    ]
)

# Daily quote feed as the valuation job declares it (no landing time).
QUOTE_FEED_SCHEMA = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("price", DoubleType(), True),
        StructField("date", StringType(), True),
        StructField("open", DoubleType(), True),
        StructField("high", DoubleType(), True),
        StructField("low", DoubleType(), True),
        StructField("volume", DoubleType(), True),
    ]
)

# Stored quotes table: the feed plus the landing timestamp.
QUOTES_SCHEMA = StructType(
    QUOTE_FEED_SCHEMA.fields + [StructField("received_at", TimestampType(), True)]
)

COUNCIL_LIST_SCHEMA = StructType(
    [
        StructField("council", StringType(), True),
        StructField("county", StringType(), True),
    ]
)

AREA_PRICES_SCHEMA = StructType(
    [
        StructField("local_authority", StringType(), True),
        StructField("avg_price_nov_2019", DoubleType(), True),
        StructField("avg_price_nov_2018", DoubleType(), True),
        StructField("difference", StringType(), True),
    ]
)

AREA_VOLUMES_SCHEMA = StructType(
    [
        StructField("local_authority", StringType(), True),
        StructField("sales_volume_sep_2019", IntegerType(), True),
        StructField("sales_volume_sep_2018", IntegerType(), True),
    ]
)

BORROWER_COLUMNS = BORROWERS_SCHEMA.fieldNames()
PLEDGE_FEED_COLUMNS = PLEDGE_FEED_SCHEMA.fieldNames()
PLEDGE_COLUMNS = PLEDGES_SCHEMA.fieldNames()
QUOTE_FEED_COLUMNS = QUOTE_FEED_SCHEMA.fieldNames()
QUOTE_COLUMNS = QUOTES_SCHEMA.fieldNames()

# The collateral status table written by the lending job.
COLLATERAL_STATUS_SCHEMA = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("date", StringType(), True),
        StructField("high", DoubleType(), True),
        StructField("low", DoubleType(), True),
        StructField("open", DoubleType(), True),
        StructField("price", DoubleType(), True),
        StructField("volume", DoubleType(), True),
        StructField("client_id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("email", StringType(), True),
        StructField("collateral_type", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("collateral_price", DoubleType(), True),
        StructField("collateral_value", DoubleType(), True),
        StructField("prev_close", DoubleType(), True),
        StructField("price_change", DoubleType(), True),
        StructField("collateral_fluctuation", DoubleType(), True),
    ]
)

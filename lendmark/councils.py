"""Council report: the four English council lists with area property figures.

The lists (district councils, London boroughs, metropolitan districts,
unitary authorities) are stacked with a label naming the list, then enriched
from two per-area lookups, average price and sales volume, keyed by the area
name.  Names match as exact text unless a job says otherwise.

All inputs are lookup data sized by the number of councils, so lookups are
broadcast when a count proves them small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmark.functions.expressions import loose_key, percent_text_value, strip_edges
from lendmark.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from lendmark.operators.relational import tag_and_stack

# Label of each council list in the report, cased as the report has always shown them.
COUNCIL_TYPES = {
    "district_councils": "District Council",
    "london_boroughs": "london borough",
    "metropolitan_districts": "metropolitan district",
    "unitary_authorities": "unitary authority",
}

REPORT_COLUMNS = ["council", "county", "council_type", "avg_price_nov_2019", "sales_volume_sep_2019"]


def extract_councils(lists: Mapping[str, DataFrame], labels: Mapping[str, str] = COUNCIL_TYPES) -> DataFrame:
    """Stack the council lists by position, each row tagged with its list's label.

    ``lists`` maps a list name to its ``(council, county)`` rows.
    """
    return tag_and_stack(
        {labels[name]: df.select("council", "county") for name, df in lists.items()},
        "council_type",
    )


def price_lookup(area_prices: DataFrame) -> DataFrame:
    """``(council, avg_price_nov_2019)`` from the area price rows, as read."""
    return area_prices.select(F.col("local_authority").alias("council"), "avg_price_nov_2019")


def volume_lookup(area_volumes: DataFrame) -> DataFrame:
    """``(council, sales_volume_sep_2019)`` from the area volume rows, as read."""
    return area_volumes.select(F.col("local_authority").alias("council"), "sales_volume_sep_2019")


def enrich(
    councils: DataFrame,
    lookups: list[DataFrame],
    key: str = "council",
    *,
    broadcast_rows=DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``councils`` to each lookup in turn on ``key`` (exact text).

    Unmatched rows keep NULL measures; a name appearing k times in a lookup
    gives k rows.
    """
    out = councils
    for lookup in lookups:
        out = out.join(bounded_broadcast(lookup, broadcast_rows), key, "left")
    return out


def councils_report(councils: DataFrame, area_prices: DataFrame, area_volumes: DataFrame) -> DataFrame:
    """Every stacked council with its 2019 average price and sales volume."""
    return enrich(councils, [price_lookup(area_prices), volume_lookup(area_volumes)]).select(*REPORT_COLUMNS)


def councils_report_loose(councils: DataFrame, area_prices: DataFrame, area_volumes: DataFrame) -> DataFrame:
    """The council report with names matched ignoring case and surrounding
    white space (inner spaces, accents and words still matter)."""
    keyed = councils.withColumn("_key", loose_key("council"))
    prices = price_lookup(area_prices).select(loose_key("council").alias("_key"), "avg_price_nov_2019")
    volumes = volume_lookup(area_volumes).select(loose_key("council").alias("_key"), "sales_volume_sep_2019")
    return enrich(keyed, [prices, volumes], key="_key").select(*REPORT_COLUMNS)


def match_audit(councils: DataFrame, area_prices: DataFrame, area_volumes: DataFrame) -> DataFrame:
    """Councils lacking an exact-name row in either lookup, with which is missing."""
    price_names = area_prices.select(F.col("local_authority").alias("council")).distinct().withColumn("_p", F.lit(True))
    volume_names = area_volumes.select(F.col("local_authority").alias("council")).distinct().withColumn("_v", F.lit(True))
    base = councils.groupBy("council", "council_type").agg(F.max("county").alias("county"))
    flagged = (
        base.join(bounded_broadcast(price_names), "council", "left")
        .join(bounded_broadcast(volume_names), "council", "left")
        .select(
            "council",
            "council_type",
            "county",
            F.col("_p").isNull().alias("missing_price"),
            F.col("_v").isNull().alias("missing_volume"),
        )
    )
    return flagged.where(F.col("missing_price") | F.col("missing_volume"))


def unmatched_area_rows(councils: DataFrame, area_prices: DataFrame, area_volumes: DataFrame) -> DataFrame:
    """Area names, per source table, that equal no council name, with row counts."""
    names = councils.select(F.col("council").alias("local_authority")).distinct()
    per_source = [
        df.groupBy("local_authority").agg(F.count(F.lit(1)).alias("area_rows")).select(
            F.lit(source).alias("source"), "local_authority", "area_rows"
        )
        for source, df in (("area_prices", area_prices), ("area_volumes", area_volumes))
    ]
    rows = per_source[0].unionByName(per_source[1])
    return rows.join(bounded_broadcast(names), "local_authority", "left_anti").select(
        "source", "local_authority", "area_rows"
    )


def type_summary(report: DataFrame) -> DataFrame:
    """Per council type: rows, distinct councils, priced rows, mean price, total sales."""
    return report.groupBy("council_type").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.countDistinct("council").alias("councils"),
        F.count("avg_price_nov_2019").alias("priced_rows"),
        F.avg("avg_price_nov_2019").alias("avg_price"),
        F.sum("sales_volume_sep_2019").cast("bigint").alias("total_sales_2019"),
    )


def county_summary(report: DataFrame) -> DataFrame:
    """Per county (NULL county as one group): councils, mean price, total sales."""
    return report.groupBy("county").agg(
        F.countDistinct("council").alias("councils"),
        F.avg("avg_price_nov_2019").alias("avg_price"),
        F.sum("sales_volume_sep_2019").cast("bigint").alias("total_sales_2019"),
    )


def county_price_ranking(report: DataFrame) -> DataFrame:
    """Priced councils ranked within their county, highest price first,
    ties sharing a rank (1, 2, 2, 4)."""
    w = Window.partitionBy("county").orderBy(F.col("avg_price_nov_2019").desc())
    return (
        report.where(F.col("avg_price_nov_2019").isNotNull())
        .withColumn("price_rank", F.rank().over(w))
        .select("council", "county", "council_type", "avg_price_nov_2019", "price_rank")
    )


def area_price_change(area_prices: DataFrame) -> DataFrame:
    """Each area row with the recorded change text parsed, beside the change
    computed from the two November prices (percent, unrounded)."""
    computed = F.lit(100.0) * (F.try_divide(F.col("avg_price_nov_2019"), F.col("avg_price_nov_2018")) - F.lit(1.0))
    return area_prices.select(
        "local_authority",
        "avg_price_nov_2019",
        "avg_price_nov_2018",
        "difference",
        percent_text_value("difference").alias("difference_pct"),
        computed.alias("computed_pct"),
    )


def volume_change(councils: DataFrame, area_volumes: DataFrame) -> DataFrame:
    """Year-over-year sales volume change for each council with a volume row."""
    vols = area_volumes.select(
        F.col("local_authority").alias("council"), "sales_volume_sep_2019", "sales_volume_sep_2018"
    )
    change = F.col("sales_volume_sep_2019") - F.col("sales_volume_sep_2018")
    return (
        councils.join(bounded_broadcast(vols), "council", "inner")
        .withColumn("volume_change", change)
        .withColumn(
            "pct_change",
            F.try_divide(F.lit(100.0) * F.col("volume_change"), F.col("sales_volume_sep_2018").cast("double")),
        )
        .select("council", "council_type", "sales_volume_sep_2019", "sales_volume_sep_2018", "volume_change", "pct_change")
    )


# Words an area table may add around a council's name.
NAME_PREFIXES = ["city of "]
NAME_SUFFIXES = [" district", " council"]


def canonical_name(c) -> F.Column:
    """Name reduced for reconciliation: lower case, edges stripped, inner runs
    of white space collapsed, and a known prefix or suffix removed."""
    base = F.regexp_replace(F.lower(strip_edges(c)), r"\s+", " ")
    prefix = "^(" + "|".join(NAME_PREFIXES) + ")"
    suffix = "(" + "|".join(NAME_SUFFIXES) + ")$"
    return F.regexp_replace(F.regexp_replace(base, prefix, ""), suffix, "")


def name_reconciliation(councils: DataFrame, area_prices: DataFrame, area_volumes: DataFrame) -> DataFrame:
    """Map every area name to the council(s) it denotes.

    One row per (source, local_authority, council) where ``match`` says how
    the names agree: ``exact`` text, ``case_or_space`` (equal after
    lower-casing and trimming), or ``variant`` (equal after also dropping a
    'City of' prefix or a 'District'/'Council' suffix and collapsing spaces).
    Names denoting no council keep one row with NULL council and ``match``
    ``none``.  The strongest kind of match wins for each area name.
    """
    names = (
        area_prices.select(F.lit("area_prices").alias("source"), "local_authority")
        .unionByName(area_volumes.select(F.lit("area_volumes").alias("source"), "local_authority"))
        .distinct()
    )
    cands = councils.select("council", "council_type", "county").withColumn("_canon", canonical_name("council"))
    joined = names.withColumn("_canon", canonical_name("local_authority")).join(
        bounded_broadcast(cands), "_canon", "left"
    )
    strength = (
        F.when(F.col("council").isNull(), F.lit(0))
        .when(F.col("council") == F.col("local_authority"), F.lit(3))
        .when(loose_key("council") == loose_key("local_authority"), F.lit(2))
        .otherwise(F.lit(1))
    )
    kind = F.element_at(F.array(F.lit("none"), F.lit("variant"), F.lit("case_or_space"), F.lit("exact")), strength + 1)
    scored = joined.withColumn("_s", strength)
    best = Window.partitionBy("source", "local_authority")
    return (
        scored.withColumn("_best", F.max("_s").over(best))
        .where(F.col("_s") == F.col("_best"))
        .select("source", "local_authority", "council", "council_type", "county", kind.alias("match"))
    )


_MATCH_STRENGTH = {"exact": 3, "case_or_space": 2, "variant": 1}


def councils_report_reconciled(councils: DataFrame, area_prices: DataFrame, area_volumes: DataFrame) -> DataFrame:
    """The council report with lookup rows matched through the name
    reconciliation, so differently written area names still bring their
    figures.

    For each council and lookup only the area names of the strongest kind of
    match are used (an exact name beats a case or spacing variant, which beats
    a prefix/suffix variant); a name matched k times still gives k rows.
    """
    rec = name_reconciliation(councils, area_prices, area_volumes).where(F.col("council").isNotNull())
    strength = F.element_at(
        F.create_map(*[x for k, v in _MATCH_STRENGTH.items() for x in (F.lit(k), F.lit(v))]), F.col("match")
    )
    rec = rec.withColumn("_s", strength)
    best = Window.partitionBy("source", "council", "council_type")
    chosen = rec.withColumn("_best", F.max("_s").over(best)).where(F.col("_s") == F.col("_best"))

    def measures(source: str, table: DataFrame, column: str) -> DataFrame:
        names = chosen.where(F.col("source") == source).select("local_authority", "council", "council_type")
        return names.join(table.select("local_authority", column), "local_authority", "inner").select(
            "council", "council_type", column
        )

    prices = measures("area_prices", area_prices, "avg_price_nov_2019")
    volumes = measures("area_volumes", area_volumes, "sales_volume_sep_2019")
    keyed = ["council", "council_type"]
    return (
        councils.join(bounded_broadcast(prices), keyed, "left")
        .join(bounded_broadcast(volumes), keyed, "left")
        .select(*REPORT_COLUMNS)
    )

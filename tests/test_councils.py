"""Council report jobs against their SQL statements, plus hand-built cases."""

from __future__ import annotations

import pytest

from lendmark import councils
from lendmark.plans import councils as plans
from tests.sql_check import assert_matches_sql

JOBS = [
    (plans.councils_extract, plans.COUNCILS_EXTRACT_SQL),
    (plans.area_price_lookup, plans.AREA_PRICE_LOOKUP_SQL),
    (plans.area_volume_lookup, plans.AREA_VOLUME_LOOKUP_SQL),
    (plans.councils_report, plans.COUNCILS_REPORT_SQL),
    (plans.councils_report_loose_match, plans.COUNCILS_REPORT_LOOSE_MATCH_SQL),
    (plans.council_match_audit, plans.COUNCIL_MATCH_AUDIT_SQL),
    (plans.unmatched_area_rows, plans.UNMATCHED_AREA_ROWS_SQL),
    (plans.council_type_summary, plans.COUNCIL_TYPE_SUMMARY_SQL),
    (plans.county_property_summary, plans.COUNTY_PROPERTY_SUMMARY_SQL),
    (plans.county_price_ranking, plans.COUNTY_PRICE_RANKING_SQL),
    (plans.area_price_change, plans.AREA_PRICE_CHANGE_SQL),
    (plans.council_volume_change, plans.COUNCIL_VOLUME_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_council_jobs_match_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_matches_sql(job(spark, folder), sql, folder, job.__name__)


def _lists(spark):
    schema = "council string, county string"
    return {
        "district_councils": spark.createDataFrame(
            [("Newcastle upon Tyne", "Tyne"), ("Durham", None), ("Élan Vale", "Powys")], schema
        ),
        "london_boroughs": spark.createDataFrame([("Camden", "London")], schema),
        "metropolitan_districts": spark.createDataFrame([("Leeds", "Yorks")], schema),
        "unitary_authorities": spark.createDataFrame([("Durham", None)], schema),
    }


def _areas(spark):
    prices = spark.createDataFrame(
        [
            ("Newcastle Upon Tyne", 1.0, 1.0, "0%"),
            ("Camden", 2.0, 1.0, "100.00%"),
            ("Camden", 3.0, 1.0, " -1.30% "),
            (" Leeds", 4.0, 2.0, "n/a"),
            ("City of Leeds", 5.0, 0.0, None),
            ("ÉLAN VALE", None, 1.0, "+2%"),
            ("National Total", 9.0, 9.0, "1e3%"),
        ],
        "local_authority string, avg_price_nov_2019 double, avg_price_nov_2018 double, difference string",
    )
    volumes = spark.createDataFrame(
        [("Camden", 10, 0), ("Durham", None, 5), ("Leeds District", 7, 6)],
        "local_authority string, sales_volume_sep_2019 int, sales_volume_sep_2018 int",
    )
    return prices, volumes


def test_exact_report_fan_out_and_misses(spark):
    stacked = councils.extract_councils(_lists(spark))
    prices, volumes = _areas(spark)
    rows = sorted(
        (r.council, r.council_type, r.avg_price_nov_2019, r.sales_volume_sep_2019)
        for r in councils.councils_report(stacked, prices, volumes).collect()
    )
    assert rows == [
        ("Camden", "london borough", 2.0, 10),  # two price rows: two report rows
        ("Camden", "london borough", 3.0, 10),
        ("Durham", "District Council", None, None),  # a null measure still matches
        ("Durham", "unitary authority", None, None),
        ("Leeds", "metropolitan district", None, None),  # ' Leeds' differs in spacing
        ("Newcastle upon Tyne", "District Council", None, None),  # 'Upon' differs in case
        ("Élan Vale", "District Council", None, None),
    ]


def test_loose_report_ignores_case_and_edges_only(spark):
    stacked = councils.extract_councils(_lists(spark))
    prices, volumes = _areas(spark)
    got = {
        (r.council, r.council_type): r.avg_price_nov_2019
        for r in councils.councils_report_loose(stacked, prices, volumes).collect()
    }
    assert got[("Newcastle upon Tyne", "District Council")] == 1.0
    assert got[("Leeds", "metropolitan district")] == 4.0  # 'City of Leeds' still misses
    assert got[("Élan Vale", "District Council")] is None  # matched, price null


def test_price_change_text_parsing(spark):
    prices, _ = _areas(spark)
    got = {(r.local_authority, r.difference): (r.difference_pct, r.computed_pct)
           for r in councils.area_price_change(prices).collect()}
    assert got[("Camden", " -1.30% ")][0] == -1.3
    assert got[("Camden", "100.00%")] == (100.0, 100.0)
    assert got[(" Leeds", "n/a")] == (None, 100.0)
    assert got[("City of Leeds", None)] == (None, None)  # zero 2018 price
    assert got[("ÉLAN VALE", "+2%")] == (2.0, None)
    assert got[("National Total", "1e3%")][0] is None


def test_name_reconciliation_against_brute_force(spark):
    stacked = councils.extract_councils(_lists(spark))
    prices, volumes = _areas(spark)
    out = councils.name_reconciliation(stacked, prices, volumes).collect()
    got = {(r.source, r.local_authority, r.council, r.council_type, r.match) for r in out}

    # Brute force in plain Python over every (area name, council) pair.
    import re

    def canon(s):
        s = re.sub(r"\s+", " ", s.strip().lower())
        s = re.sub(r"^city of ", "", s)
        return re.sub(r"( district| council)$", "", s)

    lists = [(r.council, r.council_type) for r in stacked.collect()]
    expected = set()
    for source, df in (("area_prices", prices), ("area_volumes", volumes)):
        for name in {r.local_authority for r in df.collect()}:
            cands = []
            for council, ctype in lists:
                if canon(council) != canon(name):
                    continue
                kind = 3 if council == name else 2 if council.strip().lower() == name.strip().lower() else 1
                cands.append((kind, council, ctype))
            if not cands:
                expected.add((source, name, None, None, "none"))
                continue
            best = max(k for k, _, _ in cands)
            label = {3: "exact", 2: "case_or_space", 1: "variant"}[best]
            expected |= {(source, name, c, t, label) for k, c, t in cands if k == best}
    assert got == expected
    assert ("area_prices", "City of Leeds", "Leeds", "metropolitan district", "variant") in got


def test_reconciled_report_against_brute_force(spark):
    import re

    stacked = councils.extract_councils(_lists(spark))
    prices, volumes = _areas(spark)
    got = sorted(
        (tuple(r) for r in councils.councils_report_reconciled(stacked, prices, volumes).collect()), key=str
    )

    def canon(s):
        s = re.sub(r"\s+", " ", s.strip().lower())
        s = re.sub(r"^city of ", "", s)
        return re.sub(r"( district| council)$", "", s)

    def kind(council, name):
        if canon(council) != canon(name):
            return 0
        return 3 if council == name else 2 if council.strip().lower() == name.strip().lower() else 1

    lists = [tuple(r) for r in stacked.collect()]
    price_rows = [tuple(r) for r in prices.collect()]
    volume_rows = [tuple(r) for r in volumes.collect()]
    names_p = {r[0] for r in price_rows}
    names_v = {r[0] for r in volume_rows}

    def best_kind_per_name(names):
        # An area name only maps to the councils of its strongest kind.
        return {n: max((kind(c, n) for c, _, _ in lists), default=0) for n in names}

    bp, bv = best_kind_per_name(names_p), best_kind_per_name(names_v)

    def picks(council, rows, bestk):
        ks = {r[0]: kind(council, r[0]) for r in rows}
        usable = {n: k for n, k in ks.items() if k > 0 and k == bestk[n]}
        if not usable:
            return [None]
        top = max(usable.values())
        return [r[1] for r in rows if usable.get(r[0]) == top]

    expected = sorted(
        (
            (c, county, t, p, v)
            for c, county, t in lists
            for p in picks(c, price_rows, bp)
            for v in picks(c, volume_rows, bv)
        ),
        key=str,
    )
    assert got == expected
    leeds = [r for r in got if r[0] == "Leeds"]
    assert [r[3] for r in leeds] == [4.0] and [r[4] for r in leeds] == [7]  # ' Leeds' beats 'City of Leeds'

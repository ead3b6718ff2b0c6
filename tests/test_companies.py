"""Sector and zone rules, and exposure by segment."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from creditflow import jobs
from creditflow.plans.companies import NO_SECTOR, UNKNOWN_SECTOR, with_sector_group, with_zone
from creditflow.plans.reports import exposure_by_segment


def test_every_sector_text_has_a_group(spark, root):
    rows = jobs.classify_sector(spark, root).collect()
    told = [r for r in rows if r.sector and r.sector.strip() not in ("", "0")]
    assert told and not {r.sector_group for r in told} & {NO_SECTOR, UNKNOWN_SECTOR}
    assert {r.sector_group for r in rows if r not in told} == {NO_SECTOR}
    assert len(rows) == len({r.tax_id for r in rows})


def test_strongest_rule_wins_and_unknown_texts_show(spark):
    texts = [" COMERCIO de Manufacturas", "Minería", "circo", None, " 0 ", "Sin detalle"]
    rules = spark.createDataFrame([(2, "comercio", "b"), (1, "manufactura", "a"), (3, "mineria", "c")], "rank int, keyword string, sector_group string")
    rows = with_sector_group(spark.createDataFrame([(t,) for t in texts], "sector string"), rules).collect()
    assert {r.sector: (r.sector_group, r.sector_rule) for r in rows} == {
        texts[0]: ("a", "manufactura"), "Minería": ("c", "mineria"), "circo": (UNKNOWN_SECTOR, None),
        None: (NO_SECTOR, None), " 0 ": (NO_SECTOR, None), "Sin detalle": (NO_SECTOR, None)}


def test_zones_ignore_accents_and_case(spark):
    places = [("LIMA ", "Breña"), ("Lima", "BRENA"), ("lima", "Jesús María"), ("Lima", "Ventanilla"), ("Lima", "Huaral"), ("Lima", None),
              ("Callao", "x"), ("Áncash", "Lima"), (None, "Lima")]
    got = [r.zone for r in with_zone(spark.createDataFrame(places, "department string, district string").coalesce(1)
                                     .withColumn("n", F.monotonically_increasing_id())).orderBy("n").collect()]
    assert got == ["LIMA METROPOLITANA"] * 3 + ["CALLAO", "LIMA PROVINCIA", "LIMA PROVINCIA", "CALLAO", "Áncash", None]


def test_exposure_by_segment(spark):
    money = "decimal(18,2)"
    requests = spark.createDataFrame(
        [(f"O{i}", status, "factoring", "S", "seller", debtor, "debtor", "PEN", Decimal(100 * (i + 1)), None)
         for i, (status, debtor) in enumerate([("disbursed", "20100000001"), ("disbursed", "20100000002"), ("finished", "20100000001"), ("disbursed", "20100000001")])],
        f"code string, status string, product string, company_tax_id string, company_name string, third_party_tax_id string, "
        f"third_party_name string, currency string, financing {money}, financing_total {money}")
    companies = spark.createDataFrame([("20100000001", "A", "Pesca", "GE-1", "Lima", 5, dt.datetime(2025, 1, 1))],
                                      "tax_id string, name string, sector string, economic_group string, department string, ranking int, updated_at timestamp")
    got = {(r.dimension, r.segment): (r.exposure, r.debtors, r.operations) for r in exposure_by_segment(requests, companies).collect()}
    assert got[("sector_group", "pesca")] == got[("economic_group", "GE-1")] == (500, 1, 2)
    assert got[("sector_group", NO_SECTOR)] == got[("ranking_band", "unranked")] == got[("economic_group", "no group")] == (200, 1, 1)
    assert got[("rating", "unrated")] == (700, 2, 3)

"""Incident bills and payment accounts: reference SQL, and small incidents made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stockyard.plans import billing
from stockyard.sources import Tables
from tests.conftest import data_root
from tests.oracle import assert_same

INCIDENT = """incident_id bigint, patient_id bigint, patient_name string, medical_nature string, insurer_name string, deductible decimal(18,2),
  units array<struct<dispatch_id: bigint, apparatus: string, dispatched_at: timestamp_ntz, transported_miles: decimal(18,3)>>,
  care_records array<struct<care_record_id: bigint, crew_member_id: bigint, medical_level: string, treatment: string, given_at: timestamp_ntz>>,
  payments array<struct<payment_id: bigint, payer: string, amount: decimal(18,2), paid_at: timestamp_ntz>>"""
RATES = [
    ("unit", "Ambulance", D("400.00")), ("unit", "Helicopter", D("5000.00")), ("unit", "Fire Engine", D("300.00")),
    ("crew", "EMT", D("50.00")), ("crew", "A-EMT", D("100.00")), ("crew", "Medic", D("200.00")),
    ("mile", "Ambulance", D("15.55")), ("mile", "Fire Engine", D("9.00")), ("mile", "Helicopter", D("120.00")),
]


def day(n: int | None) -> dt.datetime | None:
    return n and dt.datetime(2015, 1, n)


def unit(number: int, apparatus: str, miles: str | None = None) -> tuple:
    return (number, apparatus, day(1), miles and D(miles))


def care(number: int, member: int, level: str) -> tuple:
    return (number, member, level, "oxygen", day(1))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up incidents: a transport with an insurer, one without, treatment on scene, and free units only."""
    rows = [
        (1, 7, "Ada Example", "fall", "Acme Health", D("250.00"),
         [unit(1, "Ambulance", "1.100"), unit(1, "Ambulance", "1.100"), unit(2, "Fire Engine", "1.100"), unit(3, "Hovercraft", "3.000")],
         [care(1, 50, "EMT"), care(2, 51, "A-EMT"), care(3, 51, "Medic"), care(4, 51, "Medic")],
         [(1, "insurer", D("300.00"), day(5)), (1, "insurer", D("300.00"), day(5)), (2, "insurer", D("-50.00"), day(6)),
          (3, "patient", D("300.00"), day(4)), (4, "insurer", D("10.00"), None), (5, "insurer", D("1.00"), day(6))]),
        (2, None, None, "crash", None, D("100.00"), [unit(4, "Helicopter", "0.000")], [], []),
        (3, 8, "Bo Example", "burn", "Acme Health", None, [unit(5, "Ambulance")], [care(5, 51, "Medic")], [(6, "patient", D("20.00"), day(2))]),
        (4, 9, "Cy Example", "faint", "Acme Health", None, [unit(6, "Fire Engine", "2.000")], [care(6, 52, "EMT")], []),
        (5, 9, "Cy Example", "faint", "Acme Health", None, [], [], []),
    ]
    frames = {"incidents": spark.createDataFrame(rows, INCIDENT), "billing_rates": spark.createDataFrame(RATES + RATES[:3], "charge_kind string, charge_name string, rate decimal(18,2)")}
    return Tables(spark, frames=frames)


def test_bills(spark, tables):
    bills = {r.incident_id: r for r in billing.incident_bills(spark, tables).collect()}
    assert set(bills) == {1, 2, 4}
    one = bills[1]
    assert (one.unit_charge, one.crew_charge, one.mile_charge) == (D("400.00"), D("200.00"), D("17.11"))  # 17.105 rounds up
    assert (one.tax, one.total, one.patient_share, one.insurer_share) == (D("37.03"), D("654.14"), D("250.00"), D("404.14"))
    assert (one.insurer_paid, one.patient_paid, one.insurer_open, one.patient_open, one.status) == (D("261.00"), D("300.00"), D("143.14"), D("-50.00"), "open")
    two = bills[2]
    assert (two.total, two.patient_share, two.insurer_share, two.patient_open, two.status) == (D("5300.00"), D("5300.00"), D("0.00"), D("5300.00"), "open")
    assert (bills[4].total, bills[4].status) == (D("0.00"), "paid")


def test_ledger(spark, tables):
    found = {(r.incident_id, r.payment_id): (r.share, r.balance) for r in billing.payment_ledger(spark, tables).collect()}
    assert found == {
        (1, 1): (D("404.14"), D("104.14")), (1, 2): (D("404.14"), D("153.14")), (1, 5): (D("404.14"), D("153.14")), (1, 4): (D("404.14"), D("143.14")),
        (1, 3): (D("250.00"), D("-50.00")), (3, 6): (D("0.00"), D("-20.00")),
    }


def test_items_add_up_to_the_bills(spark, tables):
    for source in (tables, os.path.join(data_root(), "sf0.01")):
        items = billing.itemised_bills(spark, source)
        sums = items.groupBy("incident_id").agg(F.sum("amount").alias("sum"))
        apart = billing.incident_bills(spark, source).join(sums, "incident_id").where(F.abs(F.col("sum") - F.col("total")) > D("0.005"))
        assert apart.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(billing.incident_bills(spark, folder), folder, billing.INCIDENT_BILLS_SQL)
    assert_same(billing.payment_ledger(spark, folder), folder, billing.PAYMENT_LEDGER_SQL)


def test_last_balance_is_what_the_bill_leaves_open(spark):
    folder = os.path.join(data_root(), "sf0.01")
    last = billing.payment_ledger(spark, folder).groupBy("incident_id", "payer").agg(F.max_by("balance", F.struct(F.col("paid_at").isNull(), "paid_at")).alias("balance"))
    bills = billing.incident_bills(spark, folder).join(last, "incident_id")
    left = F.when(F.col("payer") == "insurer", F.col("insurer_open")).otherwise(F.col("patient_open"))
    assert bills.where(left != F.col("balance")).count() == 0 < bills.count()


def test_an_incident_with_very_many_units(spark, tables):
    """One incident sends 200,000 units; they are counted in parts, not in one list."""
    number = F.sequence(F.lit(1), F.lit(200_000))
    sent = F.transform(number, lambda n: F.struct(n.cast("bigint").alias("dispatch_id"), F.lit("Ambulance").alias("apparatus"), F.lit(None).cast("timestamp_ntz").alias("dispatched_at"), F.lit(1).cast("decimal(18,3)").alias("transported_miles")))
    huge = tables.incidents.where("incident_id = 2").withColumn("units", sent)
    bill = billing.incident_bills(spark, tables.with_frames(incidents=huge)).first()
    assert (bill.unit_charge, bill.mile_charge) == (D("80000000.00"), D("3110000.00"))

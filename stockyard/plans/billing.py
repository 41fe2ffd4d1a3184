"""Bills and payment accounts for emergency medical transport incidents.

Treatment on scene is free; an incident is billed when some unit took the patient to a
hospital, even next door. A bill has three parts, each priced from the rate table, and tax:

* every unit sent, by apparatus, except fire engines and EMS supervisors;
* every crew member who gave care, once, at their dearest level; EMR and EMT are free;
* the miles transported, at the mileage rate of each unit's apparatus.

The patient pays up to the deductible, or everything without an insurer; the insurer pays
the rest. Payments are booked against the share of whoever paid them.

An incident is one row that holds lists of units, care records and payments, and a single
disaster can have very long ones. The lists are therefore turned into rows first. Those
are de-duplicated and counted with partial sums in every task, so a long list spreads out
and only totals per incident meet again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions import money
from stockyard.sources import Tables, as_tables

TAX_RATE = "0.06"
#: Apparatus and medical levels that patients do not pay for, though the rate table prices them.
FREE = ["Fire Engine", "EMS Supervisor", "EMR", "EMT"]

BILL_COLUMNS = [
    "incident_id", "patient_id", "patient_name", "medical_nature", "insurer_name", "unit_charge", "crew_charge",
    "mile_charge", "tax", "total", "insurer_share", "patient_share", "insurer_paid", "patient_paid", "insurer_open",
    "patient_open", "status",
]


def entries(incidents: DataFrame, column: str) -> DataFrame:
    """The entries of a list column as rows with their incident_id, exact repeats once."""
    return incidents.select("incident_id", F.inline(column)).distinct()


def billed(t: Tables) -> DataFrame:
    """The incidents in which a unit took the patient to a hospital."""
    return t.incidents.where(F.exists("units", lambda u: u["transported_miles"].isNotNull()))


def bill_items(t: Tables) -> DataFrame:
    """What each billed incident is charged for: one row per kind and name of charge.

    The quantity counts units or crew members or adds up miles. Free charges, and those
    without a rate, are left out. Amounts are exact; a bill rounds its mile charge once.
    """
    rates = t.billing_rates.where(~F.col("charge_name").isin(FREE)).groupBy("charge_kind", "charge_name").agg(F.max("rate").alias("rate"))
    sent = entries(billed(t), "units").groupBy("incident_id", F.col("apparatus").alias("charge_name")).agg(
        F.count("*").cast("decimal(18,3)").alias("unit"), F.sum("transported_miles").cast("decimal(18,3)").alias("mile")
    )
    sent = sent.unpivot(["incident_id", "charge_name"], ["unit", "mile"], "charge_kind", "quantity").where("quantity IS NOT NULL")
    care = billed(t).select("incident_id", F.inline("care_records")).select("incident_id", "crew_member_id", F.col("medical_level").alias("charge_name")).distinct()
    levels = care.join(rates.where("charge_kind = 'crew'"), "charge_name").groupBy("incident_id", "crew_member_id").agg(F.max(F.struct("rate", "charge_name")).alias("dearest"))
    crew = levels.groupBy("incident_id", F.col("dearest.charge_name").alias("charge_name")).agg(F.count("*").cast("decimal(18,3)").alias("quantity"))
    items = sent.unionByName(crew.withColumn("charge_kind", F.lit("crew"))).join(rates, ["charge_kind", "charge_name"])
    amount = (F.col("quantity") * F.col("rate")).cast("decimal(18,5)")
    return items.select("incident_id", "charge_kind", "charge_name", "quantity", "rate", amount.alias("amount"))


def shares(t: Tables) -> DataFrame:
    """Charges, tax and total of every billed incident, and who owes how much of it."""
    charge = lambda kind: F.sum(F.when(F.col("charge_kind") == kind, F.col("amount")))
    charges = bill_items(t).groupBy("incident_id").agg(*[charge(kind).alias(f"{kind}_charge") for kind in ("unit", "crew", "mile")])
    head = billed(t).select("incident_id", "patient_id", "patient_name", "medical_nature", "insurer_name", "deductible")
    bills = head.join(charges, "incident_id", "left")
    for kind in ("unit", "crew", "mile"):
        bills = bills.withColumn(f"{kind}_charge", money(F.coalesce(f"{kind}_charge", F.lit(0))))
    charged = F.col("unit_charge") + F.col("crew_charge") + F.col("mile_charge")
    bills = bills.withColumn("tax", money(charged * F.lit(TAX_RATE).cast("decimal(4,2)"))).withColumn("total", money(charged + F.col("tax")))
    own = F.when(F.col("insurer_name").isNull(), F.col("total")).otherwise(F.least("total", F.coalesce(money("deductible"), money(F.lit(0)))))
    return bills.withColumn("patient_share", money(own)).withColumn("insurer_share", money(F.col("total") - F.col("patient_share")))


def incident_bills(spark: SparkSession, source) -> DataFrame:
    """The bill of every incident with a transport: charges, tax, shares, and what is paid and open.

    An open amount below zero is credit; one payer's credit never covers the other's share.
    """
    t = as_tables(spark, source)
    paid_by = lambda payer: F.sum(F.when(F.col("payer") == payer, F.col("amount"))).alias(f"{payer}_paid")
    paid = entries(billed(t), "payments").groupBy("incident_id").agg(paid_by("insurer"), paid_by("patient"))
    bills = shares(t).join(paid, "incident_id", "left")
    for payer in ("insurer", "patient"):
        bills = bills.withColumn(f"{payer}_paid", money(F.coalesce(f"{payer}_paid", F.lit(0))))
        bills = bills.withColumn(f"{payer}_open", money(F.col(f"{payer}_share") - F.col(f"{payer}_paid")))
    owing = (F.col("insurer_open") > 0) | (F.col("patient_open") > 0)
    return bills.withColumn("status", F.when(owing, "open").otherwise("paid")).select(*BILL_COLUMNS)


def payment_ledger(spark: SparkSession, source) -> DataFrame:
    """Every payment in time order, with what its payer still owes for the incident after it.

    Payments of the same moment show the same balance, those without a time come last.
    Incidents without a bill are included: nothing is owed there, so payments are credit.
    """
    t = as_tables(spark, source)
    owed = shares(t).select("incident_id", "insurer_share", "patient_share")
    booked = entries(t.incidents, "payments").join(owed, "incident_id", "left")
    share = F.when(F.col("payer") == "insurer", F.col("insurer_share")).when(F.col("payer") == "patient", F.col("patient_share"))
    so_far = F.sum(F.coalesce("amount", F.lit(0))).over(Window.partitionBy("incident_id", "payer").orderBy(F.col("paid_at").asc_nulls_last()))
    booked = booked.withColumn("share", money(F.coalesce(share, F.lit(0))))
    return booked.select("incident_id", "payment_id", "payer", "amount", "paid_at", "share", money(F.col("share") - so_far).alias("balance"))


def itemised_bills(spark: SparkSession, source) -> DataFrame:
    """The lines of every bill, tax included: what is charged, how much of it and at which rate."""
    t = as_tables(spark, source)
    tax = shares(t).select(
        "incident_id", F.lit("tax").alias("charge_kind"), F.lit("tax").alias("charge_name"), (F.col("total") - F.col("tax")).cast("decimal(18,3)").alias("quantity"),
        money(F.lit(TAX_RATE)).alias("rate"), F.col("tax").cast("decimal(18,5)").alias("amount"),
    )
    return bill_items(t).unionByName(tax)


_SHARES_SQL = """
rate AS (SELECT DISTINCT charge_kind, charge_name, rate FROM billing_rates WHERE charge_name NOT IN ('Fire Engine', 'EMS Supervisor', 'EMR', 'EMT')),
sent AS (SELECT DISTINCT incident_id, unnest(units) AS u FROM incidents),
unit AS (SELECT incident_id, sum(p.rate) AS unit_charge, sum(u.transported_miles * m.rate) AS mile_charge, count(u.transported_miles) AS moved
         FROM sent LEFT JOIN rate p ON p.charge_kind = 'unit' AND p.charge_name = u.apparatus
         LEFT JOIN rate m ON m.charge_kind = 'mile' AND m.charge_name = u.apparatus GROUP BY incident_id),
care AS (SELECT DISTINCT incident_id, unnest(care_records) AS c FROM incidents),
member AS (SELECT incident_id, c.crew_member_id, max(rate) AS rate FROM care JOIN rate ON charge_kind = 'crew' AND charge_name = c.medical_level GROUP BY ALL),
crew AS (SELECT incident_id, sum(rate) AS crew_charge FROM member GROUP BY incident_id),
charge AS (SELECT i.*, coalesce(unit_charge, 0)::DECIMAL(18,2) AS unit_charge, coalesce(crew_charge, 0)::DECIMAL(18,2) AS crew_charge,
           coalesce(round(mile_charge, 2), 0)::DECIMAL(18,2) AS mile_charge
           FROM incidents i JOIN unit USING (incident_id) LEFT JOIN crew USING (incident_id) WHERE moved > 0),
taxed AS (SELECT *, round((unit_charge + crew_charge + mile_charge) * 0.06, 2)::DECIMAL(18,2) AS tax FROM charge),
bill AS (SELECT *, (unit_charge + crew_charge + mile_charge + tax)::DECIMAL(18,2) AS total FROM taxed),
share AS (SELECT *, CASE WHEN insurer_name IS NULL THEN total ELSE least(total, coalesce(deductible, 0)) END::DECIMAL(18,2) AS patient_share FROM bill),
pay AS (SELECT DISTINCT incident_id, unnest(payments) AS p FROM incidents)
"""

INCIDENT_BILLS_SQL = f"""
WITH {_SHARES_SQL},
paid AS (SELECT incident_id, sum(p.amount) FILTER (p.payer = 'insurer') AS insurer_paid, sum(p.amount) FILTER (p.payer = 'patient') AS patient_paid FROM pay GROUP BY incident_id),
account AS (SELECT s.*, total - patient_share AS insurer_share, coalesce(insurer_paid, 0) AS insurer_paid, coalesce(patient_paid, 0) AS patient_paid
            FROM share s LEFT JOIN paid USING (incident_id))
SELECT incident_id, patient_id, patient_name, medical_nature, insurer_name, unit_charge, crew_charge, mile_charge, tax, total, insurer_share, patient_share,
       insurer_paid, patient_paid, insurer_share - insurer_paid AS insurer_open, patient_share - patient_paid AS patient_open,
       CASE WHEN insurer_share > insurer_paid OR patient_share > patient_paid THEN 'open' ELSE 'paid' END AS status
FROM account
"""

PAYMENT_LEDGER_SQL = f"""
WITH {_SHARES_SQL},
booked AS (SELECT incident_id, p.payment_id, p.payer, p.amount, p.paid_at,
           coalesce(CASE p.payer WHEN 'insurer' THEN total - patient_share WHEN 'patient' THEN patient_share END, 0)::DECIMAL(18,2) AS share
           FROM pay LEFT JOIN share USING (incident_id))
SELECT *, share - sum(coalesce(amount, 0)) OVER (PARTITION BY incident_id, payer ORDER BY paid_at NULLS LAST) AS balance FROM booked
"""

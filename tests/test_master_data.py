"""The master-data merge against a simple union-find, and on small tables made up for the test."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockyard.operators import connect, publish_snapshot
from stockyard.plans import master_data
from stockyard.plans.loads import new_ods
from stockyard.sources import Tables
from tests.conftest import data_root

OWN = "person_id bigint, full_name string, email_address string, phone_number string, logon_name string"
ACQUIRED = "acquired_person_id bigint, first_name string, middle_name string, last_name string, emails array<string>, phones array<string>, logons array<string>"


def squeeze(text):
    return re.sub(r"\s+", "", text).lower() if isinstance(text, str) else ""


def by_hand(people: list[dict], acquired: list[dict]) -> dict:
    """Rows of the merged people by (source, source_id), from repeated unions of records."""
    records = {}
    for p in people:
        emails, phones = [squeeze(p["email_address"])], [re.sub("[^0-9]", "", p["phone_number"] or "")]
        records["own", p["person_id"]] = (squeeze(p["full_name"]), emails, phones, [p["logon_name"]])
    for a in acquired:
        emails, phones = [squeeze(e) for e in a["emails"]], [re.sub("[^0-9]", "", n or "") for n in a["phones"]]
        records["acquired", a["acquired_person_id"]] = (squeeze(a["first_name"]) + squeeze(a["last_name"]), emails, phones, list(a["logons"]))
    owners = Counter(("e", c) for k, r in records.items() if k[0] == "own" for c in set(r[1])) + Counter(("p", c) for k, r in records.items() if k[0] == "own" for c in set(r[2]))
    root = {k: k for k in records}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    seen = {}
    for k, (name, emails, phones, _) in records.items():
        for contact in [("e", c) for c in emails] + [("p", c) for c in phones]:
            if name and contact[1] and owners[contact] < 2:
                root[find(k)] = find(seen.setdefault((name, contact), k))
    groups = defaultdict(list)
    for k in records:
        groups[find(k)].append(k)
    rows = {}
    for members in groups.values():
        own = sorted(k for k in members if k[0] == "own")
        theirs = sorted(k for k in members if k[0] == "acquired")
        head = own[0] if own else theirs[0]
        for k in [head, *own[1:]]:
            parts = [k, *theirs] if k == head else [k]
            lists = [tuple(sorted({v for p in parts for v in records[p][i] if v and (i != 3 or v != "no-logon")})) for i in (1, 2, 3)]
            rows[k] = (tuple(i for _, i in theirs) if k == head else (), *lists)
    return rows


def found(df) -> dict:
    return {(r.source, r.source_id): (tuple(r.acquired_ids), tuple(r.emails), tuple(r.phones), tuple(r.logons)) for r in df.collect()}


@pytest.fixture(scope="module")
def made(spark):
    """Made-up people: chains over several contacts, a shared office phone and repeated names."""
    people = [
        (1, " Ann  Lee", "ann@ours.example", "555-0001", "ann"), (2, "ann lee", "lee@ours.example", "(555) 0002", "no-logon"),
        (3, "Bob Roe", None, "555-0100", None), (4, "Bob Roe", "b@ours.example", "555 0100", "bob"), (5, "Cy Dee", "", "", ""),
    ]
    acquired = [
        (1, "Ann", "M", "Lee", ["ANN@ours.example ", None], [], ["acq\\ann"]),      # own person 1, and linked to 2 through 6
        (6, "Ann", None, "Lee", ["lee@ours.example", "ann@ours.example"], ["x"], []),
        (2, "Bob", None, "Roe", [], ["5550100"], []),                                # two own people have this phone
        (3, "Cy", None, "Dee", [""], [""], ["cy"]),
        (9, "Eve", None, "Fox", ["eve@a.example"], ["1"], []), (8, "Eve", None, "Fox", ["fox@a.example"], ["1", "2"], ["eve"]),
        (7, "eve", None, "FOX", [], ["2"], ["eve"]), (4, "Gil", None, "Fox", ["eve@a.example"], ["2"], []),
    ]
    return people, acquired


def test_people_are_merged(spark, made):
    own, theirs = spark.createDataFrame(made[0], OWN), spark.createDataFrame(made[1], ACQUIRED)
    rows = found(master_data.merged_people(own, theirs))
    assert rows == by_hand([r.asDict() for r in own.collect()], [r.asDict() for r in theirs.collect()])
    assert rows["own", 1][0] == (1, 6) and rows["own", 2][0] == () and rows["own", 3][0] == rows["own", 4][0] == ()
    assert rows["acquired", 7] == ((7, 8, 9), ("eve@a.example", "fox@a.example"), ("1", "2"), ("eve",))
    assert ("acquired", 4) in rows and ("acquired", 3) in rows and ("acquired", 2) in rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_equal_a_merge_by_hand(spark, scale):
    folder = os.path.join(data_root(), scale)
    read = lambda name: [{k: None if v is None or v is pd.NaT else v for k, v in row.items()} for row in pd.read_parquet(os.path.join(folder, f"{name}.parquet")).to_dict("records")]
    merged = master_data.merged_people_run(spark, folder)
    assert merged.columns == master_data.PEOPLE_COLUMNS
    assert found(merged) == by_hand(read("people"), read("acquired_people"))
    assert merged.select("person_id").distinct().count() == merged.count()
    assert merged.where("source = 'own' AND person_id <> source_id").count() == 0


def test_ids_are_kept_when_people_are_added(spark, made):
    database = new_ods(spark, "people_test")
    tables = Tables(spark, frames={"people": spark.createDataFrame(made[0], OWN), "acquired_people": spark.createDataFrame(made[1], ACQUIRED)})
    first = master_data.load_merged_people(spark, tables, database).collect()
    assert sorted(master_data.load_merged_people(spark, tables, database).collect()) == sorted(first)
    more = [*made[1], (5, "Eve", None, "Fox", [], ["1"], [])]  # now the smallest id of its group
    later = master_data.load_merged_people(spark, tables.with_frames(acquired_people=spark.createDataFrame(more, ACQUIRED)), database).collect()
    [eve] = [r for r in later if r.source_id == 5 and r.source == "acquired"]
    assert eve.acquired_ids == [5, 7, 8, 9] and eve.person_id == next(r.person_id for r in first if r.acquired_ids == [7, 8, 9])
    assert len(later) == len(first)


def test_every_acquired_record_gets_a_place(spark):
    folder = os.path.join(data_root(), "sf0.01")
    moved = master_data.merge_master_data_run(spark, folder)
    counts = {r.entity: r["count"] for r in moved.groupBy("entity").count().collect()}
    tables = Tables(spark, folder)
    assert counts == {"person": tables.acquired_people.count(), "product": tables.acquired_products.count()}
    assert {r[0] for r in moved.select("action").distinct().collect()} == {"matched", "added"}
    assert moved.where((F.col("action") == "added") != (F.col("target_id") < 0)).count() == 0


def test_a_contact_that_very_many_people_share(spark):
    """Half of 40,000 people have one name and phone: they become one group without forming pairs."""
    rows = spark.range(40_000).select(
        F.col("id").alias("acquired_person_id"), F.when(F.col("id") % 2 == 0, "Ann").otherwise(F.col("id").cast("string")).alias("first_name"), F.lit(None).cast("string").alias("middle_name"),
        F.lit("Lee").alias("last_name"), F.array().cast("array<string>").alias("emails"), F.array(F.lit("555")).alias("phones"), F.array().cast("array<string>").alias("logons"),
    )
    merged = master_data.merged_people(spark.createDataFrame([], OWN), rows)
    assert sorted(r[0] for r in merged.select(F.size("acquired_ids")).collect())[-2:] == [1, 20_000]


def test_snapshots_survive_a_failed_check(spark):
    database = new_ods(spark, "snapshots")
    publish_snapshot(spark.range(3), database, "numbers")
    table = f"`{database}`.numbers"
    before = spark.table(table)

    def refuse(rows):
        raise ValueError(rows.count())

    with pytest.raises(ValueError, match="4"):
        publish_snapshot(spark.range(4), database, "numbers", refuse)
    assert spark.table(table).count() == 3
    publish_snapshot(spark.table(table).union(spark.range(5, 7)), database, "numbers")
    assert spark.newSession().table(table).count() == 5 and before.count() == 3


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(20)] + [(7, 7)]
    roots = {r.node: r.root for r in connect(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert roots == {**{i: 0 for i in range(51)}, **{100 + i: 100 for i in range(20)}}

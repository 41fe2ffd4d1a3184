"""Merge the people and products of an acquired company into our master data.

**People** are the same person if they have the same name and share an e-mail address or a
phone number, directly or through further records. Each record is tied to the first one
with the same name and contact, so a number shared by very many records forms a star and
not all of their pairs; the groups are the connected components. Our own people keep
their ids and stay apart from each other; acquired ones join them or get a new id.

**Products** match the current stock item of the same name.

New ids are hashes below zero, which the source never gives out: there is no global
numbering, and a re-run gives the same ids. Both targets are written as versions behind a
view, so a stopped run leaves the previous master data in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import is_current, money
from stockyard.operators import assert_unique, connect, new_id, publish_snapshot
from stockyard.plans.loads import new_ods
from stockyard.sources import as_tables

PEOPLE, PRODUCTS = "merged_people", "merged_products"
PEOPLE_COLUMNS = ["source", "source_id", "person_id", "acquired_ids", "emails", "phones", "logons"]
#: What the logon name of a person without a logon says.
NO_LOGON = "no-logon"


def _squeezed(text: "str | Column") -> Column:
    """Lower case without any white space; null when nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(text, r"\s+", "")), F.lit(""))


def _digits(text: "str | Column") -> Column:
    return F.nullif(F.regexp_replace(text, "[^0-9]", ""), F.lit(""))


def person_records(people: DataFrame, acquired: DataFrame) -> DataFrame:
    """Own and acquired people in one shape, contacts in the form in which they are compared.

    ``record`` numbers both kinds: twice the id, plus one for acquired people.
    """
    listed = lambda *values: F.array_compact(F.array(*values))
    own = people.select(
        F.lit("own").alias("source"), F.col("person_id").alias("source_id"), (F.col("person_id") * 2).alias("record"), F.trim("full_name").alias("full_name"),
        _squeezed("full_name").alias("name"), listed(_squeezed("email_address")).alias("emails"), listed(_digits("phone_number")).alias("phones"), listed("logon_name").alias("logons"),
    )
    theirs = acquired.select(
        F.lit("acquired").alias("source"), F.col("acquired_person_id").alias("source_id"), (F.col("acquired_person_id") * 2 + 1).alias("record"),
        F.concat_ws(" ", F.trim("first_name"), F.trim("middle_name"), F.trim("last_name")).alias("full_name"), _squeezed(F.concat_ws("", "first_name", "last_name")).alias("name"),
        F.array_compact(F.transform("emails", _squeezed)).alias("emails"), F.array_compact(F.transform("phones", _digits)).alias("phones"), F.array_compact("logons").alias("logons"),
    )
    return own.unionByName(theirs).withColumn("logons", F.filter("logons", lambda x: ~x.isin("", NO_LOGON)))


def same_people(records: DataFrame) -> DataFrame:
    """``record`` and ``root`` of every record that is linked to others: equal roots are one group.

    A contact of several own people tells nobody apart and links nothing.
    """
    contact = F.explode(F.array_union(F.transform("emails", lambda x: F.concat(F.lit("@"), x)), "phones")).alias("contact")
    contacts = records.select("record", "source", "name", contact)
    common = contacts.where("source = 'own'").groupBy("contact").agg(F.count_distinct("record").alias("n")).where("n > 1")
    useful = contacts.where("name IS NOT NULL").join(common, "contact", "left_anti").select("name", "contact", "record")
    first = useful.groupBy("name", "contact").agg(F.min("record").alias("first"))
    return connect(useful.join(first, ["name", "contact"]).select(F.col("record").alias("u"), F.col("first").alias("v"))).withColumnRenamed("node", "record")


def merged_people(people: DataFrame, acquired: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per own person and per group of acquired people that belongs to none.

    A group's acquired people join its own person with the smallest id. ``acquired_ids``,
    ``emails``, ``phones`` and ``logons`` list the distinct values of all records in a row,
    ascending. ``known`` (``source_id``, ``person_id``) holds ids given out before: a group
    keeps the id of its members, also when a record with a smaller id joins it.
    """
    records = person_records(people, acquired)
    grouped = records.join(same_people(records), "record", "left").withColumn("root", F.coalesce("root", "record"))
    is_own = F.col("source") == "own"
    heads = grouped.groupBy("root").agg(F.min(F.when(is_own, F.col("source_id"))).alias("own_id"), F.min(F.when(~is_own, F.col("source_id"))).alias("acquired_id"))
    heads = heads.withColumn("head", F.when(F.col("own_id").isNotNull(), F.col("own_id") * 2).otherwise(F.col("acquired_id") * 2 + 1)).select("root", "head")
    placed = grouped.join(heads, "root").withColumn("head", F.when(is_own, F.col("record")).otherwise(F.col("head")))
    values = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(column)
    rows = placed.groupBy("head").agg(
        F.array_sort(F.collect_set(F.when(~is_own, F.col("source_id")))).alias("acquired_ids"), values("emails"), values("phones"), values("logons"),
        F.max(F.when(F.col("record") == F.col("head"), F.col("full_name"))).alias("full_name"),
    )
    own, source_id = F.col("head") % 2 == 0, F.shiftright("head", 1)
    fresh = new_id(F.lit("acquired person"), source_id)
    if known is not None:
        before = placed.where(~is_own).select("head", "source_id").join(known, "source_id").groupBy("head").agg(F.min("person_id").alias("before"))
        rows, fresh = rows.join(before, "head", "left"), F.coalesce("before", fresh)
    return rows.select(
        F.when(own, "own").otherwise("acquired").alias("source"), source_id.alias("source_id"), F.when(own, source_id).otherwise(fresh).alias("person_id"),
        "full_name", "acquired_ids", "emails", "phones", "logons",
    )


def load_merged_people(spark: SparkSession, source, database: str) -> DataFrame:
    """Bring the people target in ``database`` up to date and return it. Ids given out before are kept."""
    t, table = as_tables(spark, source), f"`{database}`.`{PEOPLE}`"
    known = spark.table(table).where("source = 'acquired'").select("source_id", "person_id") if spark.catalog.tableExists(table) else None
    publish_snapshot(merged_people(t.people, t.acquired_people, known), database, PEOPLE, lambda rows: assert_unique(rows, "person_id", ["source", "source_id"]))
    return spark.table(table)


def merged_people_run(spark: SparkSession, source) -> DataFrame:
    """The merged people, written into a new database."""
    return load_merged_people(spark, source, new_ods(spark, "merged_people")).select(*PEOPLE_COLUMNS)


MERGED_COLUMNS = ["source", "source_id", "stock_item_id", "product_name", "unit_price", "categories", "colors"]


def matched_products(stock_items: DataFrame, acquired: DataFrame) -> DataFrame:
    """The acquired products with the ``stock_item_id`` of the current own item of the same name, or null.

    Names are compared without case and outer white space; of several items with one name,
    the smallest id counts.
    """
    name_key = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    own = stock_items.where(is_current("valid_to"))
    first = own.groupBy(name_key("stock_item_name").alias("name_key")).agg(F.min("stock_item_id").alias("stock_item_id"))
    return acquired.withColumn("name_key", name_key("product_name")).join(first, "name_key", "left").drop("name_key")


def new_product_id(product_id: "str | Column") -> Column:
    return new_id(F.lit("acquired product"), product_id)


def merged_products(stock_items: DataFrame, stock_groups: DataFrame, item_groups: DataFrame, acquired: DataFrame) -> DataFrame:
    """Own current stock items and the acquired products without a match, as one product list.

    The category and colour of a matched product are added to the own item. Acquired
    products never match each other; a new one gets an id below zero that stays the same
    on every run.
    """
    own = stock_items.where(is_current("valid_to")).dropDuplicates(["stock_item_id"])
    products = matched_products(stock_items, acquired)
    added = products.where("stock_item_id IS NOT NULL").select("stock_item_id", "category", "color")
    groups = item_groups.select("stock_item_id", "stock_group_id").distinct().join(stock_groups, "stock_group_id")
    labels = groups.select("stock_item_id", F.col("stock_group_name").alias("category"), F.lit(None).cast("string").alias("color")).union(added)
    labels = labels.groupBy("stock_item_id").agg(F.array_sort(F.collect_set("category")).alias("categories"), F.array_sort(F.collect_set("color")).alias("colors"))
    none = F.array().cast("array<string>")
    ours = own.join(labels, "stock_item_id", "left").select(
        F.lit("own").alias("source"), F.col("stock_item_id").alias("source_id"), "stock_item_id", F.col("stock_item_name").alias("product_name"),
        money("unit_price").alias("unit_price"), F.coalesce("categories", none).alias("categories"), F.coalesce("colors", none).alias("colors"),
    )
    theirs = products.where("stock_item_id IS NULL").select(
        F.lit("acquired").alias("source"), F.col("acquired_product_id").alias("source_id"), new_product_id("acquired_product_id").alias("stock_item_id"),
        "product_name", money("list_price").alias("unit_price"), F.array_compact(F.array("category")).alias("categories"), F.array_compact(F.array("color")).alias("colors"),
    )
    return ours.unionByName(theirs)


def load_merged_products(spark: SparkSession, source, database: str) -> DataFrame:
    """Add the merged products that the table ``merged_products`` lacks, and return it."""
    t, table = as_tables(spark, source), f"`{database}`.merged_products"
    merged = merged_products(t.stock_items, t.stock_groups, t.stock_item_groups, t.acquired_products)
    assert_unique(merged, "stock_item_id", ["source", "source_id"])
    if not spark.catalog.tableExists(table):
        merged.limit(0).write.format("parquet").saveAsTable(table)
    merged.join(spark.table(table).select("source", "source_id"), ["source", "source_id"], "left_anti").select(*MERGED_COLUMNS).write.insertInto(table)
    return spark.table(table).select(*MERGED_COLUMNS)


def merged_products_run(spark: SparkSession, source) -> DataFrame:
    """The merged product list, written into a new database."""
    return load_merged_products(spark, source, new_ods(spark, "merged_products"))


def merge_master_data(spark: SparkSession, source, database: str) -> DataFrame:
    """Merge people and products into their targets in ``database``; returns where each acquired record went.

    ``entity`` is person or product, ``acquired_id`` the acquired company's id, ``target_id``
    the id in our master data and ``action`` whether the record matched one of ours or was
    added. Acquired records that are the same person share a target.
    """
    t = as_tables(spark, source)
    people = load_merged_people(spark, t, database).select(
        F.lit("person").alias("entity"), F.explode("acquired_ids").alias("acquired_id"), F.col("person_id").alias("target_id"), (F.col("source") == "own").alias("matched")
    )
    load_merged_products(spark, t, database)
    products = matched_products(t.stock_items, t.acquired_products).select(
        F.lit("product").alias("entity"), F.col("acquired_product_id").alias("acquired_id"),
        F.coalesce("stock_item_id", new_product_id("acquired_product_id")).alias("target_id"), F.col("stock_item_id").isNotNull().alias("matched"),
    )
    return people.unionByName(products).select("entity", "acquired_id", "target_id", F.when(F.col("matched"), "matched").otherwise("added").alias("action"))


def merge_master_data_run(spark: SparkSession, source) -> DataFrame:
    """The merge into a new database."""
    return merge_master_data(spark, source, new_ods(spark, "master_data"))

"""Ingest of missed purchase-order files: shred, type, quarantine and load.

A file body is ``{"PurchaseOrders": [{...}, ...]}`` with every value meant as text:
numbers usually arrive quoted, ``OuterPackageId`` is a list, a quoted or bare number,
or absent, and some dates are malformed. Bodies are parsed once into a VARIANT; each
record is exploded with its position, every field is read as text and then cast with
an explicit format check, so a malformed value becomes a quarantine reason instead of a
silently wrong number or date.

The same ``shred`` function serves the batch job and the streaming job
(``stockyard.streaming``), so both accept and reject exactly the same records.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions import json_doc, json_kind
from stockyard.operators import assert_unique, hash_key, new_id
from stockyard.plans.common import current_items
from stockyard.sources import Tables, as_tables

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Record key -> (output column, type). Types: text, whole (bigint), int, dec3, dec2, date.
FIELDS = [
    ("StockItemName", "stock_item_name", "text"),
    ("Supplier", "supplier_id", "whole"),
    ("UnitPackageId", "unit_package_id", "whole"),
    ("Brand", "brand", "text"),
    ("LeadTimeDays", "lead_time_days", "int"),
    ("QuantityPerOuter", "quantity_per_outer", "int"),
    ("TaxRate", "tax_rate", "dec3"),
    ("UnitPrice", "unit_price", "dec2"),
    ("RecommendedRetailPrice", "recommended_retail_price", "dec2"),
    ("TypicalWeightPerUnit", "typical_weight_per_unit", "dec3"),
    ("CountryOfManufacture", "country_of_manufacture", "text"),
    ("Range", "range", "text"),
    ("OrderDate", "order_date", "date"),
    ("DeliveryMethod", "delivery_method", "text"),
    ("ExpectedDeliveryDate", "expected_delivery_date", "date"),
    ("SupplierReference", "supplier_reference", "text"),
]
REQUIRED = ["StockItemName", "Supplier", "OrderDate"]

ACCEPTED_COLUMNS = [
    "doc_id", "record_index", "stock_item_name", "stock_item_id", "supplier_id", "unit_package_id",
    "outer_package_ids", "brand", "lead_time_days", "quantity_per_outer", "tax_rate", "unit_price",
    "recommended_retail_price", "typical_weight_per_unit", "country_of_manufacture", "range",
    "order_date", "delivery_method", "expected_delivery_date", "supplier_reference",
]


def _text(rec: Column, key: str) -> Column:
    """The value at ``key`` as text if it is a JSON string or number; null if absent or null."""
    v = F.try_variant_get(rec, f"$.{key}", "variant")
    return F.when(json_kind(v) != "VOID", F.try_variant_get(rec, f"$.{key}", "string"))


def _scalar_ok(rec: Column, key: str) -> Column:
    """False when the value at ``key`` is an object, array or boolean."""
    v = F.try_variant_get(rec, f"$.{key}", "variant")
    return ~F.coalesce(json_kind(v).isin("OBJECT", "ARRAY", "BOOLEAN"), F.lit(False))


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for a text value and a target type; ok is false when present but invalid."""
    t = F.trim(text)
    if kind == "text":
        return text, F.lit(True)
    if kind in ("whole", "int"):
        target = "bigint" if kind == "whole" else "int"
        val = F.when(t.rlike(WHOLE), t.try_cast(target))
    elif kind in ("dec2", "dec3"):
        val = F.when(t.rlike(DECIMAL), t.try_cast("decimal(18,2)" if kind == "dec2" else "decimal(18,3)"))
    elif kind == "date":
        val = F.when(t.rlike(ISO_DATE), t.try_cast("date"))
    else:
        raise ValueError(kind)
    return val, text.isNull() | val.isNotNull()


def _outer_package_ids(rec: Column) -> tuple[Column, Column]:
    """A list of whole numbers from an array, or a one-element list from a scalar."""
    v = F.try_variant_get(rec, "$.OuterPackageId", "variant")
    kind = json_kind(v)
    elems = F.try_variant_get(rec, "$.OuterPackageId", "array<variant>")
    as_text = F.transform(elems, lambda e: F.when(json_kind(e).isin("STRING", "BIGINT", "DECIMAL", "DOUBLE"), F.trim(F.try_variant_get(e, "$", "string"))))
    from_array = F.transform(as_text, lambda s: F.when(s.rlike(WHOLE), s.try_cast("bigint")))
    scalar = F.trim(F.try_variant_get(rec, "$.OuterPackageId", "string"))
    from_scalar = F.array(F.when(scalar.rlike(WHOLE), scalar.try_cast("bigint")))
    value = (
        F.when(kind == "ARRAY", from_array)
        .when(kind.isin("STRING", "BIGINT", "DECIMAL", "DOUBLE"), from_scalar)
    )
    present = kind.isNotNull() & (kind != "VOID")
    ok = ~present | (value.isNotNull() & F.coalesce(F.forall(value, lambda x: x.isNotNull()), F.lit(False)))
    return value, ok


def shred(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchase-order files into typed records and quarantined rows.

    Returns ``(records, unreadable)``: ``records`` has one row per record of a readable
    body with ``doc_id``, ``record_index``, the typed fields and ``reason`` (null when
    accepted); ``unreadable`` has ``doc_id``, a null ``record_index`` and ``reason`` for
    bodies that are not JSON or hold no PurchaseOrders array. A repeated file (same
    ``doc_id``) is read once.
    """
    files = docs.select("doc_id", "body").dropDuplicates(["doc_id"])
    parsed = files.select(
        "doc_id",
        F.try_variant_get(json_doc("body"), "$.PurchaseOrders", "array<variant>").alias("records"),
        json_doc("body").isNull().alias("invalid"),
    )
    unreadable = parsed.where(F.col("records").isNull()).select(
        "doc_id",
        F.lit(None).cast("int").alias("record_index"),
        F.when(F.col("invalid"), F.lit("body is not valid JSON")).otherwise(F.lit("body has no PurchaseOrders array")).alias("reason"),
    )
    exploded = parsed.where(F.col("records").isNotNull()).select(
        "doc_id", F.posexplode("records").alias("record_index", "rec")
    )
    rec = F.col("rec")
    cols, reasons = [], []
    for key, name, kind in FIELDS:
        text = _text(rec, key)
        value, ok = _typed(text, kind)
        ok = ok & _scalar_ok(rec, key)
        cols.append(value.alias(name))
        if key in REQUIRED:
            reasons.append(F.when(text.isNull() & _scalar_ok(rec, key), F.lit(f"{key} is missing")))
        reasons.append(F.when(~ok, F.lit(f"{key} is not a valid {kind} value")))
    opids, opids_ok = _outer_package_ids(rec)
    cols.append(opids.alias("outer_package_ids"))
    reasons.append(F.when(~opids_ok, F.lit("OuterPackageId is not a list of whole numbers")))
    records = exploded.select(
        "doc_id",
        F.col("record_index").cast("int").alias("record_index"),
        *cols,
        F.nullif(F.concat_ws("; ", *reasons), F.lit("")).alias("reason"),
    )
    return records, unreadable


def match_items(accepted: DataFrame, t: Tables) -> DataFrame:
    """Add ``stock_item_id``: the smallest current id whose trimmed name equals the record's."""
    names = (
        current_items(t)
        .groupBy(F.rtrim("stock_item_name").alias("_name"))
        .agg(F.min("stock_item_id").alias("stock_item_id"))
    )
    keyed = accepted.withColumn("_name", F.rtrim("stock_item_name"))
    return keyed.join(names, "_name", "left").select(*ACCEPTED_COLUMNS)


def accepted_records(spark: SparkSession, source) -> DataFrame:
    """Every accepted record of the purchase-order files, typed, with its matched stock item."""
    t = as_tables(spark, source)
    records, _ = shred(t.purchase_order_docs)
    return match_items(records.where(F.col("reason").isNull()), t)


def rejected_records(spark: SparkSession, source) -> DataFrame:
    """The quarantine: unreadable bodies (null record_index) and rejected records, with a reason."""
    t = as_tables(spark, source)
    records, unreadable = shred(t.purchase_order_docs)
    return unreadable.unionByName(records.where(F.col("reason").isNotNull()).select("doc_id", "record_index", "reason"))


NEW_ITEM_ATTRIBUTES = [
    "supplier_id", "brand", "lead_time_days", "quantity_per_outer", "tax_rate", "unit_price",
    "recommended_retail_price", "typical_weight_per_unit", "country_of_manufacture", "range",
]


def new_items_from(accepted: DataFrame) -> DataFrame:
    """One row per new (unmatched) trimmed item name, attributes from its first record."""
    unmatched = accepted.where(F.col("stock_item_id").isNull())
    first = F.min_by(F.struct(*NEW_ITEM_ATTRIBUTES), F.struct("doc_id", "record_index"))
    return (
        unmatched.groupBy(F.rtrim("stock_item_name").alias("stock_item_name"))
        .agg(first.alias("a"), F.count(F.lit(1)).alias("record_count"))
        .select("stock_item_name", *[F.col(f"a.{c}").alias(c) for c in NEW_ITEM_ATTRIBUTES], "record_count")
    )


def new_stock_items(spark: SparkSession, source) -> DataFrame:
    """The stock items the ingest would add: accepted names matching no current item."""
    return new_items_from(accepted_records(spark, source))


# ---------------------------------------------------------------------------
# The load
# ---------------------------------------------------------------------------

TABLES = {
    "records": "purchase_doc_records",
    "rejects": "purchase_doc_rejects",
    "items": "new_stock_items",
    "orders": "purchase_orders",
    "lines": "purchase_order_lines",
    "files": "purchase_doc_files",
}


def _append_new(spark: SparkSession, df: DataFrame, table: str, keys: list[str], bucketed: bool = False, within: "Column | None" = None) -> None:
    """Append rows whose ``keys`` are not yet in ``table`` (created on first use).

    ``within`` limits the rows of ``table`` that can have such a key. As a range of file
    numbers it lets the scan skip what earlier batches wrote.

    With ``bucketed`` the table is created bucketed on ``keys`` (as many buckets as the
    session's shuffle partitions), so later key lookups shuffle only the new rows; its
    keys are never null. In other tables a null key equals another.
    """
    if not spark.catalog.tableExists(table):
        writer = df.limit(0).write.format("parquet")
        if bucketed:
            writer = writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortBy(*keys)
        writer.saveAsTable(table)
    existing = spark.table(table)
    existing = (existing if within is None else existing.where(within)).select(*keys)
    known = keys if bucketed else reduce(and_, [df[k].eqNullSafe(existing[k]) for k in keys])
    df.join(existing, known, "left_anti").select(*df.columns).write.insertInto(table)


def ingest(spark: SparkSession, source, database: str, docs: DataFrame | None = None) -> None:
    """Ingest purchase-order files into ``database``: records, quarantine, items, orders, lines.

    Files whose ``doc_id`` is in the files table are skipped, so a repeated file is
    ingested once; only records in the batch's range of file numbers are looked up. The files table is written last, after every other table; each
    earlier append adds only keys not yet present, so a run stopped part-way is simply
    run again. New items get a negative id hashed from their trimmed name, which no
    stock item of the source has.
    """
    t = as_tables(spark, source)
    docs = t.purchase_order_docs if docs is None else docs
    rec_table, rej_table = f"`{database}`.`{TABLES['records']}`", f"`{database}`.`{TABLES['rejects']}`"
    files_table = f"`{database}`.`{TABLES['files']}`"
    first, last = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    batch = F.lit(False) if first is None else F.col("doc_id").between(F.lit(first), F.lit(last))
    if spark.catalog.tableExists(files_table):
        docs = docs.join(spark.table(files_table).where(batch).select("doc_id"), "doc_id", "left_anti")

    records, unreadable = shred(docs)
    records = records.persist()
    try:
        accepted = match_items(records.where(F.col("reason").isNull()), t)
        rejects = unreadable.unionByName(records.where(F.col("reason").isNotNull()).select("doc_id", "record_index", "reason"))
        _append_new(spark, rejects, rej_table, ["doc_id", "record_index"], within=batch)

        items = new_items_from(accepted).withColumn("stock_item_id", new_id("stock_item_name"))
        assert_unique(items, "stock_item_id", ["stock_item_name"])
        _append_new(spark, items, f"`{database}`.`{TABLES['items']}`", ["stock_item_name"])
        item_ids = spark.table(f"`{database}`.`{TABLES['items']}`").select(
            F.col("stock_item_name").alias("_new_name"), F.col("stock_item_id").alias("_new_id")
        )
        resolved = accepted.join(item_ids, F.rtrim(accepted.stock_item_name) == item_ids._new_name, "left").select(
            *[c for c in ACCEPTED_COLUMNS if c != "stock_item_id"],
            F.coalesce("stock_item_id", "_new_id").alias("resolved_item_id"),
            "stock_item_id",
        )
        po_key = hash_key("doc_id", "record_index")
        orders = resolved.select(
            po_key.alias("purchase_order_id"), "doc_id", "record_index", "supplier_id", "order_date",
            "delivery_method", "expected_delivery_date", "supplier_reference",
        )
        lines = resolved.select(
            po_key.alias("purchase_order_line_id"), po_key.alias("purchase_order_id"), "doc_id",
            F.col("resolved_item_id").alias("stock_item_id"), "outer_package_ids", "quantity_per_outer",
            "unit_price", "tax_rate",
        )
        _append_new(spark, orders, f"`{database}`.`{TABLES['orders']}`", ["purchase_order_id"], bucketed=True, within=batch)
        _append_new(spark, lines, f"`{database}`.`{TABLES['lines']}`", ["purchase_order_line_id"], bucketed=True, within=batch)
        _append_new(spark, accepted, rec_table, ["doc_id", "record_index"], bucketed=True, within=batch)
        files = docs.groupBy("doc_id").agg(F.min("file_name").alias("file_name"), F.min("received_at").alias("received_at"))
        _append_new(spark, files, files_table, ["doc_id"], within=batch)
    finally:
        records.unpersist()


def ingest_entry_run(spark: SparkSession, source) -> DataFrame:
    """Ingest every file into a fresh ODS database and return the accepted records."""
    from stockyard.plans.loads import new_ods

    db = new_ods(spark, "purchase_docs")
    ingest(spark, source, db)
    return spark.table(f"`{db}`.`{TABLES['records']}`").select(*ACCEPTED_COLUMNS)


_DOC_SQL = r"""
WITH f AS (SELECT DISTINCT ON (doc_id) doc_id, body FROM purchase_order_docs),
d AS (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS doc FROM f),
r AS (SELECT doc_id, unnest(json_extract(doc, '$.PurchaseOrders[*]')) AS rec,
             unnest(range(json_array_length(doc, '$.PurchaseOrders')::BIGINT))::INTEGER AS record_index
      FROM d WHERE json_type(doc, '$.PurchaseOrders') = 'ARRAY'),
v AS (SELECT doc_id, record_index, rec,
  CASE WHEN json_type(rec, '$.StockItemName') IN ('VARCHAR','UBIGINT','BIGINT','DOUBLE') THEN json_extract_string(rec, '$.StockItemName') END AS stock_item_name,
  CASE WHEN json_type(rec, '$.Supplier') IN ('VARCHAR','UBIGINT','BIGINT','DOUBLE') THEN trim(json_extract_string(rec, '$.Supplier')) END AS supplier_t,
  CASE WHEN json_type(rec, '$.OrderDate') IN ('VARCHAR','UBIGINT','BIGINT','DOUBLE') THEN trim(json_extract_string(rec, '$.OrderDate')) END AS order_date_t,
  json_type(rec, '$.OuterPackageId') AS opk
  FROM r),
ok AS (SELECT *,
  stock_item_name IS NOT NULL AND supplier_t IS NOT NULL AND regexp_full_match(supplier_t, '[+-]?[0-9]+')
  AND order_date_t IS NOT NULL AND regexp_full_match(order_date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(order_date_t AS DATE) IS NOT NULL AS good
  FROM v)
"""

# Reference counts for the ingest: accepted records with the three required fields.
ACCEPTED_KEYS_SQL = _DOC_SQL + "SELECT doc_id, record_index, stock_item_name FROM ok WHERE good"

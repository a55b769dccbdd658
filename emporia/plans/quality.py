"""Data quality: constraint audits, dangling references, validation with a
quarantine, customer clean-up and duplicate detection.

The warehouse declares keys and text lengths that the loads never enforce;
``audit_constraints`` counts how often the data breaks them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import blank_to_null, float_id_to_long, fold_accents
from emporia.functions.text import trim_whitespace
from emporia.plans.base import order_items
from emporia.tables import Tables

# Declared primary keys: table -> key column.
DECLARED_KEYS = (
    ("shoppers", "id"),
    ("login_attempts", "id"),
    ("shop_orders", "id"),
    ("coupons", "id"),
)

# Declared text length limits in characters: (table, column, limit).
DECLARED_LENGTHS = (
    ("shoppers", "first_name", 100),
    ("shoppers", "last_name", 100),
    ("shoppers", "address", 20),
    ("shoppers", "gender", 200),
    ("shoppers", "zip_code", 200),
    ("shop_orders", "status", 255),
)


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule: (table_name, column_name, rule, violations).

    Each table is scanned once; its counts come from a single aggregation.
    """
    parts = []
    names = sorted({t for t, _ in DECLARED_KEYS} | {t for t, _, _ in DECLARED_LENGTHS})
    for table in names:
        df = tables[table]
        aggs, labels = [], []
        for t, key in DECLARED_KEYS:
            if t == table:
                aggs += [
                    F.count_if(F.col(key).isNull()).alias(f"null_{key}"),
                    (F.count(key) - F.count_distinct(key)).alias(f"dup_{key}"),
                ]
                labels += [(key, "null_key", f"null_{key}"), (key, "duplicate_key", f"dup_{key}")]
        for t, col, limit in DECLARED_LENGTHS:
            if t == table:
                aggs.append(F.count_if(F.length(col) > limit).alias(f"long_{col}"))
                labels.append((col, "too_long", f"long_{col}"))
        row = df.agg(*aggs)
        stack = F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(a).cast("bigint").alias("violations"))
                for c, r, a in labels
            ])
        )
        parts.append(row.select(F.lit(table).alias("table_name"), stack.alias("s")).select("table_name", "s.*"))
    return reduce(DataFrame.unionByName, parts)


# References checked by dangling_references: (source table, column, target
# table, target column).
REFERENCES = (
    ("order_lines", "order_id", "shop_orders", "id"),
    ("order_lines", "product_id", "products", "id"),
    ("order_lines", "coupon_id", "coupons", "id"),
    ("products", "category_id", "product_categories", "id"),
    ("products", "supplier_id", "suppliers", "id"),
    ("login_attempts", "customer_id", "shoppers", "id"),
    ("shop_orders", "customer_id", "shoppers", "id"),
)


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for src, col, dst, dst_col in REFERENCES:
        value = float_id_to_long(col) if (src, col) == ("order_lines", "coupon_id") else F.col(col)
        refs = tables[src].select(value.alias("v")).where(F.col("v").isNotNull())
        targets = tables[dst].select(F.col(dst_col).alias("v")).distinct().withColumn("_hit", F.lit(True))
        joined = refs.join(targets, "v", "left")
        dangling = F.col("_hit").isNull()
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("checked"),
                F.count_if(dangling).alias("dangling"),
                F.count_distinct(F.when(dangling, F.col("v"))).alias("distinct_dangling"),
            ).select(F.lit(f"{src}.{col}").alias("reference"), "checked", "dangling", "distinct_dangling")
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_order_lines(order_lines, shop_orders, products, coupons) -> DataFrame:
    """Every order line with ``reason``, the first rule it fails (NULL if none)."""
    lines = order_items(order_lines).withColumn("_raw_coupon", F.col("coupon_id"))
    orders = shop_orders.select(F.col("id").alias("_o")).distinct()
    prods = products.select(F.col("id").alias("_p")).distinct()
    coups = coupons.select(F.col("id").alias("_c")).distinct()
    j = (
        lines.join(orders, lines.order_id == orders._o, "left")
        .join(prods, F.col("product_id") == F.col("_p"), "left")
        .join(coups, F.col("coupon_id") == F.col("_c"), "left")
    )
    reason = (
        F.when(F.col("_o").isNull(), "missing_order")
        .when(F.col("_p").isNull(), "unknown_product")
        .when(F.col("amount").isNull() | (F.col("amount") < 1), "bad_amount")
        .when(F.col("coupon_id").isNotNull() & F.col("_c").isNull(), "unknown_coupon")
    )
    return j.select("id", "order_id", "product_id", "amount", "coupon_id", reason.alias("reason"))


TEXT_COLUMNS = ("first_name", "last_name", "address", "gender", "zip_code")
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{3})?$"
FEMALE = ("f", "female")
MALE = ("m", "male")


def clean_customers(shoppers: DataFrame) -> DataFrame:
    cleaned = {c: blank_to_null(c) for c in TEXT_COLUMNS}
    g = F.lower(cleaned["gender"])
    gender = F.when(g.isin(*FEMALE), "F").when(g.isin(*MALE), "M")
    zip_code = F.when(cleaned["zip_code"].rlike(ZIP_PATTERN), cleaned["zip_code"])
    return shoppers.select(
        "id",
        cleaned["first_name"].alias("first_name"),
        cleaned["last_name"].alias("last_name"),
        cleaned["address"].alias("address"),
        gender.alias("gender"),
        zip_code.alias("zip_code"),
        zip_code.isNotNull().alias("zip_valid"),
        "shard",
    )


def conflicting_customer_ids(shoppers: DataFrame) -> DataFrame:
    versions = shoppers.select("id", *TEXT_COLUMNS).dropDuplicates()
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        *[(F.count_distinct(F.struct(c)) > 1).alias(f"_d_{c}") for c in TEXT_COLUMNS],
    ).where(F.col("versions") >= 2)
    differing = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in TEXT_COLUMNS]))
    shards = shoppers.groupBy("id").agg(F.array_sort(F.collect_set("shard")).alias("shards"))
    return per_id.join(shards, "id").select("id", "versions", "shards", F.array_sort(differing).alias("differing"))


# Name parts that mean "no value", compared trimmed and lower-cased.
NAME_TOKENS = ("", "na", "null", "n/a", "none", "nan", "#n/a")


def normalised_name(first: F.Column, last: F.Column) -> F.Column:
    """'first last' lower-cased, accents removed, white space trimmed and
    collapsed; NULL when either part is missing or a missing-value token."""

    def part(c: F.Column) -> F.Column:
        t = F.lower(trim_whitespace(c))
        return F.when(c.isNotNull() & ~t.isin(*NAME_TOKENS), c)

    joined = F.concat_ws(" ", part(first), part(last))
    folded = fold_accents(joined)
    tidy = F.regexp_replace(trim_whitespace(folded), r"\s+", " ")
    return F.when(part(first).isNotNull() & part(last).isNotNull(), tidy)


def zip_prefix(zip_code: F.Column) -> F.Column:
    head = F.substring(trim_whitespace(zip_code), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}$"), head)


def near_duplicate_customers(shoppers: DataFrame) -> DataFrame:
    """Pairs of distinct ids sharing a normalised name and zip prefix.

    Rows are reduced to distinct (id, name, prefix) first; the self-join on
    the blocking key then emits exactly the pairs the report lists.
    """
    keys = shoppers.select(
        "id",
        normalised_name(F.col("first_name"), F.col("last_name")).alias("name"),
        zip_prefix(F.col("zip_code")).alias("zip_prefix"),
    ).where(F.col("name").isNotNull() & F.col("zip_prefix").isNotNull()).distinct()
    a = keys.select(F.col("id").alias("id_a"), "name", "zip_prefix")
    b = keys.select(F.col("id").alias("id_b"), "name", "zip_prefix")
    return a.join(b, ["name", "zip_prefix"]).where(F.col("id_a") < F.col("id_b")).select(
        "id_a", "id_b", "name", "zip_prefix"
    ).distinct()


def run_audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audit_constraints({n: t.read(n) for n in ("shoppers", "login_attempts", "shop_orders", "coupons")})


def run_dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    names = {s for s, _, _, _ in REFERENCES} | {d for _, _, d, _ in REFERENCES}
    return dangling_references({n: t.read(n) for n in names})


def run_quarantine_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate order lines, store order_item_clean and order_item_quarantine,
    and return all lines with their reason."""
    from emporia.plans.payments import split_and_store
    from emporia.sinks.tables import run_database

    t = Tables(spark, folder)
    checked = quarantine_order_lines(t.order_lines, t.shop_orders, t.products, t.coupons)
    return split_and_store(checked, run_database(spark, scope=folder), "order_item_clean", "order_item_quarantine")


def run_clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_customers(Tables(spark, folder).shoppers)


def run_conflicting_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return conflicting_customer_ids(Tables(spark, folder).shoppers)


def run_near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_customers(Tables(spark, folder).shoppers)


# SQL (DuckDB) stating what each report returns.
AUDIT_CONSTRAINTS_SQL = """
SELECT 'shoppers' AS table_name, 'id' AS column_name, 'null_key' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS violations FROM shoppers
UNION ALL SELECT 'shoppers', 'id', 'duplicate_key', COUNT(id) - COUNT(DISTINCT id) FROM shoppers
UNION ALL SELECT 'login_attempts', 'id', 'null_key', COUNT(*) FILTER (WHERE id IS NULL) FROM login_attempts
UNION ALL SELECT 'login_attempts', 'id', 'duplicate_key', COUNT(id) - COUNT(DISTINCT id) FROM login_attempts
UNION ALL SELECT 'shop_orders', 'id', 'null_key', COUNT(*) FILTER (WHERE id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'id', 'duplicate_key', COUNT(id) - COUNT(DISTINCT id) FROM shop_orders
UNION ALL SELECT 'coupons', 'id', 'null_key', COUNT(*) FILTER (WHERE id IS NULL) FROM coupons
UNION ALL SELECT 'coupons', 'id', 'duplicate_key', COUNT(id) - COUNT(DISTINCT id) FROM coupons
UNION ALL SELECT 'shoppers', 'first_name', 'too_long', COUNT(*) FILTER (WHERE length(first_name) > 100) FROM shoppers
UNION ALL SELECT 'shoppers', 'last_name', 'too_long', COUNT(*) FILTER (WHERE length(last_name) > 100) FROM shoppers
UNION ALL SELECT 'shoppers', 'address', 'too_long', COUNT(*) FILTER (WHERE length(address) > 20) FROM shoppers
UNION ALL SELECT 'shoppers', 'gender', 'too_long', COUNT(*) FILTER (WHERE length(gender) > 200) FROM shoppers
UNION ALL SELECT 'shoppers', 'zip_code', 'too_long', COUNT(*) FILTER (WHERE length(zip_code) > 200) FROM shoppers
UNION ALL SELECT 'shop_orders', 'status', 'too_long', COUNT(*) FILTER (WHERE length(status) > 255) FROM shop_orders
"""


def _dangling_sql(src: str, col: str, dst: str, dst_col: str) -> str:
    v = f"CASE WHEN isnan({col}) THEN NULL ELSE CAST({col} AS BIGINT) END" if col == "coupon_id" else col
    return (
        f"SELECT '{src}.{col}' AS reference, COUNT(*) AS checked, "
        f"COUNT(*) FILTER (WHERE v NOT IN (SELECT {dst_col} FROM {dst} WHERE {dst_col} IS NOT NULL)) AS dangling, "
        f"COUNT(DISTINCT v) FILTER (WHERE v NOT IN (SELECT {dst_col} FROM {dst} WHERE {dst_col} IS NOT NULL)) AS distinct_dangling "
        f"FROM (SELECT {v} AS v FROM {src}) WHERE v IS NOT NULL"
    )


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(_dangling_sql(*r) for r in REFERENCES)

QUARANTINE_ORDER_LINES_SQL = """
WITH l AS (SELECT id, order_id, product_id, amount,
                  CASE WHEN isnan(coupon_id) THEN NULL ELSE CAST(coupon_id AS BIGINT) END AS coupon_id FROM order_lines)
SELECT *, CASE WHEN order_id NOT IN (SELECT id FROM shop_orders) THEN 'missing_order'
               WHEN product_id NOT IN (SELECT id FROM products) THEN 'unknown_product'
               WHEN amount IS NULL OR amount < 1 THEN 'bad_amount'
               WHEN coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT id FROM coupons) THEN 'unknown_coupon' END AS reason
FROM l
"""

_CLEAN = "CASE WHEN lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('', 'na', 'n/a', 'null', 'none', 'nan', '#n/a') THEN NULL ELSE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END"

CLEAN_CUSTOMERS_SQL = f"""
WITH c AS (SELECT id, {_CLEAN.format(c='first_name')} AS first_name, {_CLEAN.format(c='last_name')} AS last_name,
                  {_CLEAN.format(c='address')} AS address, {_CLEAN.format(c='gender')} AS g,
                  {_CLEAN.format(c='zip_code')} AS z, shard FROM shoppers)
SELECT id, first_name, last_name, address,
       CASE WHEN lower(g) IN ('f', 'female') THEN 'F' WHEN lower(g) IN ('m', 'male') THEN 'M' END AS gender,
       CASE WHEN regexp_full_match(z, '[0-9]{{5}}(-[0-9]{{3}})?') THEN z END AS zip_code,
       regexp_full_match(z, '[0-9]{{5}}(-[0-9]{{3}})?') IS TRUE AS zip_valid, shard
FROM c
"""

CONFLICTING_CUSTOMER_IDS_SQL = """
WITH v AS (SELECT DISTINCT id, first_name, last_name, address, gender, zip_code FROM shoppers),
g AS (SELECT id, COUNT(*) AS versions,
             COUNT(DISTINCT ROW(first_name)) > 1 AS d1, COUNT(DISTINCT ROW(last_name)) > 1 AS d2,
             COUNT(DISTINCT ROW(address)) > 1 AS d3, COUNT(DISTINCT ROW(gender)) > 1 AS d4,
             COUNT(DISTINCT ROW(zip_code)) > 1 AS d5
      FROM v GROUP BY id HAVING COUNT(*) >= 2),
s AS (SELECT id, list_sort(list_distinct(list(shard))) AS shards FROM shoppers GROUP BY id)
SELECT g.id, g.versions, s.shards,
       list_sort(list_filter([CASE WHEN d1 THEN 'first_name' END, CASE WHEN d2 THEN 'last_name' END,
                              CASE WHEN d3 THEN 'address' END, CASE WHEN d4 THEN 'gender' END,
                              CASE WHEN d5 THEN 'zip_code' END], lambda x: x IS NOT NULL)) AS differing
FROM g JOIN s USING (id)
"""

_NAME_PART = "CASE WHEN {c} IS NULL OR lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('', 'na', 'null', 'n/a', 'none', 'nan', '#n/a') THEN NULL ELSE {c} END"

NEAR_DUPLICATE_CUSTOMERS_SQL = f"""
WITH k AS (SELECT DISTINCT id,
             regexp_replace(regexp_replace(strip_accents(lower({_NAME_PART.format(c='first_name')} || ' ' || {_NAME_PART.format(c='last_name')})),
                                           '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS name,
             CASE WHEN regexp_full_match(substr(regexp_replace(zip_code, '^\\s+|\\s+$', '', 'g'), 1, 5), '[0-9]{{5}}')
                  THEN substr(regexp_replace(zip_code, '^\\s+|\\s+$', '', 'g'), 1, 5) END AS zip_prefix
           FROM shoppers)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, a.name, a.zip_prefix
FROM k a JOIN k b ON a.name = b.name AND a.zip_prefix = b.zip_prefix AND a.id < b.id
"""

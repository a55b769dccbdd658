"""Payment reports and payment validation.

Payments reference orders by an id stored as text; the key used to join
them is that text with surrounding white space removed, read as a whole
number when only digits remain (``text_id_to_long``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions import month_label, text_id_to_long
from emporia.plans.base import order_facts, priced_lines, product_facts
from emporia.tables import Tables

MATCH_TOLERANCE = 0.01


def keyed_payments(payments: DataFrame) -> DataFrame:
    """Distinct payment rows with ``order_key``; rows without a key dropped."""
    return payments.dropDuplicates().withColumn("order_key", text_id_to_long("order_id")).where(
        F.col("order_key").isNotNull()
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    p = keyed_payments(payments)
    return p.groupBy(F.col("order_key").alias("order_id")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("payment_value").cast("double")).alias("paid"),
        F.array_sort(F.collect_set("payment_type")).alias("types"),
        F.max("payment_installments").alias("max_installments"),
    )


def payment_reconciliation(payments, shop_orders, order_lines, products) -> DataFrame:
    orders = shop_orders.select(F.col("id").alias("order_id")).distinct()
    goods = priced_lines(order_lines, products).groupBy("order_id").agg(
        F.sum("revenue").cast("double").alias("goods"), F.max(F.lit(True)).alias("_has_lines")
    )
    paid = keyed_payments(payments).groupBy(F.col("order_key").alias("order_id")).agg(
        F.sum(F.col("payment_value").cast("double")).alias("paid"), F.max(F.lit(True)).alias("_has_pay")
    )
    both = goods.join(paid, "order_id", "full_outer").join(orders, "order_id")
    g = F.coalesce(F.col("goods"), F.lit(0.0))
    p = F.coalesce(F.col("paid"), F.lit(0.0))
    diff = p - g
    state = (
        F.when(F.col("_has_pay").isNull(), "unpaid")
        .when(F.col("_has_lines").isNull(), "no_lines")
        .when(F.abs(diff) <= MATCH_TOLERANCE, "matched")
        .when(diff > 0, "overpaid")
        .otherwise("underpaid")
    )
    return both.select("order_id", g.alias("goods"), p.alias("paid"), diff.alias("difference"), state.alias("state"))


def supplier_payouts(payments: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """What was paid for each order, split over the suppliers of its products in
    proportion to the worth of their lines: order_id, supplier_id, share.

    Shares are whole cents and add up to what was paid: cents left over by
    cutting go to the largest cut-off fractions.  An order without lines of any
    worth has one share without supplier.  Amounts are counted in cents, as
    whole numbers, so nothing is lost to rounding.
    """
    cents = F.round(F.col("payment_value").cast("double") * 100).cast("bigint")
    paid = keyed_payments(payments).groupBy(F.col("order_key").alias("order_id")).agg(F.sum(cents).alias("paid"))
    facts = product_facts(products).select(F.col("id").alias("product_id"), "supplier_id", "price")
    value = (F.col("amount").cast("decimal(19,0)") * F.col("price") * 100).cast("decimal(38,0)")
    worth = F.when((F.col("amount") > 0) & (F.col("price") > 0), value)
    lines = order_lines.select("order_id", "product_id", "amount").join(facts, "product_id")
    worths = lines.groupBy("order_id", "supplier_id").agg(F.sum(worth).alias("worth")).where("worth > 0")
    order = Window.partitionBy("order_id")
    split = paid.where("paid > 0").join(worths, "order_id", "left")
    split = split.withColumn("total", F.sum("worth").over(order))
    # The exact product of two whole numbers, cut to whole cents and the rest.
    part = F.col("paid").cast("decimal(18,0)") * F.col("worth").cast("decimal(20,0)")
    split = split.withColumn("rest", part % F.col("total").cast("decimal(20,0)"))
    cut = F.coalesce(F.call_function("div", part - F.col("rest"), F.col("total").cast("decimal(20,0)")), F.col("paid"))
    split = split.withColumn("cut", cut)
    by_rest = order.orderBy(F.desc("rest"), F.asc_nulls_last("supplier_id"))
    left_over = F.col("paid") - F.sum("cut").over(order)
    share = F.col("cut") + F.when(F.row_number().over(by_rest) <= left_over, 1).otherwise(0)
    return split.select("order_id", "supplier_id", (share.cast("decimal(36,0)") / 100).cast("decimal(38,2)").alias("share")).where("share > 0")


def payment_type_mix_monthly(payments, shop_orders) -> DataFrame:
    orders = order_facts(shop_orders).where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_key"), month_label("created_at").alias("month")
    )
    p = keyed_payments(payments).join(orders, "order_key")
    out = p.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("payment_value").cast("double")).alias("value")
    )
    # A month has one row per payment type, so this window is tiny.
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return out.withColumn("share_of_month", F.when(month_total != 0, F.col("value") / month_total))


def installment_distribution(payments) -> DataFrame:
    p = payments.dropDuplicates()
    return p.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
        F.count_if(F.col("payment_type") == "credit_card").alias("credit_card_payments"),
    )


def validate_payments(payments, shop_orders) -> DataFrame:
    """Every payment row with ``order_key`` and ``reason``, the first failed
    rule (NULL when the row is good)."""
    known = shop_orders.select(F.col("id").alias("_oid")).distinct().withColumn("_known", F.lit(True))
    p = payments.withColumn("order_key", text_id_to_long("order_id"))
    p = p.join(known, p.order_key == known._oid, "left")
    reason = (
        F.when(F.col("order_key").isNull(), "bad_order_id")
        .when(F.col("_known").isNull(), "unknown_order")
        .when(F.col("payment_type").isNull(), "no_type")
        .when(F.col("payment_installments").isNull() | (F.col("payment_installments") < 1), "bad_installments")
        .when(F.col("payment_value") < 0, "negative_value")
    )
    return p.select(
        "order_id", "order_key", "payment_sequential", "payment_type", "payment_installments",
        "payment_value", reason.alias("reason"),
    )


def split_and_store(checked: DataFrame, database: str, clean: str, quarantine: str) -> DataFrame:
    """Write rows without a reason to ``clean`` and the others to
    ``quarantine`` (both replaced), and return the two tables' rows."""
    from emporia.sinks.tables import replace_table

    spark = checked.sparkSession
    replace_table(checked.where(F.col("reason").isNull()), f"{database}.{clean}", count=False)
    replace_table(checked.where(F.col("reason").isNotNull()), f"{database}.{quarantine}", count=False)
    return spark.table(f"{database}.{clean}").unionByName(spark.table(f"{database}.{quarantine}"))


def _reader(fn, *names):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        t = Tables(spark, folder)
        return fn(*(t.read(n) for n in names))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read {', '.join(names)} from the folder and compute ``{fn.__name__}``."
    return run


run_payments_per_order = _reader(payments_per_order, "payments")
run_payment_reconciliation = _reader(payment_reconciliation, "payments", "shop_orders", "order_lines", "products")
run_payment_type_mix_monthly = _reader(payment_type_mix_monthly, "payments", "shop_orders")
run_installment_distribution = _reader(installment_distribution, "payments")


def run_validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Validate payments, store payments_clean and payments_quarantine, and
    return all rows with their reason."""
    from emporia.sinks.tables import run_database

    t = Tables(spark, folder)
    checked = validate_payments(t.payments, t.shop_orders)
    return split_and_store(checked, run_database(spark, scope=folder), "payments_clean", "payments_quarantine")


def run_supplier_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table supplier_payouts and return its rows."""
    from emporia.sinks.tables import replace_table, run_database

    t = Tables(spark, folder)
    name = f"{run_database(spark, scope=folder)}.supplier_payouts"
    replace_table(supplier_payouts(t.payments, t.order_lines, t.products), name, count=False)
    return spark.table(name)


# SQL (DuckDB) stating what each report returns.
_KEY = "CASE WHEN regexp_full_match(regexp_replace(order_id, '^\\s+|\\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(order_id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"

PAYMENTS_PER_ORDER_SQL = f"""
WITH p AS (SELECT *, {_KEY} AS k FROM (SELECT DISTINCT * FROM payments))
SELECT k AS order_id, COUNT(*) AS payments, SUM(CAST(payment_value AS DOUBLE)) AS paid,
       COALESCE(list_sort(list_distinct(list(payment_type) FILTER (WHERE payment_type IS NOT NULL))), []) AS types,
       max(payment_installments) AS max_installments
FROM p WHERE k IS NOT NULL GROUP BY k
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH pf AS (SELECT id, max(price) AS price FROM products GROUP BY id),
g AS (SELECT ol.order_id, CAST(SUM(COALESCE(COALESCE(ol.amount, 0) * pf.price, 0)) AS DOUBLE) AS goods
      FROM order_lines ol LEFT JOIN pf ON ol.product_id = pf.id GROUP BY 1),
p AS (SELECT k AS order_id, SUM(CAST(payment_value AS DOUBLE)) AS paid
      FROM (SELECT *, {_KEY} AS k FROM (SELECT DISTINCT * FROM payments)) WHERE k IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT id FROM shop_orders)
SELECT o.id AS order_id, COALESCE(g.goods, 0) AS goods, COALESCE(p.paid, 0) AS paid,
       COALESCE(p.paid, 0) - COALESCE(g.goods, 0) AS difference,
       CASE WHEN p.order_id IS NULL THEN 'unpaid' WHEN g.order_id IS NULL THEN 'no_lines'
            WHEN abs(COALESCE(p.paid, 0) - COALESCE(g.goods, 0)) <= 0.01 THEN 'matched'
            WHEN COALESCE(p.paid, 0) - COALESCE(g.goods, 0) > 0 THEN 'overpaid' ELSE 'underpaid' END AS state
FROM o LEFT JOIN g ON g.order_id = o.id LEFT JOIN p ON p.order_id = o.id
WHERE g.order_id IS NOT NULL OR p.order_id IS NOT NULL
"""

PAYMENT_TYPE_MIX_MONTHLY_SQL = f"""
WITH o AS (SELECT id, max(created_at) AS created_at FROM shop_orders GROUP BY id),
p AS (SELECT *, {_KEY} AS k FROM (SELECT DISTINCT * FROM payments)),
j AS (SELECT strftime(o.created_at, '%Y-%m') AS month, p.payment_type, p.payment_value
      FROM p JOIN o ON p.k = o.id WHERE o.created_at IS NOT NULL),
m AS (SELECT month, payment_type, COUNT(*) AS payments, SUM(CAST(payment_value AS DOUBLE)) AS value FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN SUM(value) OVER (PARTITION BY month) <> 0 THEN value / SUM(value) OVER (PARTITION BY month) END AS share_of_month
FROM m
"""

INSTALLMENT_DISTRIBUTION_SQL = """
SELECT payment_installments, COUNT(*) AS payments, AVG(CAST(payment_value AS DOUBLE)) AS avg_value,
       COUNT(*) FILTER (WHERE payment_type = 'credit_card') AS credit_card_payments
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1
"""

VALIDATE_PAYMENTS_SQL = f"""
WITH p AS (SELECT *, {_KEY} AS order_key FROM payments)
SELECT order_id, order_key, payment_sequential, payment_type, payment_installments, payment_value,
       CASE WHEN order_key IS NULL THEN 'bad_order_id'
            WHEN order_key NOT IN (SELECT id FROM shop_orders) THEN 'unknown_order'
            WHEN payment_type IS NULL THEN 'no_type'
            WHEN payment_installments IS NULL OR payment_installments < 1 THEN 'bad_installments'
            WHEN payment_value < 0 THEN 'negative_value' END AS reason
FROM p
"""

SUPPLIER_PAYOUTS_SQL = f"""
WITH p AS (SELECT k AS order_id, SUM(CAST(round(CAST(payment_value AS DOUBLE) * 100) AS HUGEINT)) AS paid
           FROM (SELECT *, {_KEY} AS k FROM (SELECT DISTINCT * FROM payments)) WHERE k IS NOT NULL GROUP BY 1),
f AS (SELECT id, MAX(price) AS price, MAX(supplier_id) AS supplier_id FROM products GROUP BY 1),
w AS (SELECT l.order_id, f.supplier_id, SUM(CAST(l.amount * f.price * 100 AS HUGEINT)) AS worth
      FROM order_lines l JOIN f ON f.id = l.product_id WHERE l.amount > 0 AND f.price > 0 GROUP BY 1, 2),
s AS (SELECT p.order_id, supplier_id, paid, paid * worth AS part, SUM(worth) OVER (PARTITION BY p.order_id) AS total
      FROM p LEFT JOIN w ON w.order_id = p.order_id),
c AS (SELECT *, COALESCE(CAST(part AS HUGEINT) // CAST(total AS HUGEINT), paid) AS cut, CAST(part AS HUGEINT) % CAST(total AS HUGEINT) AS rest FROM s),
r AS (SELECT order_id, supplier_id, cut + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, supplier_id NULLS LAST)
             <= paid - SUM(cut) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS cents FROM c)
SELECT order_id, supplier_id, CAST(cents AS DOUBLE) / 100 AS share FROM r WHERE cents > 0
"""

"""Bring the reporting marts up to date by the days whose input changed.

Orders and their lines belong to the day the order was created, login attempts
to the day they were made; lines without an order and rows without a time share
one more "day".  Beside the marts, a database holds

``input_days``       a checksum of each day's input as of the last refresh,
``product_days``     what was ordered and sold of each product per day,
``sale_days``        order lines per day,
``login_days``       login attempts per day and part of day,
``order_line_days``  the rows of ``order_dimension``, partitioned by day.

A refresh takes the checksums of all input, which needs one aggregation and no
dimension joins, and works out only the days that differ.  The four summaries
are then added up from the per-day tables, so new product, category or supplier
data reach them too; a new coupon table counts as a change of all sales days.

The checksums are stored last.  A refresh that fails on the way is thus repeated
for the same days, and repeating it writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import day_of_month_label
from emporia.plans import marts
from emporia.session import scratch_path
from emporia.sinks.tables import replace_partitions, replace_table, table_exists

NO_DAY = "none"
DAY = "input_day"


def _day(time: Column) -> Column:
    return F.coalesce(time.cast("timestamp_ntz").cast("date").cast("string"), F.lit(NO_DAY))


def _checksum(*columns: str) -> Column:
    """The same for any order of rows, different if a row is repeated."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def _dated_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: its day, its number of rows and their checksum."""
    return orders.groupBy(F.col("id").alias("dated_id")).agg(
        _day(F.min("created_at")).alias(DAY), F.count(F.lit(1)).alias("order_rows"), _checksum(*orders.columns).alias("order_mark")
    )


def input_days(base: dict[str, DataFrame]) -> DataFrame:
    """Checksum of each day's input: (source, input_day, mark)."""
    lines, logins, coupons = base["order_item"], base["login_attempts_history"], base["discount_data"]
    per_order = lines.groupBy("order_id").agg(_checksum(*lines.columns).alias("line_mark"))
    orders = _dated_orders(base["orders"])
    sales = per_order.join(orders, per_order.order_id == orders.dated_id, "left")
    sales = sales.groupBy(F.lit("sales").alias("source"), F.coalesce(DAY, F.lit(NO_DAY)).alias(DAY))
    return (
        sales.agg(_checksum("order_id", "line_mark", "order_mark").alias("mark"))
        .unionByName(
            logins.groupBy(F.lit("logins").alias("source"), _day(F.col("attempted_at")).alias(DAY)).agg(
                _checksum(*logins.columns).alias("mark")
            )
        )
        .unionByName(coupons.agg(F.lit("coupons").alias("source"), F.lit(NO_DAY).alias(DAY), _checksum(*coupons.columns).alias("mark")))
    )


def _changed(now: DataFrame, before: DataFrame | None) -> dict[str, list[str]]:
    """Days of each source whose input differs; there are as many as the calendar has."""
    if before is None:
        rows = now.select("source", DAY).collect()
    else:
        old = before.select("source", DAY, F.col("mark").alias("old_mark"))
        both = now.join(old, ["source", DAY], "full")
        rows = both.where(~F.col("mark").eqNullSafe(F.col("old_mark"))).select("source", DAY).collect()
        if any(r.source == "coupons" for r in rows):  # Any line may carry a discount.
            rows += both.where("source = 'sales'").select("source", DAY).collect()
    return {source: sorted({r[DAY] for r in rows if r.source == source}) for source in ("sales", "logins")}


def _lines_of(days: list[str], base: dict[str, DataFrame]) -> DataFrame:
    """Order lines of ``days`` with their day and the number of their order's rows."""
    lines, orders = base["order_item"], _dated_orders(base["orders"]).drop("order_mark")
    found = lines.join(orders.where(F.col(DAY).isin(days)), lines.order_id == orders.dated_id)
    if NO_DAY in days:
        alone = lines.join(orders, lines.order_id == orders.dated_id, "left_anti")
        found = found.unionByName(alone.withColumn(DAY, F.lit(NO_DAY)), allowMissingColumns=True)
    return found.drop("dated_id")


def _staged(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _replace_days(fresh: DataFrame, table: str, days: list[str]) -> None:
    """The rows of ``days`` in a small per-day table become ``fresh``."""
    spark = fresh.sparkSession
    if table_exists(spark, table):
        fresh = spark.table(table).where(~F.col(DAY).isin(days)).unionByName(fresh)
    replace_table(fresh, table, count=False)


def _difference(fresh: DataFrame, old: DataFrame | None) -> tuple[int, int]:
    """Rows only in ``fresh`` and rows only in ``old``, copies counted."""
    if old is None:
        return fresh.count(), 0
    return fresh.exceptAll(old).count(), old.exceptAll(fresh).count()


def refresh_marts(spark: SparkSession, base: dict[str, DataFrame], database: str) -> DataFrame:
    """Bring the five marts in ``database`` up to date with the ``base`` tables.

    The first call builds them.  Returns (mart, rows, added, removed): how many
    rows each mart has and how many it gained and lost.  A mart whose rows come
    out the same is not written, and without new input nothing is.
    """
    def name(table: str) -> str:
        return f"{database}.{table}"

    now = _staged(input_days(base), "input-days")
    first = not table_exists(spark, name("input_days"))
    changed = _changed(now, None if first else spark.table(name("input_days")))
    report = []

    sales, dimension = changed["sales"], (0, 0)
    if sales or first:
        lines = _staged(_lines_of(sales, base), "lines")
        ordered = marts.ordered_by_product(lines, base["discount_data"], DAY)
        sold = lines.groupBy(DAY, "product_id").agg(
            F.sum(F.col("amount") * F.col("order_rows")).alias("units"), F.count("order_rows").alias("lines_sold")
        )
        same = ordered.product_id.eqNullSafe(sold.product_id) & (ordered[DAY] == sold[DAY])
        _replace_days(ordered.join(sold, same).select(ordered["*"], "units", "lines_sold"), name("product_days"), sales)

        rows = _staged(marts.order_dimension(base["orders"], lines, DAY), "order-lines")
        per_day = rows.groupBy(DAY, day_of_month_label("created_at").alias("day"))
        _replace_days(per_day.agg(F.count("order_item_id").alias("lines")), name("sale_days"), sales)
        old = None if first else spark.table(name("order_line_days")).where(F.col(DAY).isin(sales)).drop(DAY)
        dimension = _difference(rows.drop(DAY), old)
        replace_partitions(rows, name("order_line_days"), DAY, values=sales)
        columns = ", ".join(c for c in rows.columns if c != DAY)
        spark.sql(f"CREATE OR REPLACE VIEW {name('order_dimension')} AS SELECT {columns} FROM {name('order_line_days')}")
    report.append(("order_dimension", spark.table(name("order_dimension")).count(), *dimension))

    if changed["logins"] or first:
        logins = base["login_attempts_history"].withColumn(DAY, _day(F.col("attempted_at")))
        fresh = marts.logins_by_daypart(logins.where(F.col(DAY).isin(changed["logins"])), DAY)
        _replace_days(fresh, name("login_days"), changed["logins"])

    products = spark.table(name("product_days")).groupBy("product_id").agg(
        *(F.sum(c).alias(c) for c in ("total_ordered", "total_discount", "units", "lines_sold"))
    )
    summaries = {
        "product_order_summary": marts.category_totals(products, base["product"], base["product_categories"]),
        "dim_supplier": marts.supplier_totals(products.where("lines_sold > 0"), base["product"], base["supplier"]),
        "monthly_product_sales": spark.table(name("sale_days")).groupBy("day").agg(F.sum("lines").alias("total_products_sold")),
        "login_attempts_summary": spark.table(name("login_days")).groupBy("day", "waktu").agg(
            *(F.sum(c).alias(c) for c in ("successful_logins", "unsuccessful_logins"))
        ),
    }
    for mart, summary in summaries.items():
        fresh = _staged(summary, mart)
        exists = table_exists(spark, name(mart))
        added, removed = _difference(fresh, spark.table(name(mart)) if exists else None)
        if added or removed or not exists:
            replace_table(fresh, name(mart), count=False)
        report.append((mart, fresh.count(), added, removed))

    if first or any(changed.values()):
        replace_table(now, name("input_days"), count=False)
    return spark.createDataFrame(report, "mart string, rows bigint, added bigint, removed bigint")

"""Review reports.

Review messages are processed whole; word counts split each message into
maximal runs of Unicode letters with a JVM regular expression, so no text
leaves the executors' JVMs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import month_label
from emporia.operators.quantiles import medians
from emporia.operators.ranking import top_rank_desc
from emporia.plans.base import product_facts
from emporia.tables import Tables

WORD = r"\p{L}+"
LOW_SCORES = (1, 2)


def review_score_by_category(reviews, order_lines, products) -> DataFrame:
    facts = product_facts(products).select(F.col("id").alias("product_id"), "category_id")
    order_categories = (
        order_lines.select("order_id", "product_id")
        .join(facts, "product_id", "left")
        .select("order_id", "category_id")
        .distinct()
    )
    r = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = r.join(order_categories, "order_id")
    return joined.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.col("review_score").isin(*LOW_SCORES).cast("double")).alias("low_share"),
    )


def review_response_time(reviews) -> DataFrame:
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("answered_at")) / F.lit(3_600_000_000.0)
    r = reviews.select(month_label("created_at").alias("month"), "answered_at", hours.alias("hours"))
    base = r.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("answered_at").alias("answered"),
        F.avg("hours").alias("avg_hours"),
    )
    median = medians(r, ["month"], "hours", 1).select(F.col("month").alias("m"), F.col("lower").alias("median_hours"))
    return base.join(median, F.col("month").eqNullSafe(F.col("m")), "left").select(
        "month", "reviews", "answered", "avg_hours", "median_hours"
    )


def review_words(reviews) -> DataFrame:
    """(review_score, word) per word occurrence in scored review messages."""
    r = reviews.where(F.col("review_score").isNotNull() & F.col("comment_message").isNotNull())
    words = F.transform(F.regexp_extract_all(F.col("comment_message"), F.lit(WORD), 0), F.lower)
    return r.select("review_score", F.explode(words).alias("word"))


def review_top_terms(reviews, k: int = 20) -> DataFrame:
    counts = review_words(reviews).groupBy("review_score", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_rank_desc(counts, "occurrences", k, by=["review_score"]).select(
        "review_score", "word", "occurrences", "rank"
    )


def duplicate_review_ids(reviews) -> DataFrame:
    out = reviews.groupBy("review_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.array_sort(F.collect_set("order_id")).alias("order_ids"),
        F.count_distinct("review_score").alias("scores"),
    )
    return out.where(F.col("orders") >= 2)


def review_text_stats(reviews) -> DataFrame:
    msg = F.col("comment_message")
    has_text = msg.isNotNull() & (F.length(F.regexp_replace(msg, r"^\s+|\s+$", "")) > 0)
    length = F.when(has_text, F.length(msg))
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(has_text).alias("with_message"),
        F.avg(length).alias("avg_chars"),
        F.max(length).cast("int").alias("max_chars"),
    )


def _reader(fn, *names):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        t = Tables(spark, folder)
        return fn(*(t.read(n) for n in names))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read {', '.join(names)} from the folder and compute ``{fn.__name__}``."
    return run


run_review_score_by_category = _reader(review_score_by_category, "reviews", "order_lines", "products")
run_review_response_time = _reader(review_response_time, "reviews")
run_review_top_terms = _reader(review_top_terms, "reviews")
run_duplicate_review_ids = _reader(duplicate_review_ids, "reviews")
run_review_text_stats = _reader(review_text_stats, "reviews")


# SQL (DuckDB) stating what each report returns.
REVIEW_SCORE_BY_CATEGORY_SQL = """
WITH pf AS (SELECT id, max(category_id) AS category_id FROM products GROUP BY id),
oc AS (SELECT DISTINCT ol.order_id, pf.category_id FROM order_lines ol LEFT JOIN pf ON ol.product_id = pf.id)
SELECT oc.category_id, COUNT(*) AS reviews, AVG(r.review_score) AS avg_score,
       AVG(CASE WHEN r.review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM reviews r JOIN oc ON r.order_id = oc.order_id WHERE r.review_score IS NOT NULL GROUP BY 1
"""

REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT strftime(created_at, '%Y-%m') AS month, answered_at,
                  epoch_us(answered_at) / 3600000000.0 - epoch_us(created_at) / 3600000000.0 AS h FROM reviews)
SELECT month, COUNT(*) AS reviews, COUNT(answered_at) AS answered,
       AVG(h) AS avg_hours, quantile_disc(h, 0.5) AS median_hours
FROM r GROUP BY 1
"""

REVIEW_TOP_TERMS_SQL = r"""
WITH w AS (SELECT review_score, lower(unnest(regexp_extract_all(comment_message, '\p{L}+'))) AS word
           FROM reviews WHERE review_score IS NOT NULL AND comment_message IS NOT NULL),
c AS (SELECT review_score, word, COUNT(*) AS occurrences FROM w GROUP BY 1, 2)
SELECT * FROM (SELECT review_score, word, occurrences,
                      CAST(rank() OVER (PARTITION BY review_score ORDER BY occurrences DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 20
"""

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, COUNT(DISTINCT order_id) AS orders, list_sort(list_distinct(list(order_id))) AS order_ids,
       COUNT(DISTINCT review_score) AS scores
FROM reviews GROUP BY 1 HAVING COUNT(DISTINCT order_id) >= 2
"""

REVIEW_TEXT_STATS_SQL = r"""
WITH r AS (SELECT review_score, comment_message AS m,
                  m IS NOT NULL AND length(regexp_replace(m, '^\s+|\s+$', '', 'g')) > 0 AS has FROM reviews)
SELECT review_score, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE has) AS with_message,
       AVG(length(m)) FILTER (WHERE has) AS avg_chars, CAST(max(length(m)) FILTER (WHERE has) AS INTEGER) AS max_chars
FROM r GROUP BY 1
"""

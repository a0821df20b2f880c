"""Retail receipts: cleaning, province revenue and reports on the top provinces.

Money is handled as DECIMAL(18,2): each receipt amount is taken as an exact
two-decimal value, sums are exact, and means and shares are rounded half up
from the exact ratio.  Days are calendar days at a fixed UTC offset computed
arithmetically from epoch milliseconds, independent of the session zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio_half_up_decimal, ratio_half_up_units
from tessera.functions.temporal import days_between, epoch_ms_to_day
from tessera.functions.text import format_percent_units
from tessera.operators.ordering import rank_rows
from tessera.session import new_work_dir
from tessera.sources.jdbc import write_jdbc
from tessera.sources.tables import read_table

CLEAN_COLUMNS = ["storeProvince", "storeID", "receivable", "dateTS", "payType"]
PAY_TYPES = ["alipay", "wechat", "cash", "bankcard", "member_card"]
DEFAULT_CAP = 10000
DEFAULT_TOP = 5
DEFAULT_THRESHOLD = 1000
DEFAULT_ZONE = "+08:00"


# Size of a store's summary of amounts: a rank error of about 0.4 %.
_SKETCH_ITEMS = 1000


def _amount() -> F.Column:
    return F.col("receivable").cast("decimal(18,2)")


def _money(total: F.Column) -> F.Column:
    return total.cast("decimal(18,2)")


# ---------------------------------------------------------------- steps

def clean_receipts(receipts: DataFrame, cap: float = DEFAULT_CAP) -> DataFrame:
    """Receipts with a real province (not null, not the text 'null') and an
    amount below ``cap`` (test orders are at or above it); five columns.

    The predicates reach the Parquet scan as pushed filters.
    """
    return receipts.where(
        F.col("storeProvince").isNotNull()
        & (F.col("storeProvince") != F.lit("null"))
        & F.col("receivable").isNotNull()
        & (F.col("receivable") < F.lit(cap))
    ).select(*CLEAN_COLUMNS)


def province_totals(clean: DataFrame) -> DataFrame:
    """Exact revenue per province (unranked)."""
    return clean.groupBy("storeProvince").agg(_money(F.sum(_amount())).alias("money"))


def province_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per province ranked 1..n by money descending, then province text."""
    return rank_rows(province_totals(clean), [F.col("money").desc(), F.col("storeProvince").asc()]).select(
        "storeProvince", "money", "rank"
    )


def top_provinces(clean: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` provinces with the highest revenue (at most ``n`` rows)."""
    return (province_totals(clean).orderBy(F.col("money").desc(), F.col("storeProvince").asc())
            .limit(n).select("storeProvince"))


def top_province_receipts(clean: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """Every cleaned receipt of the top ``n`` provinces.

    The province list has at most ``n`` rows, so broadcasting it is safe and
    the receipts are filtered where they lie, without a shuffle.
    """
    return clean.join(F.broadcast(top_provinces(clean, n)), "storeProvince", "left_semi").select(*CLEAN_COLUMNS)


def with_sale_day(receipts: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Receipts with a known time, plus their calendar day in ``zone``."""
    return receipts.where(F.col("dateTS").isNotNull()).withColumn("sale_day", epoch_ms_to_day("dateTS", zone))


def store_daily(top: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Receipt count and exact revenue per store and day."""
    return with_sale_day(top, zone).groupBy("storeID", "sale_day").agg(
        F.count(F.lit(1)).alias("receipts"), _money(F.sum(_amount())).alias("money")
    )


def _province_store_days(top: DataFrame, zone: str) -> DataFrame:
    return with_sale_day(top, zone).groupBy("storeProvince", "storeID", "sale_day").agg(
        F.sum(_amount()).alias("day_money")
    )


def stores_avg_above(top: DataFrame, threshold: float = DEFAULT_THRESHOLD, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per province, stores whose mean revenue over their trading days exceeds ``threshold``."""
    return stores_avg_above_from_days(_province_store_days(top, zone), threshold)


def stores_avg_above_from_days(days: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """:func:`stores_avg_above` over per-(province, store, day) revenue.

    Compared exactly as ``total > threshold × days`` in decimals.
    """
    per_store = days.groupBy("storeProvince", "storeID").agg(
        F.sum("day_money").alias("total"), F.count(F.lit(1)).alias("days")
    )
    bar = F.lit(Decimal(str(threshold))) * F.col("days")
    return per_store.where(F.col("total") > bar).groupBy("storeProvince").agg(
        F.count(F.lit(1)).alias("stores")
    )


def high_revenue_stores(top: DataFrame, threshold: float = DEFAULT_THRESHOLD, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The stores whose mean revenue over their trading days exceeds ``threshold``, with that mean.

    The comparison is exact; only the returned mean is a double.
    """
    per_store = store_daily(top, zone).groupBy("storeID").agg(F.sum("money").alias("total"), F.count(F.lit(1)).alias("days"))
    bar = F.lit(Decimal(str(threshold))) * F.col("days")
    return per_store.where(F.col("total") > bar).select(
        "storeID", (F.col("total").cast("double") / F.col("days")).alias("avg_money"))


def province_daily(clean: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Receipt count and exact revenue per province and day; receipts dated outside the years 1 to 9999 are left out.

    Works on a table and, as a running aggregate, on a stream.
    """
    dated = with_sale_day(clean, zone).where(F.expr("sale_day BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'"))
    return dated.groupBy("storeProvince", "sale_day").agg(
        F.count(F.lit(1)).alias("receipts"), _money(F.sum(_amount())).alias("money"))


def stores_ever_above(top: DataFrame, threshold: float = DEFAULT_THRESHOLD, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per province, distinct stores with at least one day above ``threshold``."""
    return stores_ever_above_from_days(_province_store_days(top, zone), threshold)


def stores_ever_above_from_days(days: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """:func:`stores_ever_above` over per-(province, store, day) revenue."""
    return days.where(F.col("day_money") > F.lit(Decimal(str(threshold)))).groupBy("storeProvince").agg(
        F.count_distinct("storeID").alias("stores")
    )


def store_span(top: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """First and last trading day per store and the whole days between them."""
    return store_span_from_days(with_sale_day(top, zone))


def store_span_from_days(days: DataFrame) -> DataFrame:
    """:func:`store_span` over rows carrying ``storeID`` and ``sale_day``."""
    return days.groupBy("storeID").agg(
        F.min("sale_day").alias("start_date"), F.max("sale_day").alias("end_date")
    ).withColumn("day_nums", days_between("start_date", "end_date").cast("int"))


def avg_ticket(top: DataFrame) -> DataFrame:
    """Mean receipt amount per province, rounded half up to cents from the exact mean."""
    return top.groupBy("storeProvince").agg(
        ratio_half_up_decimal(F.sum(_amount()), F.count(F.lit(1)), 2).alias("avg_price")
    )


def payment_mix(top: DataFrame) -> DataFrame:
    """Each payment type's share of its province's receipt count, as percent text.

    Counts are aggregated first; the per-province total is then a window
    over the few (province, type) groups, not over raw receipts.  A null type
    counts in the total and shows ``0.0%``.
    """
    from pyspark.sql import Window

    groups = top.groupBy("storeProvince", "payType").agg(F.count(F.lit(1)).alias("n"))
    # The total is its own column: the rounding uses it many times, and a
    # window inlined into each use would be summed once per use.
    totals = groups.withColumn("__total", F.sum("n").over(Window.partitionBy("storeProvince")))
    hundredths = ratio_half_up_units(F.col("n") * F.lit(100), F.col("__total"), 2)
    units = F.when(F.col("payType").isNull(), F.lit(0)).otherwise(hundredths)
    return totals.select("storeProvince", "payType", format_percent_units(units).alias("percent"))


def province_paytype_pivot(clean: DataFrame, pay_types: list[str] = PAY_TYPES) -> DataFrame:
    """Revenue per province with one column per listed payment type."""
    pivoted = clean.groupBy("storeProvince").pivot("payType", pay_types).agg(F.sum(_amount()))
    return pivoted.select("storeProvince", *[_money(F.col(f"`{p}`")).alias(p) for p in pay_types])


def quality_counts(receipts: DataFrame, cap: float = DEFAULT_CAP) -> DataFrame:
    """How many receipts each cleaning rule drops, in one pass."""
    province = F.col("storeProvince")
    amount = F.col("receivable")
    kept = province.isNotNull() & (province != F.lit("null")) & amount.isNotNull() & (amount < F.lit(cap))
    return receipts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(province.isNull()).alias("null_province"),
        F.count_if(province == F.lit("null")).alias("null_text_province"),
        F.count_if(amount.isNull() | (amount >= F.lit(cap))).alias("over_cap"),
        F.count_if(kept).alias("kept"),
    )


def business_report(spark: SparkSession, receipts: DataFrame, out_dir: str, cap: float = DEFAULT_CAP,
                    n: int = DEFAULT_TOP, threshold: float = DEFAULT_THRESHOLD, zone: str = DEFAULT_ZONE,
                    jdbc_url: str | None = None, jdbc_table: str = "province_sale",
                    jdbc_properties: dict | None = None) -> DataFrame:
    """The whole retail job.

    Writes, below ``out_dir``: ``quality`` (drop reasons), ``province_revenue``,
    ``stores_avg_above``, ``stores_ever_above``, ``store_span``, ``avg_ticket``
    and ``payment_mix``.  When ``jdbc_url`` is given, the province revenue also
    overwrites ``jdbc_table`` in that database.  The cleaned top-province
    receipts, and their revenue per province, store and day, are written once
    and the reports read them back, so no report re-reads the raw input or
    repeats the daily aggregation, and each survives executor loss without
    recomputing the cleaning.
    Returns the published province revenue.
    """
    quality_counts(receipts, cap).write.mode("overwrite").parquet(f"{out_dir}/quality")
    clean = clean_receipts(receipts, cap)
    revenue_path = f"{out_dir}/province_revenue"
    province_revenue(clean).write.mode("overwrite").parquet(revenue_path)
    revenue = spark.read.parquet(revenue_path)
    if jdbc_url:
        write_jdbc(revenue, jdbc_url, jdbc_table, mode="overwrite", properties=jdbc_properties)
    top_names = revenue.where(F.col("rank") <= n).select("storeProvince")
    top_path = f"{out_dir}/top_province_receipts"
    clean.join(F.broadcast(top_names), "storeProvince", "left_semi").select(*CLEAN_COLUMNS) \
        .write.mode("overwrite").parquet(top_path)
    top = spark.read.parquet(top_path)
    # Revenue per (province, store, day) feeds three reports; it is written
    # once instead of being aggregated from the receipts three times.
    days_path = f"{out_dir}/province_store_days"
    _province_store_days(top, zone).write.mode("overwrite").parquet(days_path)
    days = spark.read.parquet(days_path)
    reports = {
        "stores_avg_above": stores_avg_above_from_days(days, threshold),
        "stores_ever_above": stores_ever_above_from_days(days, threshold),
        "store_span": store_span_from_days(days),
        "avg_ticket": avg_ticket(top),
        "payment_mix": payment_mix(top),
    }
    for name, frame in reports.items():
        frame.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return revenue


# ---------------------------------------------------------------- jobs over a folder of tables

def _clean(spark: SparkSession, tables_dir: str, cap: float = DEFAULT_CAP) -> DataFrame:
    return clean_receipts(read_table(spark, tables_dir, "receipts"), cap)


def _top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_province_receipts(_clean(spark, tables_dir), DEFAULT_TOP)


def store_ticket_sizes(clean: DataFrame, path: str) -> None:
    """Add a summary of each store's receipt amounts to those at ``path``.

    A summary has a bounded size whatever the number of receipts, and
    summaries of one store merge, so each period is read once.
    """
    sketch = F.kll_sketch_agg_double(F.col("receivable").cast("double"), F.lit(_SKETCH_ITEMS))
    clean.groupBy("storeID").agg(sketch.alias("amounts")).write.mode("append").parquet(path)


def ticket_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Median and 95th percentile of every store's amounts, within 1 % in rank, from the summaries at ``path``."""
    stores = spark.read.parquet(path).groupBy("storeID").agg(F.kll_merge_agg_double("amounts").alias("amounts"))
    quantile = lambda p: F.kll_sketch_get_quantile_double("amounts", F.lit(p))
    return stores.select("storeID", F.kll_sketch_get_n_double("amounts").alias("receipts"), quantile(0.5).alias("median_amount"),
                         quantile(0.95).alias("p95_amount"))


def ticket_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "ticket_sizes")
    store_ticket_sizes(_clean(spark, tables_dir), path)
    return ticket_quantiles(spark, path)


def clean_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def province_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return province_revenue(_clean(spark, tables_dir))


def top_province_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _top(spark, tables_dir)


def store_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_daily(_top(spark, tables_dir))


def stores_avg_above_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores_avg_above(_top(spark, tables_dir))


def high_revenue_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_revenue_stores(_top(spark, tables_dir))


def stores_ever_above_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores_ever_above(_top(spark, tables_dir))


def store_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_span(_top(spark, tables_dir))


def avg_ticket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_ticket(_top(spark, tables_dir))


def payment_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix(_top(spark, tables_dir))


def province_paytype_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return province_paytype_pivot(_clean(spark, tables_dir))


def quality_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_counts(read_table(spark, tables_dir, "receipts"))


def business_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole retail job into a fresh folder below the shared work folder.

    A JDBC target is used when the session sets ``tessera.retail.jdbc.url``
    (with optional ``tessera.retail.jdbc.table``).
    """
    out_dir = new_work_dir(spark, "retail_report")
    url = spark.conf.get("tessera.retail.jdbc.url", None)
    table = spark.conf.get("tessera.retail.jdbc.table", "province_sale")
    return business_report(spark, read_table(spark, tables_dir, "receipts"), out_dir, jdbc_url=url, jdbc_table=table)


# ---------------------------------------------------------------- expected results as DuckDB SQL

_CLEAN_CTE = """clean AS (
    SELECT storeProvince, storeID, receivable, dateTS, payType
    FROM receipts
    WHERE storeProvince IS NOT NULL AND storeProvince <> 'null'
      AND receivable IS NOT NULL AND receivable < 10000
)"""

_TOP_CTES = _CLEAN_CTE + """,
totals AS (
    SELECT storeProvince, SUM(CAST(receivable AS DECIMAL(18,2))) AS money FROM clean GROUP BY storeProvince
),
top_names AS (SELECT storeProvince FROM totals ORDER BY money DESC, storeProvince LIMIT 5),
top AS (SELECT * FROM clean WHERE storeProvince IN (SELECT storeProvince FROM top_names)),
dated AS (
    SELECT *, CAST(DATE '1970-01-01' + CAST(FLOOR((dateTS + 28800000) / 86400000) AS INTEGER) AS DATE) AS sale_day
    FROM top WHERE dateTS IS NOT NULL
),
store_days AS (
    SELECT storeProvince, storeID, sale_day, SUM(CAST(receivable AS DECIMAL(18,2))) AS day_money
    FROM dated GROUP BY storeProvince, storeID, sale_day
)"""

CLEAN_RECEIPTS_SQL = "WITH " + _CLEAN_CTE + " SELECT * FROM clean"

PROVINCE_REVENUE_SQL = "WITH " + _CLEAN_CTE + """,
totals AS (SELECT storeProvince, CAST(SUM(CAST(receivable AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS money
           FROM clean GROUP BY storeProvince)
SELECT storeProvince, money, CAST(ROW_NUMBER() OVER (ORDER BY money DESC, storeProvince) AS INTEGER) AS rank
FROM totals"""

TOP_PROVINCE_RECEIPTS_SQL = "WITH " + _TOP_CTES + " SELECT storeProvince, storeID, receivable, dateTS, payType FROM top"

STORE_DAILY_SQL = "WITH " + _TOP_CTES + """
SELECT storeID, sale_day, COUNT(*) AS receipts,
       CAST(SUM(CAST(receivable AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS money
FROM dated GROUP BY storeID, sale_day"""

STORES_AVG_ABOVE_SQL = "WITH " + _TOP_CTES + """,
per_store AS (SELECT storeProvince, storeID, SUM(day_money) AS total, COUNT(*) AS days
              FROM store_days GROUP BY storeProvince, storeID)
SELECT storeProvince, COUNT(*) AS stores FROM per_store WHERE total > 1000 * days GROUP BY storeProvince"""

HIGH_REVENUE_STORES_SQL = "WITH " + _TOP_CTES + """,
per_store AS (SELECT storeID, SUM(CAST(receivable AS DECIMAL(18,2))) AS total, COUNT(DISTINCT sale_day) AS days
              FROM dated GROUP BY storeID)
SELECT storeID, CAST(total AS DOUBLE) / days AS avg_money FROM per_store WHERE total > 1000 * days"""

PROVINCE_DAILY_SQL = "WITH " + _CLEAN_CTE + """
SELECT storeProvince, CAST(DATE '1970-01-01' + CAST(FLOOR((dateTS + 28800000) / 86400000) AS INTEGER) AS DATE) AS sale_day,
       COUNT(*) AS receipts, CAST(SUM(CAST(receivable AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS money
FROM clean WHERE dateTS BETWEEN -62135625600000 AND 253402271999999 GROUP BY ALL"""

STORES_EVER_ABOVE_SQL ="WITH " + _TOP_CTES + """
SELECT storeProvince, COUNT(DISTINCT storeID) AS stores FROM store_days WHERE day_money > 1000
GROUP BY storeProvince"""

STORE_SPAN_SQL = "WITH " + _TOP_CTES + """
SELECT storeID, MIN(sale_day) AS start_date, MAX(sale_day) AS end_date,
       CAST(DATE_DIFF('day', MIN(sale_day), MAX(sale_day)) AS INTEGER) AS day_nums
FROM dated GROUP BY storeID"""

AVG_TICKET_SQL = "WITH " + _TOP_CTES + """,
sums AS (SELECT storeProvince, CAST(SUM(CAST(receivable AS DECIMAL(18,2))) * 100 AS HUGEINT) AS cents,
                COUNT(*) AS n FROM top GROUP BY storeProvince)
SELECT storeProvince,
       CAST(CAST(SIGN(cents) * ((2 * ABS(cents) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
         AS avg_price
FROM sums"""

PAYMENT_MIX_SQL = "WITH " + _TOP_CTES + r""",
groups AS (SELECT storeProvince, payType, COUNT(*) AS n FROM top GROUP BY storeProvince, payType),
shares AS (SELECT storeProvince, payType,
                  CASE WHEN payType IS NULL THEN 0
                       ELSE (2 * n * 10000 + SUM(n) OVER (PARTITION BY storeProvince))
                            // (2 * SUM(n) OVER (PARTITION BY storeProvince)) END AS q
           FROM groups)
SELECT storeProvince, payType,
       regexp_replace(regexp_replace(printf('%d.%02d', CAST(q // 100 AS BIGINT), CAST(q % 100 AS BIGINT)),
                                     '0+$', ''), '\.$', '.0') || '%' AS percent
FROM shares"""

PROVINCE_PAYTYPE_PIVOT_SQL = "WITH " + _CLEAN_CTE + """
SELECT storeProvince,
  CAST(SUM(CASE WHEN payType = 'alipay' THEN CAST(receivable AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS alipay,
  CAST(SUM(CASE WHEN payType = 'wechat' THEN CAST(receivable AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS wechat,
  CAST(SUM(CASE WHEN payType = 'cash' THEN CAST(receivable AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS cash,
  CAST(SUM(CASE WHEN payType = 'bankcard' THEN CAST(receivable AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS bankcard,
  CAST(SUM(CASE WHEN payType = 'member_card' THEN CAST(receivable AS DECIMAL(18,2)) END) AS DECIMAL(18,2))
    AS member_card
FROM clean GROUP BY storeProvince"""

QUALITY_COUNTS_SQL = """
SELECT COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE storeProvince IS NULL) AS null_province,
       COUNT(*) FILTER (WHERE storeProvince = 'null') AS null_text_province,
       COUNT(*) FILTER (WHERE receivable IS NULL OR receivable >= 10000) AS over_cap,
       COUNT(*) FILTER (WHERE storeProvince IS NOT NULL AND storeProvince <> 'null'
                          AND receivable IS NOT NULL AND receivable < 10000) AS kept
FROM receipts"""

BUSINESS_REPORT_SQL = PROVINCE_REVENUE_SQL

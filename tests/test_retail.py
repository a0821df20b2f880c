import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tessera.plans import retail


CASES = [
    (retail.clean_receipts_job, retail.CLEAN_RECEIPTS_SQL),
    (retail.province_revenue_job, retail.PROVINCE_REVENUE_SQL),
    (retail.top_province_receipts_job, retail.TOP_PROVINCE_RECEIPTS_SQL),
    (retail.store_daily_job, retail.STORE_DAILY_SQL),
    (retail.stores_avg_above_job, retail.STORES_AVG_ABOVE_SQL),
    (retail.high_revenue_stores_job, retail.HIGH_REVENUE_STORES_SQL),
    (retail.stores_ever_above_job, retail.STORES_EVER_ABOVE_SQL),
    (retail.store_span_job, retail.STORE_SPAN_SQL),
    (retail.avg_ticket_job, retail.AVG_TICKET_SQL),
    (retail.payment_mix_job, retail.PAYMENT_MIX_SQL),
    (retail.province_paytype_pivot_job, retail.PROVINCE_PAYTYPE_PIVOT_SQL),
    (retail.quality_counts_job, retail.QUALITY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_retail_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_retail_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def _receipts(spark, rows):
    schema = ("orderID string, storeID bigint, storeProvince string, receivable double, dateTS bigint, "
              "payType string, productCount bigint, discountRate double")
    return spark.createDataFrame(rows, schema)


def test_cleaning_rules_on_edge_rows(spark):
    rows = [
        ("1", 1, None, 5.0, 0, "cash", 1, 1.0),
        ("2", 1, "null", 5.0, 0, "cash", 1, 1.0),
        ("3", 1, "A ", 5.0, 0, "cash", 1, 1.0),
        ("4", 1, "A", 10000.0, 0, "cash", 1, 1.0),
        ("5", 1, "A", 9999.99, None, None, 1, 1.0),
        ("5", 1, "A", 9999.99, None, None, 1, 1.0),
        ("6", 1, "A", None, 0, "cash", 1, 1.0),
    ]
    clean = retail.clean_receipts(_receipts(spark, rows))
    got = sorted((r.storeProvince, r.receivable) for r in clean.collect())
    assert got == [("A", 9999.99), ("A", 9999.99), ("A ", 5.0)]
    q = retail.quality_counts(_receipts(spark, rows)).first().asDict()
    assert q == {"rows": 7, "null_province": 1, "null_text_province": 1, "over_cap": 2, "kept": 3}


def test_days_either_side_of_local_midnight(spark):
    # 2020-01-01 15:59:59.999 UTC is 23:59:59.999 at +08:00; one ms later is the next day.
    base = 1577894399999
    rows = [("1", 7, "A", 1.0, base, "cash", 1, 1.0), ("2", 7, "A", 2.0, base + 1, "cash", 1, 1.0),
            ("3", 7, "A", 4.0, 966983598107, "cash", 1, 1.0)]
    daily = retail.store_daily(_receipts(spark, rows)).orderBy("sale_day").collect()
    assert [str(r.sale_day) for r in daily] == ["2000-08-23", "2020-01-01", "2020-01-02"]
    span = retail.store_span(_receipts(spark, rows)).first()
    assert span.day_nums == (span.end_date - span.start_date).days


def test_payment_mix_text_and_null_type(spark):
    rows = [(str(i), 1, "A", 1.0, 0, t, 1, 1.0) for i, t in enumerate(["cash", "cash", "wechat", None])]
    rows += [(str(10 + i), 2, "B", 1.0, 0, t, 1, 1.0) for i, t in enumerate(["cash", "card", "card"])]
    mix = {(r.storeProvince, r.payType): r.percent for r in retail.payment_mix(_receipts(spark, rows)).collect()}
    assert mix == {("A", "cash"): "50.0%", ("A", "wechat"): "25.0%", ("A", None): "0.0%",
                   ("B", "cash"): "33.33%", ("B", "card"): "66.67%"}


def test_avg_ticket_rounds_exact_mean_half_up(spark):
    rows = [("1", 1, "A", 0.01, 0, "cash", 1, 1.0), ("2", 1, "A", 0.0, 0, "cash", 1, 1.0)]
    got = retail.avg_ticket(_receipts(spark, rows)).first().avg_price
    assert str(got) == "0.01"


def test_rank_breaks_ties_by_province_text(spark):
    rows = [("1", 1, "b", 5.0, 0, "cash", 1, 1.0), ("2", 2, "a", 5.0, 0, "cash", 1, 1.0),
            ("3", 3, "c", 7.0, 0, "cash", 1, 1.0)]
    ranked = retail.province_revenue(retail.clean_receipts(_receipts(spark, rows))).orderBy("rank").collect()
    assert [(r.storeProvince, r.rank) for r in ranked] == [("c", 1), ("a", 2), ("b", 3)]


def test_business_report_writes_side_outputs(spark, sf0001, tmp_path):
    from tessera.sources.tables import read_table

    out = str(tmp_path / "report")
    revenue = retail.business_report(spark, read_table(spark, sf0001, "receipts"), out)
    assert revenue.count() > 0
    for name in ["quality", "stores_avg_above", "stores_ever_above", "store_span", "avg_ticket", "payment_mix"]:
        spark.read.parquet(f"{out}/{name}").count()
    assert revenue.agg(F.min("rank"), F.max("rank")).first() == (1, revenue.count())
    # Each side output equals the same report computed on its own.
    standalone = {
        "stores_avg_above": retail.stores_avg_above_job, "stores_ever_above": retail.stores_ever_above_job,
        "store_span": retail.store_span_job, "avg_ticket": retail.avg_ticket_job,
        "payment_mix": retail.payment_mix_job,
    }
    for name, job in standalone.items():
        written = spark.read.parquet(f"{out}/{name}")
        alone = job(spark, sf0001)
        assert written.exceptAll(alone).count() == 0 and alone.exceptAll(written).count() == 0, name


def test_high_revenue_stores_average_over_trading_days(spark):
    day = 86_400_000
    rows = [
        ("1", 1, "A", 1500.0, 0, "cash", 1, 1.0), ("2", 1, "A", 500.01, 3 * day, "cash", 1, 1.0),  # mean 1000.005
        ("3", 2, "A", 1500.0, 0, "cash", 1, 1.0), ("4", 2, "A", 500.0, 3 * day, "cash", 1, 1.0),   # exactly the threshold
        ("5", 3, "A ", 600.0, 0, "cash", 1, 1.0), ("6", 3, "A", 600.0, 0, "cash", 1, 1.0),         # one day in two spellings
        ("7", 2, "A", 9000.0, None, "cash", 1, 1.0),
    ]
    top = retail.top_province_receipts(retail.clean_receipts(_receipts(spark, rows)))
    got = {r.storeID: r.avg_money for r in retail.high_revenue_stores(top).collect()}
    assert got == {1: pytest.approx(1000.005), 3: 1200.0}


def test_province_days_leave_out_impossible_dates(spark):
    rows = [("1", 1, "A", 1.0, t, "cash", 1, 1.0) for t in (0, 0, None, 2**63 - 1, -2**63, 10**15)]
    got = [tuple(map(str, r)) for r in retail.province_daily(retail.clean_receipts(_receipts(spark, rows))).collect()]
    assert got == [("A", "1970-01-01", "2", "2.00")]

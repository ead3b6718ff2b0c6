"""Exchange of CSV files, working days, renewals, live collections and metrics by month, on rows made up for each test."""

import datetime as dt

from pyspark.sql import functions as F

from creditflow import jobs
from creditflow.functions.dates import working_day_number
from creditflow.plans.renewals import renewal_chains
from creditflow.plans.reports import transpose_metrics
from creditflow.sources.csv_exchange import read_csv, write_csv
from creditflow.streaming.daily_collections import start_daily_collections

D = dt.date


def test_csv_gives_back_every_value(spark, tmp_path):
    texts = [None, "", " a ", '"', '""', 'a"b,c', "\\", '\\"', "a\\", "line\nend", "cr\r\nlf", "\r", "\n", "0012", "é", ",", "#", "null", "\t", "a" * 5000]
    df = spark.createDataFrame([(i, a, texts[-i]) for i, a in enumerate(texts)] + [(99, None, None)], "id long, a string, b string")
    write_csv(df.repartition(3), str(tmp_path / "out"))
    got = read_csv(spark, str(tmp_path / "out"), df.schema, "id")
    assert sorted(got.collect()) == sorted((*r, None) for r in df.collect())


def test_broken_csv_records_become_errors(spark, tmp_path):
    lines = ["id,a,b", '1,"x\ny",z', "2,few", "3,one,too,many", "x4,a,b", ",a,b", "5.0,a,b", "6,a,"]
    (tmp_path / "in.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    schema = spark.createDataFrame([], "id long, a string, b string").schema
    rows = read_csv(spark, str(tmp_path / "in.csv"), schema, "id").collect()
    assert {tuple(r)[:3] for r in rows if r.error is None} == {(1, "x\ny", "z"), (6, "a", None)}
    assert sorted(r.error for r in rows if r.error is not None) == sorted(lines[2:7])
    assert all(r[:3] == (None, None, None) for r in rows if r.error is not None)


def test_working_days(spark):
    holidays = [D(2025, 1, 1), D(2024, 12, 28)]
    pairs = [(D(2024, 12, 27), D(2024, 12, 30)), (D(2024, 12, 28), D(2024, 12, 29)), (D(2024, 12, 31), D(2025, 1, 2)), (D(1969, 12, 1), D(2025, 6, 4))]
    df = spark.createDataFrame(pairs, "a date, b date")
    for free in ((), holidays):
        got = df.select("a", "b", (working_day_number("b", free) - working_day_number("a", free)).alias("n")).collect()
        for r in got:
            days = [r.a + dt.timedelta(i + 1) for i in range((r.b - r.a).days)]
            assert r.n == sum(d.weekday() < 5 and d not in free for d in days)


def test_long_chains_and_circles(spark):
    links = {**{i: i + 1 for i in range(1, 40)}, 50: 51, 51: 52, 52: 50, 53: 51, 54: 53, 60: 60, 61: 7, 62: 999}
    rows = [(i, links.get(i) if i % 2 else None, None if i % 2 else links.get(i), D(2025, 1, 1) + dt.timedelta(i))
            for i in {*range(1, 41), *links}]
    got = {r.loan_id: (r.final_id, r.rollovers, r.merged_loans) for r in renewal_chains(
        spark.createDataFrame(rows, "loan_id long, renewed_id long, restructured_id long, disbursed_on date")).collect()}
    assert [got[i] for i in (1, 39, 40, 61)] == [(40, 39, 41), (40, 1, 41), (40, 0, 41), (40, 34, 41)]
    assert {got[i] for i in (50, 51, 52, 53, 54)} == {(50, None, 5)}
    assert (got[60], got[62]) == ((60, None, 1), (62, 0, 1))


def test_metrics_by_month(spark):
    monthly = spark.createDataFrame([(202411, 1.0, 5.0), (202501, 2.0, None)], "period int, balance double, par30 double")
    got = transpose_metrics(monthly, "period", ["balance", "par30"]).orderBy("metric")
    assert got.columns == ["metric", "202411", "202412", "202501"]
    assert [tuple(r) for r in got.collect()] == [("balance", 1.0, None, 2.0), ("par30", 5.0, None, None)]


def test_ledger_registered_by_loan_joins_without_an_exchange(spark, root):
    table = jobs.register_ledger(spark, root, "ledger_by_loan_test")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        loans = spark.read.parquet(f"{root}/loans.parquet").select("loan_id", "currency")
        plan = table.select("loan_id", "capital_paid").join(loans, "loan_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE ledger_by_loan_test")
    assert plan.count("Exchange hashpartitioning") == 1


def test_stacked_views_take_their_cut(spark, root):
    early, late = (jobs.disbursed_to_date(spark, root, cut) for cut in (D(2022, 12, 31), D(2025, 12, 31)))
    requests = spark.read.parquet(f"{root}/requests.parquet").where("status in ('disbursed', 'finished')")
    for view, cut in ((early, "2022-12-31"), (late, "2025-12-31")):
        day = F.to_date(F.col("disbursed_at") - F.expr("INTERVAL 5 HOURS"))
        expected = requests.where(day <= F.lit(cut).cast("date")).count()
        assert view.agg(F.sum("operations")).first()[0] == expected

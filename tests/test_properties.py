"""Properties that must hold on the real tables and on generated rows."""

import datetime as dt
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditflow import jobs


def test_panel_balances_non_negative_and_par_monotone(spark, root):
    p = jobs.online_factoring_panel(spark, root)
    bad = p.where((F.col("balance") < 0) | (F.col("par15") > F.col("par1")) | (F.col("par30") > F.col("par15"))
                  | (F.col("par60") > F.col("par30")) | (F.col("par90") > F.col("par60")))
    assert bad.count() == 0
    lp = jobs.lending_panel(spark, root)
    assert lp.where(F.col("balance") < 0).count() == 0


def test_delinquency_bands_add_up_to_late_balance(spark, root):
    s = jobs.delinquency_summary(spark, root)
    bands = F.col("b1_30") + F.col("b31_60") + F.col("b61_90") + F.col("b91_120") + F.col("b120_plus")
    assert s.where(bands != F.col("late")).count() == 0


def test_write_off_never_reverses(spark, root):
    w = jobs.sticky_write_offs(spark, root)
    prev = F.lag("written_off").over(Window.partitionBy("loan_id").orderBy("period"))
    assert w.select(prev.alias("p"), "written_off").where("p and not written_off").count() == 0


def test_results_do_not_depend_on_partitioning(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.lending_panel(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = jobs.lending_panel(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_repeatable_ledger_load(spark, root, tmp_path):
    out = str(tmp_path / "history")
    first = sorted(map(tuple, jobs.ledger_load_replace(spark, root, out=out).collect()))
    again = sorted(map(tuple, jobs.ledger_load_replace(spark, root, out=out, load_day=dt.date(2025, 9, 30))
                       .collect()))
    assert first == again

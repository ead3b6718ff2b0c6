"""Generic operators on small rows built here."""

import datetime as dt
from creditflow.sources.tables import define_view, extract_documents


def test_views_and_documents(spark):
    spark.createDataFrame([(1, 202401), (2, 202402)], "id int, period int").createOrReplaceTempView("base_t")
    v = define_view(spark, "cut_t", "SELECT * FROM base_t WHERE period <= :cut", {"cut": 202401})
    assert spark.table("cut_t").count() == 1 and v.count() == 1
    # Documents made up for the test, including a cut-off one.
    docs = spark.createDataFrame([('{"code":"A","d":{"$date":1700000000000}}',), ('{"code":"B","d":',)], "doc string")
    out = extract_documents(docs, "doc", {"code": ("$.code", "string"), "d": ("$.d['$date']", "epoch_ms")}).collect()
    assert out[0].code == "A" and out[0].d == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert out[1].code is None and out[1].d is None

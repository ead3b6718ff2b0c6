import duckdb
import numpy as np
import pytest

from creditflow.llm import queries, ranked_search


def reference(documents, benchmark):
    con = duckdb.connect()
    con.register("documents", documents.toPandas())
    con.register("benchmark", benchmark.toPandas())
    with open(ranked_search.__file__.replace("ranked_search.py", "sql/ranked_documents.sql"), encoding="utf-8") as sql:
        return sorted(con.execute(sql.read()).fetchall())


def test_equals_scoring_everything(spark, root):
    got = queries.ranked_documents(spark, root).collect()
    assert sorted(map(tuple, got)) == reference(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


@pytest.mark.parametrize("per_pass,block", [(200_000, 1 << 26), (30, 1)])
def test_odd_texts(spark, odd_docs, no_docs, monkeypatch, per_pass, block):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", per_pass)
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    asked = spark.createDataFrame([(1, "Word1 two WORD2 one"), (2, "words"), (3, None), (4, "?!"), (5, "w7é word8 word9 one"), (6, "absent"),
                                   (2, "two"), (7, " ".join(f"word{i}" for i in range(400)))], "item_id long, text string")
    docs = odd_docs.select("doc_id", "text", "size").union(odd_docs.selectExpr("doc_id + 100", "text", "size"))
    got = ranked_search.search(docs, asked)
    assert sorted(map(tuple, got.collect())) == reference(docs, asked)
    assert ranked_search.search(no_docs, asked).count() == ranked_search.search(docs, asked.where("false")).count() == 0


def test_documents_without_id_come_last(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (2, "a b"), (None, "c")], "doc_id long, text string")
    got = ranked_search.search(docs, spark.createDataFrame([(1, "a")], "item_id int, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [2, 3, None]


def test_reads_no_deeper_than_needed():
    """One document leads every list, so the rest of the lists cannot matter for the best one."""
    docs, impacts = np.arange(100_000), np.concatenate([[10**6], np.ones(99_999, np.int64)])

    class Counted(np.ndarray):
        last = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Counted.last = max(Counted.last, key.stop)
            return super().__getitem__(key)

    found, scores = ranked_search.best_matches([(docs.view(Counted), impacts)] * 2, len(docs), 1, 1)
    assert (found.tolist(), scores.tolist(), Counted.last) == ([0], [2 * 10**6], ranked_search.FIRST_READ)

import pytest
from pyspark.sql import functions as F

from creditflow.llm import queries
from creditflow.llm.labels import held_out
from creditflow.llm.quality import fit_quality, quality_score
from creditflow.llm.toxicity import fit_toxicity, toxicity_score
from creditflow.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize(("scores", "label", "least"), [(queries.quality_scores, "quality", 0.9),
                                                        (queries.toxicity_scores, "toxic", 0.85)])
def test_held_out_documents(spark, scores, label, least):
    root = data_root("sf0.1")
    got = (scores(spark, root).where("held_out").join(read_table(spark, root, "labels"), "doc_id")
           .select("score", "predicted", F.col(label).alias("label")).toPandas())
    right = [(got.predicted[got.label == k] == k).mean() for k in (0, 1)]
    rank = got.score.rank()
    ones = (got.label == 1).sum()
    area = (rank[got.label == 1].sum() - ones * (ones + 1) / 2) / ones / (len(got) - ones)
    assert min(right) >= least and area >= least, (right, area)


def test_odd_texts_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, None if i % 3 else 1) for i in range(1, 26)],
                                   "doc_id long, quality int, toxic int")
    for fit, score in ((fit_quality, quality_score), (fit_toxicity, toxicity_score)):
        for known in (labels, labels.where("doc_id < 0")):
            model = fit(odd_docs, known)
            got = odd_docs.select(score(F.col("text"), model).alias("s")).collect()
            assert len(got) == 25 and all(0 <= r.s <= 1 for r in got)
            assert no_docs.select(score(F.col("text"), model)).count() == 0


def test_split(spark):
    import zlib

    got = spark.range(200).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in got)

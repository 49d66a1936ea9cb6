import os

from pyspark.sql import functions as F

from fleetpulse.llm.common import corpus_table
from fleetpulse.llm.quality import document_quality, drop_poor_quality, score_quality, training_sample


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    scored = document_quality(spark, root).join(corpus_table(spark, root, "labels"), "doc_id")
    rows = scored.filter("held_out").select("quality", "predicted").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    poor = [r.predicted for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(poor) / len(poor) < 0.1


def test_odd_rows(spark):
    rows = [(i, t, 1) for i, t in enumerate([None, "", "word " * 50000, "same", "same"])] + [(None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(2, 1), (3, 0), (3, 0), (4, None), (None, 1), (9, 7)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        got = score_quality(docs, known).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
        assert all(r.predicted == (r.score >= 0.3) for r in got)
        assert len({r.score for r in got if r.doc_id in (3, 4)}) == 1
    assert drop_poor_quality(docs, labels.limit(0)).exceptAll(docs).count() == 0
    assert score_quality(docs.filter(F.lit(False)), labels).count() == 0


def test_repeated_rows_keep_the_training_sample_bounded(spark):
    docs = spark.createDataFrame([(1, "text")] * 50, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert training_sample(docs, labels, limit=3).count() == 3

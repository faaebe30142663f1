"""Fitting document quality shuffles features, not whole texts."""

from shoplake.llm import quality
from tests.test_plans import plan


def test_features_are_made_before_the_labels_are_joined(spark, monkeypatch):
    plans, cut = {}, quality.cut_lineage
    monkeypatch.setattr(quality, "cut_lineage", lambda df, tag: plans.update({tag: plan(df)}) or cut(df, tag))
    documents = spark.createDataFrame([(1, "A text."), (2, "another")], "doc_id long, text string")
    quality.fit_quality(documents, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int"))
    found = plans["labelled-features"]
    assert -1 < found.index("SortMergeJoin") < found.index("Exchange") < found.index("MapInArrow")

"""Label consensus on invented rows; the sport classifier's held-out quality."""

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from keytally.plans import classifiers
from keytally.plans.labels import consensus


def _labels(spark):
    # Invented annotator labels, with case, spacing, ties and NULLs.
    t = dt.datetime(2021, 8, 1)
    rows = [(1, "a", "Swimming ", t), (1, "b", "swimming", t), (1, "c", "boxing", t),
            (2, "a", "boxing", t), (2, "b", "cycling", t),
            (3, "a", None, t),
            (4, "a", "None", t), (4, "b", "none ", t)]
    return spark.createDataFrame(rows, "tweet_id long, annotator string, sport string, labeled_at timestamp")


def test_consensus(spark):
    got = {r.tweet_id: (r.sport, r.n_labels, r.n_votes) for r in consensus(_labels(spark)).collect()}
    assert got == {1: ("swimming", 3, 2), 2: (None, 2, 1), 3: (None, 0, 0), 4: ("none", 2, 2)}


def test_agreement_and_conflicts(spark, tmp_out):
    from keytally.plans import labels
    _labels(spark).write.parquet(os.path.join(tmp_out, "sport_labels.parquet"))
    conflicts = {r.tweet_id: (r.labels, r.n_annotators) for r in labels.label_conflicts(spark, tmp_out).collect()}
    assert conflicts == {1: (["boxing", "swimming"], 3), 2: (["boxing", "cycling"], 2)}
    agree = {r.annotator: (r.n_labels, r.n_compared, r.n_agree, r.agreement)
             for r in labels.annotator_agreement(spark, tmp_out).collect()}
    assert agree == {"a": (3, 2, 2, 1.0), "b": (3, 2, 2, 1.0), "c": (1, 1, 0, 0.0)}


def test_sport_classifier_quality(spark, small_dir):
    tables = os.path.join(os.path.dirname(small_dir), "sf0.01")
    trained = classifiers.train_sport_classifier(spark, tables)
    loaded = classifiers.predict_sports(PipelineModel.load(trained.model_path),
                                        classifiers.labelled_posts(spark, tables)[0], ["tweet_id"])
    assert trained.heldout.select("tweet_id", "sport").exceptAll(loaded.select("tweet_id", "sport")).isEmpty()
    assert trained.accuracy >= trained.baseline_accuracy - 0.02
    pred = trained.heldout.collect()
    assert all(r.sport in classifiers.SPORTS and 0.0 <= r.score <= 1.0 for r in pred)
    scored = classifiers.sport_classifier_scoring(spark, tables)
    n_posts = spark.read.parquet(f"{tables}/tweet_stream.parquet").where("event_kind = 'post'").select(
        "tweet_id").distinct().count()
    assert scored.count() == n_posts
    assert scored.where(F.col("sport").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_attack_classifier_quality(spark, small_dir):
    """Nothing tells the types apart in this small table, so the saved pipeline answers with the most common one."""
    trained = classifiers.train_attack_type_classifier(spark, os.path.join(os.path.dirname(small_dir), "sf0.01"))
    assert trained.accuracy >= trained.baseline_accuracy - 0.02
    loaded = PipelineModel.load(trained.model_path).transform(trained.heldout.select("file_name", "byte_offset"))
    assert loaded.exceptAll(trained.heldout).isEmpty() and trained.heldout.exceptAll(loaded).isEmpty()

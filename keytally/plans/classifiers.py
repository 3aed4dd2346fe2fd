"""Text classifiers trained with Spark ML on annotators' labels.

Sport classifier: a tweet's words (hashed Unicode words of the lower-cased
text, IDF-weighted) plus one flag per default keyword contained in the text,
into a multinomial logistic regression.  A validation fifth of the training
tweets decides, separately for tweets where the substring rule finds no
keyword, one keyword or several, whether the model or the rule answers.  The
saved pipeline holds that choice.

Attack-type classifier: hashed categorical fields, numeric fields and
payload words into a multinomial logistic regression, with a majority-class
fallback chosen on a validation slice of the training rows.

Training and scoring are Spark ML pipelines, so both run distributed; the
fitted model is saved under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (FeatureHasher, HashingTF, IDF, IndexToString, SQLTransformer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally import DEFAULT_KEYWORDS
from keytally.functions.keywords import clean_keywords, first_matched_keyword
from keytally.functions.text import fold, lower_text, unicode_words
from keytally.plans.exports import parsed_events
from keytally.plans.labels import consensus
from keytally.session import reliable_checkpoint, scratch_path
from keytally.sources.feed import posts
from keytally.sources.lines import read_table

SPORTS = tuple(clean_keywords(DEFAULT_KEYWORDS)) + ("none",)
ATTACK_TYPES = ("malware", "ddos", "intrusion")


@dataclass
class Trained:
    model: PipelineModel
    heldout: DataFrame
    accuracy: float
    baseline_accuracy: float
    model_path: str | None = None


def _text_features(df: DataFrame) -> DataFrame:
    text = lower_text(F.coalesce(F.col("text"), F.lit("")))
    out = df.withColumn("words", unicode_words(text))
    for k in clean_keywords(DEFAULT_KEYWORDS):
        out = out.withColumn(f"has_{k}", text.contains(F.lit(k)).cast("double"))
    return out


def _sport_pipeline() -> Pipeline:
    flags = [f"has_{k}" for k in clean_keywords(DEFAULT_KEYWORDS)]
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    assemble = VectorAssembler(inputCols=["tfidf"] + flags, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            regParam=0.01, maxIter=30, tol=1e-4)
    return Pipeline(stages=[indexer, tf, idf, assemble, lr])


def _predictions(model: PipelineModel, df: DataFrame, id_cols: list[str], out_col: str) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(df.drop(out_col) if out_col in df.columns else df)
    back = IndexToString(inputCol="prediction", outputCol=out_col, labels=labels)
    scored = back.transform(scored)
    return scored.select(*id_cols, out_col, F.array_max(vector_to_array("probability")).alias("score"))


def labelled_posts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(all posts, posts with a strict-majority label among the sport classes)."""
    p = posts(read_table(spark, tables_dir, "tweet_stream")).select("tweet_id", "text")
    agreed = consensus(read_table(spark, tables_dir, "sport_labels")).where(
        F.col("sport").isin(*SPORTS)).select("tweet_id", F.col("sport").alias("label"))
    return p, p.join(agreed, "tweet_id", "inner")


def _rule_columns(df: DataFrame) -> DataFrame:
    """The substring rule's answer and situation (no, one or several keywords found)."""
    words = clean_keywords(DEFAULT_KEYWORDS)
    text = lower_text(F.coalesce(F.col("text"), F.lit("")))
    n_found = sum(text.contains(F.lit(k)).cast("int") for k in words)
    return df.withColumn("rule", first_matched_keyword(text, words, "none")).withColumn(
        "situation", F.when(n_found == 0, "none").when(n_found == 1, "single").otherwise("several"))


def fit_sport_classifier(train: DataFrame) -> PipelineModel:
    """A pipeline that gives each post its ``sport``, by the text model or by the substring rule.

    A fifth of the labelled posts (tweet_id % 5 = 1) tells in which of the rule's
    situations a model fitted on the others is right more often than the rule.
    There the model answers, fitted anew on all of them.
    """
    slot = F.pmod(F.col("tweet_id"), F.lit(5))
    tried = _sport_pipeline().fit(_text_features(train.where(slot != 1)))
    v = _rule_columns(_text_features(train.where(slot == 1)))
    v = _predictions(tried, v, ["label", "rule", "situation"], "model_sport")
    stats = v.groupBy("situation").agg(
        F.avg((F.col("model_sport") == F.col("label")).cast("double")).alias("model"),
        F.avg((F.col("rule") == F.col("label")).cast("double")).alias("rule")).collect()
    better = ", ".join(f"'{row['situation']}'" for row in stats if row["model"] > row["rule"])
    by_model = f"situation IN ({better})" if better else "false"
    rule_score = " ".join(f"WHEN '{row['situation']}' THEN double({row['rule']!r})" for row in stats)
    rule_score = f"CASE situation {rule_score} ELSE 0.5D END" if stats else "0.5D"
    model = _sport_pipeline().fit(_text_features(train))
    names = IndexToString(inputCol="prediction", outputCol="model_sport", labels=model.stages[0].labels)
    choice = SQLTransformer(statement=f"SELECT *, {by_model} AS by_model, IF({by_model}, model_sport, rule) AS sport, "
                                      f"{rule_score} AS rule_score FROM __THIS__")
    return PipelineModel([*model.stages, names, choice])


def predict_sports(model: PipelineModel, post_rows: DataFrame, id_cols: list[str]) -> DataFrame:
    """``id_cols``, ``sport`` and ``score`` of posts (``text``) from the fitted or loaded pipeline."""
    scored = model.transform(_rule_columns(_text_features(post_rows)))
    score = F.when(F.col("by_model"), F.array_max(vector_to_array("probability"))).otherwise(F.col("rule_score"))
    return scored.select(*id_cols, "sport", score.alias("score"))


def train_sport_classifier(spark: SparkSession, tables_dir: str, save: bool = True) -> Trained:
    """Fit on labelled posts with tweet_id % 5 != 0; report on the held-out fifth."""
    _, labelled = labelled_posts(spark, tables_dir)
    labelled = reliable_checkpoint(labelled)
    held = F.pmod(F.col("tweet_id"), F.lit(5)) == F.lit(0)
    model = fit_sport_classifier(labelled.where(~held))
    pred = predict_sports(model, labelled.where(held), ["tweet_id", "label", "text"])
    base = first_matched_keyword(lower_text("text"), clean_keywords(DEFAULT_KEYWORDS), "none")
    acc = pred.agg(F.avg((F.col("sport") == F.col("label")).cast("double")).alias("a"),
                   F.avg((base == F.col("label")).cast("double")).alias("b")).first()
    path = None
    if save:
        path = scratch_path(spark, "sport_classifier") + "/model"
        model.write().overwrite().save(path)
    return Trained(model, pred.select("tweet_id", "sport", "score"), acc["a"] or 0.0, acc["b"] or 0.0, path)


def sport_classifier_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tweet_id, sport, score) for the held-out labelled posts."""
    return train_sport_classifier(spark, tables_dir).heldout


def sport_classifier_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tweet_id, sport, score) for every post, from the classifier trained on labelled posts."""
    trained = train_sport_classifier(spark, tables_dir)
    all_posts, _ = labelled_posts(spark, tables_dir)
    return predict_sports(trained.model, all_posts, ["tweet_id"])


# --------------------------------------------------------------------------
# Attack type


_CATEGORICAL = ["protocol", "traffic_type", "action", "severity", "device", "segment", "log_source"]
_NUMERIC = ["src_port", "dst_port", "packet_length", "anomaly_score"]


def _event_features(events: DataFrame) -> DataFrame:
    out = events.withColumn("label", fold("attack_type"))
    for c in _CATEGORICAL:
        out = out.withColumn(f"c_{c}", F.coalesce(fold(c), F.lit("")))
    for c in _NUMERIC:
        out = out.withColumn(f"n_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        out = out.withColumn(f"m_{c}", F.col(c).isNull().cast("double"))
    out = out.withColumn("n_hour", F.hour("event_time").cast("double"))
    return out.withColumn("words", unicode_words(lower_text(F.coalesce("payload", F.lit("")))))


def _attack_pipeline() -> Pipeline:
    cats = [f"c_{c}" for c in _CATEGORICAL]
    nums = [f"n_{c}" for c in _NUMERIC] + [f"m_{c}" for c in _NUMERIC] + ["n_hour"]
    hasher = FeatureHasher(inputCols=cats + ["n_hour"], outputCol="cat_vec", numFeatures=1 << 12,
                           categoricalCols=["n_hour"])
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14)
    assemble = VectorAssembler(inputCols=["cat_vec", "tf"] + nums, outputCol="features")
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            regParam=0.05, maxIter=20, standardization=True)
    return Pipeline(stages=[indexer, hasher, tf, assemble, lr])


def train_attack_type_classifier(spark: SparkSession, tables_dir: str, save: bool = True) -> Trained:
    """Fit on events with byte_offset % 5 != 0; report on the held-out fifth.

    One of the four training fifths (byte_offset % 5 = 1) validates a model
    fitted on the others.  If that is right more often than always answering the
    most common type, a model fitted on all training events answers; otherwise
    their most common type does.  The saved pipeline is what answers.
    """
    # Fitting, validating and reporting all read the parsed events: write them once.
    ev = reliable_checkpoint(_event_features(parsed_events(spark, tables_dir)).where(
        F.col("label").isin(*ATTACK_TYPES)))
    slot = F.pmod(F.col("byte_offset"), F.lit(5))
    train, valid, heldout = ev.where(slot >= 1), ev.where(slot == 1), ev.where(slot == 0)
    v = _predictions(_attack_pipeline().fit(ev.where(slot >= 2)), valid, ["label"], "attack_type")
    counts = train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first()
    majority = counts["label"] if counts else ATTACK_TYPES[0]
    right = v.agg(F.avg((F.col("attack_type") == F.col("label")).cast("double")).alias("model"),
                  F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("majority")).first()
    if (right["model"] or 0.0) > (right["majority"] or 0.0):
        model = _attack_pipeline().fit(train)
        pred = _predictions(model, heldout, ["file_name", "byte_offset", "label"], "attack_type")
    else:
        share = train.agg(F.avg((F.col("label") == F.lit(majority)).cast("double"))).first()[0] or 0.0
        model = PipelineModel([SQLTransformer(
            statement=f"SELECT *, '{majority}' AS attack_type, double({share!r}) AS score FROM __THIS__")])
        pred = model.transform(heldout.select("file_name", "byte_offset", "label"))
    acc = pred.agg(F.avg((F.col("attack_type") == F.col("label")).cast("double")).alias("a"),
                   F.max(F.lit(0.0)).alias("z")).first()
    share_held = heldout.groupBy("label").count().agg(F.max("count")).first()[0]
    n_held = heldout.count()
    path = None
    if save:
        path = scratch_path(spark, "attack_type_classifier") + "/model"
        model.write().overwrite().save(path)
    return Trained(model, pred.select("file_name", "byte_offset", "attack_type", "score"),
                   acc["a"] or 0.0, (share_held or 0) / n_held if n_held else 0.0, path)


def attack_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, byte_offset, attack_type, score) for held-out security events."""
    return train_attack_type_classifier(spark, tables_dir).heldout


def run_sport_classifier_scoring(spark: SparkSession, tables_dir: str, table_path: str) -> Trained:
    """Train on labelled posts, save the model, and write every post's sport as a table.

    Returns the training outcome (model path, held-out accuracy next to the
    substring rule's).
    """
    trained = train_sport_classifier(spark, tables_dir)
    all_posts, _ = labelled_posts(spark, tables_dir)
    scored = predict_sports(trained.model, all_posts, ["tweet_id"])
    scored.write.mode("errorifexists").parquet(table_path)
    return trained

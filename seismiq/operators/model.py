"""Alert level from early reports, learned with Spark ML.

Training examples are events whose newest revision on the topic carries an
alert level; their features come from the event's first delivered record
(magnitude, depth, significance, felt reports), as they are known early.
The model then predicts a level for events that have none.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions import classify
from seismiq.operators import messages
from seismiq.session import work_root

FEATURES = ["magnitude", "depth", "sig", "felt"]


def early_features(envelopes: DataFrame) -> DataFrame:
    """Per id: first-arrival features and the alert of its newest revision."""
    records = messages.decoded_records(envelopes)
    first = messages.first_arrivals(records, FEATURES)
    latest = messages.latest_revisions(records, ["alert"]).select("id", F.col("alert").alias("label"))
    f = first.join(latest, "id", "left")
    clean = {c: F.coalesce(classify.number_or_null(F.col(c).cast("double")), F.lit(0.0)) for c in FEATURES}
    return f.withColumns(clean)


def train(examples: DataFrame, seed: int = 7, trees: int = 30):
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="x")
    # Levels above green are rare: every level weighs the same in total.
    of_label = examples.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    examples = examples.join(of_label, "label").withColumn("weight", 1 / F.col("_n"))
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", weightCol="weight", minWeightFractionPerNode=0.001,
                                    numTrees=trees, maxDepth=6, seed=seed)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(examples)
    labels = model.stages[0].labels
    return model, labels


def predict(model, labels, rows: DataFrame) -> DataFrame:
    """Predicted alert level and its estimated probability for each row."""
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_alert", labels=labels)
    scored = to_label.transform(model.transform(rows))
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select("id", *FEATURES, "predicted_alert", confidence.alias("confidence"))


def alert_level_model(envelopes: DataFrame, stored: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted alert levels for events without one (stored or seen on the topic)."""
    work_root(envelopes.sparkSession)  # where checkpoints go
    feats = early_features(envelopes)
    own = {c: F.coalesce(classify.number_or_null(F.col(c).cast("double")), F.lit(0.0)).alias(f"stored_{c}") for c in FEATURES}
    stored_alert = stored.select("id", F.col("alert").alias("stored_alert"), *own.values())
    # Training reads the examples many times: materialise the one-row-per-id
    # feature table once (checkpointed to the shared folder) instead of
    # decoding the topic again on every pass.
    # Events that the topic does not carry have their stored values as features.
    feats = feats.join(stored_alert, "id", "full").select(
        "id", *[F.coalesce(c, f"stored_{c}").alias(c) for c in FEATURES],
        F.coalesce(F.nullif("label", F.lit("")), F.nullif("stored_alert", F.lit(""))).alias("label")).checkpoint()
    known = feats.filter(F.col("label").isNotNull())
    unknown = feats.filter(F.col("label").isNull())
    model, labels = train(known.select("id", *FEATURES, "label"), seed)
    return predict(model, labels, unknown.select("id", *FEATURES))

"""Score open disputes by how likely they are to win any credit.

A logistic regression (Spark MLlib, trained with distributed gradient
aggregation) learns from settled outcomes: disputes whose status is
COMPLETED or DENIED, labelled 1 when any credit was obtained. Features come
from the charge and the claim: recomputed measures, the usage label, the
money asked and the words of the analyst's notes (hashed, so the feature
space is fixed whatever the vocabulary). The obtained credit and the stored
label are never features. Training rows whose key ends in the digit 0 are
held out and scored to report ROC AUC.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.config import COMPLETED, DENIED, IN_PROGRESS, NOT_STARTED, PENDING, RATE
from overage_audit.functions.text import normalized
from overage_audit.operators.classify import labelled

log = logging.getLogger(__name__)

SETTLED_OUTCOMES = (COMPLETED, DENIED)
OPEN_STATUSES = (PENDING, NOT_STARTED, IN_PROGRESS)
NOTE_FEATURES = 1 << 10
NUMERIC = (
    "data_overage_f",
    "allowance_f",
    "billed_usage_f",
    "true_usage_f",
    "asking_cred_f",
    "billed_gb_f",
    "true_gb_f",
    "charge_difference_f",
    "usage_gap_f",
    "ask_share_f",
    "missing_inputs",
)


@dataclass
class RecoveryModel:
    model: PipelineModel
    holdout_auc: float


def features(charges: DataFrame, credits: DataFrame, rate: int = RATE) -> DataFrame:
    """Joined disputes with model inputs; NULL numbers become 0 with a count
    of missing inputs as a feature of its own."""
    j = labelled(charges, credits, rate)

    def num(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    missing = sum(
        (F.col(c).isNull().cast("int") for c in ("data_overage", "allowance", "true_usage", "asking_cred")),
        F.lit(0),
    )
    return j.select(
        "overage_id",
        normalized(F.col("status_type")).alias("status"),
        F.col("negotiated_cred"),
        F.coalesce(F.col("usage_category"), F.lit("NONE")).alias("usage_label"),
        F.lower(F.coalesce(F.col("notes"), F.lit(""))).alias("note_text"),
        num("data_overage").alias("data_overage_f"),
        num("allowance").alias("allowance_f"),
        num("billed_usage").alias("billed_usage_f"),
        num("true_usage").alias("true_usage_f"),
        num("asking_cred").alias("asking_cred_f"),
        num("billed_gb").alias("billed_gb_f"),
        num("true_gb").alias("true_gb_f"),
        num("charge_difference").alias("charge_difference_f"),
        (num("billed_usage") - num("true_usage")).alias("usage_gap_f"),
        F.when(F.col("data_overage") > 0, num("asking_cred") / num("data_overage")).otherwise(0.0).alias("ask_share_f"),
        missing.cast("double").alias("missing_inputs"),
    )


def prepare(feats: DataFrame, path: str) -> DataFrame:
    """Write the features to ``path`` and read them back: fitting, evaluation
    and scoring all reread them."""
    feats.write.parquet(path)
    return feats.sparkSession.read.schema(feats.schema).parquet(path)


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="usage_label", outputCol="label_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["label_idx"], outputCols=["label_vec"], handleInvalid="keep"),
            RegexTokenizer(inputCol="note_text", outputCol="note_tokens", pattern=r"[^\p{L}\p{N}]+"),
            HashingTF(inputCol="note_tokens", outputCol="note_vec", numFeatures=NOTE_FEATURES),
            VectorAssembler(inputCols=[*NUMERIC, "label_vec", "note_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="won", regParam=0.01, elasticNetParam=0.0,
                               maxIter=20),
        ]
    )


def train(feats: DataFrame) -> RecoveryModel:
    """Fit on settled disputes (except the held-out keys) and measure ROC AUC
    on the held-out ones."""
    settled = feats.where(F.col("status").isin(*SETTLED_OUTCOMES)).withColumn(
        "won", F.when(F.col("negotiated_cred") > 0, 1.0).otherwise(0.0)
    )
    holdout = F.col("overage_id").endswith("0")
    model = _pipeline().fit(settled.where(~holdout))
    scored = model.transform(settled.where(holdout))
    auc = BinaryClassificationEvaluator(labelCol="won", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    log.info("credit recovery model: held-out ROC AUC %.4f", auc)
    return RecoveryModel(model, auc)


def score_open(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Probability of winning any credit for every open dispute."""
    open_rows = feats.where(F.col("status").isin(*OPEN_STATUSES))
    return model.transform(open_rows).select(
        "overage_id", vector_to_array("probability")[1].alias("score")
    )


def priority_queue(scores: DataFrame, charges: DataFrame, rate: int = RATE) -> DataFrame:
    """Open disputes ordered by expected recovery: the chance of winning any
    credit times the dollars overbilled (0 when not overbilled). The full
    order is a range-partitioned sort, so no single task ranks all rows."""
    from overage_audit.operators.classify import with_measures

    over = with_measures(charges, rate).select(
        "overage_id",
        F.when(F.col("charge_difference") > 0, F.col("charge_difference"))
        .otherwise(F.lit(0).cast("decimal(12,2)"))
        .alias("overbilled"),
    )
    return (
        scores.join(over, on="overage_id", how="inner")
        .withColumn("expected_recovery", F.col("score") * F.col("overbilled").cast("double"))
        .orderBy(F.desc("expected_recovery"), F.asc("overage_id"))
    )

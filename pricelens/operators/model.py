"""Predict the allowed amount of an out-of-network claim line.

Allowed amounts scale with the billed charge (the plan allows a share of
the charge), so the model is multiplicative: a Spark ML pipeline indexes
and one-hot encodes billing code, billing class and place-of-service code
(unseen values get their own slot), multiplies each encoding by the billed
charge (``Interaction``), and fits a regularized linear regression with
Huber loss on the charge and those products.  The result is a shared
allowed-to-billed ratio with small per-category adjustments.  Training and scoring are
distributed; the fitted pipeline is saved so new files can be scored
without refitting.

Held-out evaluation splits by file, not by row: the greatest fifth of the
distinct file keys (in text order, rounded up) is the test set, so no
file contributes to both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import broadcast_if_small

CATEGORICAL = ["billing_code", "billing_class", "service_code"]
LABEL = "allowed_amount"


def labelled(rows: DataFrame) -> DataFrame:
    """Rows usable for fitting and evaluation (both amounts present)."""
    return rows.filter(F.col("allowed_amount").isNotNull() & F.col("billed_charge").isNotNull())


def split_by_file(rows: DataFrame, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(train, test): test rows are those whose fn is among the greatest
    ``ceil(test_fraction * n)`` distinct fn values in text order."""
    fns = rows.select("fn").distinct()
    n = fns.count()
    k = -(-int(round(test_fraction * 1_000_000)) * n // 1_000_000)
    test_fns = broadcast_if_small(fns.orderBy(F.col("fn").desc()).limit(k))
    return rows.join(test_fns, "fn", "left_anti"), rows.join(test_fns, "fn", "left_semi")


def build_pipeline() -> Pipeline:
    filled = [f"{c}_t" for c in CATEGORICAL]
    indexers = [
        StringIndexer(inputCol=f, outputCol=f"{f}_i", handleInvalid="keep", stringOrderType="frequencyDesc")
        for f in filled
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{f}_i" for f in filled], outputCols=[f"{f}_v" for f in filled], handleInvalid="keep"
    )
    charge = VectorAssembler(inputCols=["billed_charge"], outputCol="charge")
    products = [Interaction(inputCols=["charge", f"{f}_v"], outputCol=f"{f}_x") for f in filled]
    assembler = VectorAssembler(inputCols=["charge", *[f"{f}_x" for f in filled]], outputCol="features")
    regression = LinearRegression(
        featuresCol="features", labelCol=LABEL, predictionCol="predicted", loss="huber",
        regParam=0.1, maxIter=200, standardization=False,
    )
    return Pipeline(stages=[*indexers, encoder, charge, *products, assembler, regression])


def features(rows: DataFrame) -> DataFrame:
    """Categorical inputs with nulls mapped to an explicit value."""
    return rows.select("*", *[F.coalesce(F.col(c), F.lit("<null>")).alias(f"{c}_t") for c in CATEGORICAL])


def fit(train: DataFrame) -> PipelineModel:
    return build_pipeline().fit(features(train))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """fn, billing_code, billed_charge, allowed_amount, predicted."""
    return model.transform(features(rows)).select(
        "fn", "billing_code", "billed_charge", "allowed_amount", F.col("predicted").cast("double").alias("predicted")
    )


def mean_absolute_errors(scored: DataFrame, train: DataFrame) -> tuple[float, float]:
    """(model MAE, MAE of predicting the median training allowed amount)."""
    median = train.agg(F.percentile(LABEL, 0.5)).first()[0]
    row = scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col(LABEL))), F.avg(F.abs(F.lit(median) - F.col(LABEL)))
    ).first()
    return float(row[0]), float(row[1])

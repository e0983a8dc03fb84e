"""The library comparison model: Spark ML logistic regression solved by L-BFGS.

Settings follow the project's library call: no intercept, no penalty, at most
100 iterations, tolerance 1e-6. Spark ML computes each gradient with a
distributed tree aggregate; only the coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.plans.scoring import margin


def fit_lbfgs(examples: DataFrame, max_iter: int = 100, tol: float = 1e-6) -> list[float]:
    """Weights minimising the mean log-loss of sigmoid(w.x), without intercept."""
    data = examples.select(F.col("label").cast("double").alias("label"),
                           array_to_vector("features").alias("vec"))
    lr = LogisticRegression(featuresCol="vec", labelCol="label", fitIntercept=False, regParam=0.0,
                            elasticNetParam=0.0, maxIter=max_iter, tol=tol, standardization=False,
                            family="binomial")
    model = lr.fit(data)
    return [float(v) for v in model.coefficients.toArray()]


def lbfgs_predict(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """prediction = 1 when w.x > 0 (probability above 0.5), else 0."""
    z = margin(F.col("features"), weights, None)
    return examples.withColumn("prediction", (z > 0).cast("int"))

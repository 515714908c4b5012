"""Customer segments learned from customer attributes (k-means, Spark MLlib).

Features per customer: age, the logarithm of annual income, and the
satisfaction and interaction volume of the customer's region (interactions
carry no customer key, so regional service measures are the only service
signal).  Missing values are imputed with the median, features are
standardised, and k-means|| groups the customers.  Fitting is distributed
(the model is a handful of centres); assignment is a plain projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.plans.marts import customers_enriched

FEATURES = ["AGE_F", "LOG_INCOME", "REGION_SATISFACTION", "REGION_INTERACTIONS"]


def customer_features(mart: DataFrame) -> DataFrame:
    """Numeric features of each customer of the customer mart."""
    return mart.select(
        "CUSTOMER_ID", "NAME", "AGE", "TRANCHE_AGE", "GENDER", "REGION", "ANNUAL_INCOME",
        "TRANCHE_REVENU", "AVG_SATISFACTION", "SEGMENT_SATISFACTION",
        F.col("AGE").cast("double").alias("AGE_F"),
        F.log1p("ANNUAL_INCOME").alias("LOG_INCOME"),
        F.col("AVG_SATISFACTION").cast("double").alias("REGION_SATISFACTION"),
        F.col("NB_INTERACTIONS").cast("double").alias("REGION_INTERACTIONS"),
    )


def fit_segments(features: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30):
    """Fit the imputation, scaling and k-means pipeline."""
    imputed = [f"{c}_I" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="SEGMENT", k=k, seed=seed, maxIter=max_iter),
    ])
    return pipeline.fit(features)


def customer_clustering(customers: DataFrame, service: DataFrame, k: int = 4, seed: int = 7, as_of=None) -> DataFrame:
    """Every clean customer with its learned SEGMENT and distance to the segment centre.

    Customers with missing attributes keep a segment (their features are
    imputed), so no customer is left out.
    """
    features = customer_features(customers_enriched(customers, service, as_of))
    model = fit_segments(features, k=k, seed=seed)
    centres = model.stages[-1].clusterCenters()
    centre_table = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    assigned = model.transform(features).withColumn("_v", vector_to_array("_scaled"))
    own = F.element_at(centre_table, F.col("SEGMENT") + 1)
    squared = F.aggregate(
        F.zip_with("_v", own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    return assigned.select(
        "CUSTOMER_ID", "NAME", "AGE", "TRANCHE_AGE", "GENDER", "REGION", "ANNUAL_INCOME",
        "TRANCHE_REVENU", "AVG_SATISFACTION", "SEGMENT_SATISFACTION",
        F.col("SEGMENT").cast("long").alias("SEGMENT"),
        F.round(F.sqrt(squared), 4).alias("DISTANCE"),
    )

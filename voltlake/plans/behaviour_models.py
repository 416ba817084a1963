"""State of health predicted from how a vehicle is driven."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import clip
from voltlake.modeling import prep, regressors
from voltlake.operators.behaviour import behaviour_scores
from voltlake.operators.evaluation import regression_metrics
from voltlake.plans import fleet, inputs
from voltlake.plans.models import random_fourier
from voltlake.session import checkpoint_root, cut_lineage
from voltlake.sources.landing import fresh_folder

TREES = ("decision_tree", "random_forest", "boosted_trees")
KERNEL_COMPONENTS = 128


def behaviour_table(fingerprint: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Behaviour columns, driving scores and mean SOH of every vehicle whose
    telemetry reports an SOH."""
    scores = behaviour_scores(fingerprint).select("vehicle_no", "aggressiveness", "stress")
    soh = telemetry.groupBy("vehicle_no").agg(F.avg("soh").alias("soh"))
    return (fingerprint.join(scores, "vehicle_no")
            .join(soh.where(F.col("soh").isNotNull()), "vehicle_no"))


def fit_and_predict(table: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Predicted SOH of every test vehicle and model, the SOH clipped to 0..100.

    Everything is fitted on training vehicles. The models, their metrics and
    the influence of each feature on the tree models are written below
    ``out_dir``. Without test vehicles the result is empty.
    """
    features = [c for c in table.columns if c not in ("vehicle_no", "soh")]
    split = cut_lineage(prep.vehicle_split(table, "vehicle_no"))
    fitted = regressors.fit_task(split.where("split = 'train'"), features, "soh", TREES, seed)
    cosines = random_fourier(len(features), KERNEL_COMPONENTS, 1.0 / len(features), seed)

    def with_kernel(df: DataFrame) -> DataFrame:
        return df.withColumn("kernel", array_to_vector(cosines(vector_to_array("features"))))

    fitted.models["kernel"] = LinearRegression(
        featuresCol="kernel", labelCol="label", predictionCol="y_hat", regParam=0.01,
        standardization=False).fit(with_kernel(fitted.train))
    fitted.save(os.path.join(out_dir, "models"))

    test = cut_lineage(with_kernel(fitted.prepare(split.where("split = 'test'"))))
    predictions = cut_lineage(reduce(DataFrame.unionByName, [
        model.transform(test).select(F.lit(name).alias("model"), "vehicle_no", "soh",
                                     clip("y_hat", 0.0, 100.0).alias("prediction"))
        for name, model in fitted.models.items()]))
    regression_metrics(predictions.withColumnsRenamed({"soh": "y", "prediction": "y_hat"})) \
        .write.parquet(os.path.join(out_dir, "metrics"))
    influence = [(name, feature, float(share)) for name in TREES for feature, share in zip(
        features, fitted.models[name].stages[-1].featureImportances.toArray())]
    (table.sparkSession.createDataFrame(influence, "model string, feature string, influence double")
     .orderBy("model", F.desc("influence"), "feature")
     .write.parquet(os.path.join(out_dir, "influence")))
    return predictions


def train_behaviour_soh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """SOH of held-out vehicles predicted from driving behaviour by four models,
    saved in a new folder below ``out_dir`` (by default the checkpoint root)."""
    table = behaviour_table(cut_lineage(fleet.vehicle_fingerprint(spark, base_dir)),
                            inputs.oem_table(spark, base_dir))
    return fit_and_predict(table, fresh_folder(out_dir or checkpoint_root(spark), "behaviour_soh"))

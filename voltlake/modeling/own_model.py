"""Scoring tables with a model that was trained outside Spark and saved to a file."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def save_own_model(spark: SparkSession, model, path: str) -> None:
    """Write ``model`` to the new file ``path``, on any storage that Spark reaches.

    It needs a list ``inputs`` of column names, and ``predict``, which takes a pandas
    frame with these columns and gives one number per row.
    """
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, False)
    try:
        stream.write(bytearray(cloudpickle.dumps(model)))
    finally:
        stream.close()


def score_with(df: DataFrame, path: str, prediction: str = "prediction") -> DataFrame:
    """Add the predictions of the model saved at ``path`` to every row of ``df``.

    Inputs are matched by name and read as doubles; a row that lacks one has a null
    prediction, and a table that lacks one is an error. The file is a pickle: load
    only files you trust. Workers get its content once and keep the loaded model.
    """
    spark = df.sparkSession
    content = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    names = list(pickle.loads(content).inputs)
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the table lacks these inputs of the model: {', '.join(missing)}")
    shared = spark.sparkContext.broadcast(content)

    @pandas_udf("double")
    def predict(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        model = pickle.loads(shared.value)
        for part in parts:
            yield pd.Series(model.predict(part[names]), index=part.index, dtype="float64")

    values = [F.col(f"`{name}`").cast("double").alias(name) for name in names]
    known = F.forall(F.array(*values), lambda value: value.isNotNull())
    return df.withColumn(prediction, F.when(known, predict(F.struct(*values))))

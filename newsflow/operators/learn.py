"""A learned category classifier trained on the article table's labels.

It replaces one hosted-model call per article with a Spark ML pipeline:
letter-digit terms and character bigrams of title and content, hashed term
frequencies and multinomial naive Bayes. Training is one distributed
aggregation pass (no iterations), prediction a map over the rows; the fitted
pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from newsflow import config
from newsflow.functions.text import terms


def _features(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))
    words = terms(text)
    bigrams = F.flatten(F.transform(words, lambda w: F.when(
        F.length(w) >= 2, F.transform(F.sequence(F.lit(1), F.length(w) - 1),
                                      lambda i: F.concat(F.lit("#"), F.substring(w, i, 2))))
        .otherwise(F.array().cast("array<string>"))))
    return df.withColumn("tokens", F.concat(words, bigrams))


def train_category_model(train: DataFrame, num_features: int = 1 << 16, smoothing: float = 0.1
                         ) -> PipelineModel:
    """Fit the pipeline on rows with a known label in ``category``."""
    labelled = _features(train.where(F.col("category").isin(*config.CATEGORY_LABELS)))
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])
    model = pipeline.fit(labelled)
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages[1:], IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels)])


def predict_categories(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``(id, predicted, probability)``: the predicted label and its probability."""
    scored = model.transform(_features(df.withColumn("category", F.lit(config.OTHER_LABEL))))
    prob = F.array_max(vector_to_array("probability"))
    return scored.select("id", "predicted", prob.alias("probability"))


def held_out_accuracy(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Share of predictions equal to the known label, over rows with a known label."""
    joined = predictions.join(truth.select("id", "category"), "id").where(
        F.col("category").isin(*config.CATEGORY_LABELS))
    return joined.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"))

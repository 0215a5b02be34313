"""Category suggestion from post text with a multinomial naive Bayes model (Spark ML).

Title, tags and description are tokenised, hashed into a fixed-size term-frequency
vector and fitted with naive Bayes. Training and scoring are distributed; the model
holds one weight per (category, hash bucket), independent of the data size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.domain import ALLOWED_CATEGORIES


def _text(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("tag_list", F.lit("")),
                       F.coalesce("description", F.lit("")))
    return df.withColumn("_text", text)


def _features(num_features: int) -> Pipeline:
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features)
    return Pipeline(stages=[tokens, tf])


def impute_categories(posts: DataFrame, key: str = "index", test_every: int = 10,
                      num_features: int = 1 << 18, smoothing: float = 0.5) -> DataFrame:
    """Predict a category for held-out labelled rows and for rows without a valid category.

    Labelled rows have an allowed category; those whose key is divisible by `test_every`
    are held out for testing and never used in training. Output: key, is_test, predicted.
    """
    labelled = F.coalesce(F.col("category").isin(list(ALLOWED_CATEGORIES)), F.lit(False))
    df = _text(posts).withColumn("is_test", labelled & (F.col(key) % test_every == 0))
    train = df.filter(labelled & ~F.col("is_test"))
    features = _features(num_features).fit(train)
    indexer = StringIndexer(inputCol="category", outputCol="_label").fit(train)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                    modelType="multinomial", smoothing=smoothing)
    model = nb.fit(indexer.transform(features.transform(train)))
    targets = df.filter(F.col("is_test") | ~labelled)
    scored = model.transform(features.transform(targets))
    named = IndexToString(inputCol="_prediction", outputCol="predicted", labels=indexer.labels).transform(scored)
    return named.select(key, "is_test", "predicted")

"""Product segments for tender lines whose code is missing or broken, learned from descriptions."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.plans.warehouse import Warehouse

#: Words are hashed to this many features; the model holds one number per feature and segment.
WORD_FEATURES = 1 << 16


def suggest_segments(wh: Warehouse, taught_before: date | str) -> DataFrame:
    """Suggest a segment for every described line that has none, and for newer coded lines to measure quality.

    Coded lines published before ``taught_before`` teach a naive Bayes model of
    the words in their descriptions. Case and outer spaces do not matter. There
    are no suggestions without lines to learn from.
    """
    lines = wh.clean_tender_lines.where(F.col("description").rlike(r"\S")).select(
        "tender_id", "line_no", "segment", F.lower(F.trim("description")).alias("words"),
        (F.col("segment").isNotNull() & F.coalesce(F.col("published_on") < F.lit(str(taught_before)).cast("date"), F.lit(False))).alias("teaches"),
    )
    asked = lines.where("NOT teaches")
    taught = lines.where("teaches").withColumn("name", F.col("segment").cast("string"))
    if taught.isEmpty():
        return asked.limit(0).select("tender_id", "line_no", "segment", F.lit(0).alias("suggested_segment"))
    names = StringIndexer(inputCol="name", outputCol="label").fit(taught)
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="words", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=WORD_FEATURES),
        NaiveBayes(smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="suggested", labels=names.labels),
    ]).fit(names.transform(taught))
    return model.transform(asked).select("tender_id", "line_no", "segment", F.col("suggested").cast("int").alias("suggested_segment"))

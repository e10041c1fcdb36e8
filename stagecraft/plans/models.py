"""Learned jobs: product category prediction and a daily revenue forecast.

Both train on Spark: the classifier with a Spark ML pipeline, the forecast
with per-category least-squares lines computed from distributed sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stage import RETAIL, Stage
from ..warehouse import Warehouse, shared_root
from . import records as R
from .analytics import normalize_text
from .dimensions import upsert

METRICS_DDL = "model STRING, metric STRING, value DOUBLE, measured_at TIMESTAMP"


def _record_metric(wh: Warehouse, model: str, metric: str, value: float) -> None:
    wh.ensure("model_metrics", METRICS_DDL)
    row = wh.spark.createDataFrame([(model, metric, float(value))], "model string, metric string, value double")
    wh.insert("model_metrics", row.withColumn("measured_at", F.current_timestamp()))


def _category_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=1 << 16)
    tf_p = HashingTF(inputCol="pairs", outputCol="tf_p", numFeatures=1 << 16)
    from pyspark.ml.feature import VectorAssembler

    both = VectorAssembler(inputCols=["tf_w", "tf_p"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features")
    label = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    return Pipeline(stages=[words, pairs, tf_w, tf_p, both, idf, label, NaiveBayes(modelType="multinomial", smoothing=0.1)])


def with_unknown_words(products: DataFrame, known: DataFrame) -> DataFrame:
    """product_id of the products whose name has a word that no name in ``known`` has; words with a digit are ignored."""

    def words(df: DataFrame) -> DataFrame:
        split = df.select("product_id", F.explode(F.split(F.lower("product_name"), r"[^\p{L}\p{N}]+")).alias("word"))
        return split.where((F.col("word") != "") & ~F.rlike("word", F.lit(r"\p{N}")))

    return words(products).join(words(known).select("word").distinct(), "word", "left_anti").select("product_id").distinct()


def category_classifier(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, seed: int = 7) -> DataFrame:
    """Predict the category of products with an empty one from their names.

    Labels are categories trimmed and compared without case; predictions are
    written in each label's most common spelling.  Held-out accuracy (80/20
    random split) is recorded in model_metrics, over all held-out products and
    over those whose every name word was seen in training.
    """
    stage = Stage.open(spark, data_dir)
    wh = warehouse or Warehouse.open(spark)
    products = upsert(wh, stage, "raw_products").withColumn("product_name", F.coalesce("product_name", F.lit("")))
    label_text = normalize_text(F.col("category"))
    labeled = products.where(F.col("category").isNotNull() & (label_text != "")).withColumn("label_text", label_text)
    unlabeled = products.where(F.col("category").isNull() | (label_text == ""))

    train, test = labeled.randomSplit([0.8, 0.2], seed=seed)
    model = _category_pipeline().fit(train)
    unknown = with_unknown_words(test, train).withColumn("unknown", F.lit(True))
    scored = model.transform(test).join(unknown, "product_id", "left")
    right, familiar = (F.col("prediction") == F.col("label")).cast("double"), F.col("unknown").isNull()
    measured = scored.agg(
        F.avg(right).alias("holdout_accuracy"),
        F.avg(F.when(familiar, right)).alias("holdout_accuracy_known_words"),
        F.count(F.when(familiar, 1)).alias("holdout_products_known_words"),
    ).first()
    for metric, value in measured.asDict().items():
        if value is not None:  # no such product was held out
            _record_metric(wh, "product_category_classifier", metric, value)

    final = _category_pipeline().fit(labeled)
    labels = final.stages[-2].labels
    spelled = (
        labeled.groupBy("label_text", F.trim("category").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_r", F.row_number().over(Window.partitionBy("label_text").orderBy(F.desc("n"), "spelling")))
        .where("_r = 1")
        .select("label_text", "spelling")
    )
    index = spark.createDataFrame([(float(i), l) for i, l in enumerate(labels)], "prediction double, label_text string")
    # The label indexer needs its input column; any known label will do, as
    # only the prediction is read.
    out = final.transform(unlabeled.withColumn("label_text", F.lit(labels[0])))
    return (
        out.select("product_id", "prediction")
        .join(index, "prediction")
        .join(spelled, "label_text")
        .select("product_id", F.col("spelling").alias("predicted"))
    )


def forecast(sold: DataFrame, horizon_days: int) -> DataFrame:
    """Daily revenue per category for the days after the last one in `sold` (category, sale_date, revenue, sales).

    A least-squares line through every day between the first and last sale of
    any category; a day without sales counts as 0. Spellings of a category that
    differ in case or surrounding spaces are one, under the most common of them;
    sales without a category are a category of their own.
    """
    shared_root(sold.sparkSession)
    day, revenue = F.unix_date("sale_date"), F.col("revenue").cast("double")
    spelled = sold.groupBy(normalize_text(F.col("category")).alias("key"), F.trim("category").alias("spelling")).agg(
        F.sum(revenue).alias("y"), F.sum(revenue * day).alias("xy"), F.sum("sales").alias("sales"),
        F.min(day).alias("first"), F.max(day).alias("last"),
    )
    totals = spelled.groupBy("key").agg(
        F.max_by("spelling", F.struct("sales", "spelling")).alias("category"),
        F.sum("y").alias("y"), F.sum("xy").alias("xy"), F.min("first").alias("first"), F.max("last").alias("last"),
    ).checkpoint()
    span = totals.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    n = F.col("last") - F.col("first") + 1
    middle = (F.col("first") + F.col("last")) / 2
    # The days are consecutive, so the sum of their squared distances from the middle is known.
    slope = F.when(n > 1, (F.col("xy") - middle * F.col("y")) / (n.cast("double") * (n * n - 1) / 12)).otherwise(0.0)
    ahead = totals.drop("first", "last").crossJoin(F.broadcast(span)).select(
        "category", (F.col("y") / n).alias("mean"), slope.alias("slope"), middle.alias("middle"),
        F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon_days)).alias("day"),
    )
    line = F.col("mean") + F.col("slope") * (F.col("day") - F.col("middle"))
    return ahead.select(
        "category", F.date_from_unix_date("day").alias("forecast_date"),
        F.greatest(F.lit(0.0), line).cast("decimal(38,2)").alias("revenue_forecast"),
    )


def revenue_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Forecast daily revenue per category for the month after the last sale, from the whole sales history.

    Sales dated after the latest landing cannot have happened yet and are left out.
    """
    stage = Stage.open(spark, data_dir)
    landed = stage.versions(RETAIL).agg(F.to_date(F.max("landed_at"))).first()[0]
    happened = R.summary(stage).where(F.col("sale_date") <= F.lit(landed).cast("date"))
    sold = happened.groupBy("category", "sale_date").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    return forecast(sold, horizon_days)

"""Reconciliation and analytics over the typed retail records.

Every job reads the current retail files, types them (see ``records``) and
aggregates with Spark.  Ordered windows only ever run after an aggregate has
reduced their partitions to one row per (key, date) or (key, price), so a hot
customer or product cannot pile its raw records into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.diff import consecutive_pairs, multiset_diff
from ..operators.ranking import global_rank_desc
from ..operators.sketches import approx_distinct, approx_quantiles
from ..sources.stage import Stage
from . import records as R

SALE_COLS = ["sale_id", "customer_id", "product_id", "sale_date", "quantity", "unit_price"]


def sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sale per sale_id: the record from the latest landed file, then larger file_id, then line."""
    s = R.sales(Stage.open(spark, data_dir)).where(F.col("sale_id").isNotNull())
    best = F.max(F.struct("landed_at", "file_id", "line_no", *[F.col(c).alias(f"v_{c}") for c in SALE_COLS[1:]]))
    return s.groupBy("sale_id").agg(best.alias("b")).select(
        "sale_id", *[F.col(f"b.v_{c}").alias(c) for c in SALE_COLS[1:]]
    )


def sale_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """sale_ids whose records disagree: records and distinct records per id."""
    s = R.sales(Stage.open(spark, data_dir)).where(F.col("sale_id").isNotNull())
    # Grouping treats NULL as equal to NULL, so this counts distinct records.
    per_record = s.groupBy(*SALE_COLS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_record.groupBy("sale_id")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose customer or product is missing from the loaded dimensions."""
    stage = Stage.open(spark, data_dir)
    cust = R.customers(stage).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    prod = R.products(stage).where(F.col("product_id").isNotNull()).select("product_id").distinct()
    s = R.sales(stage).select("sale_id", "customer_id", "product_id")
    marked = (
        s.join(cust.withColumn("has_c", F.lit(True)), "customer_id", "left")
        .join(prod.withColumn("has_p", F.lit(True)), "product_id", "left")
    )
    no_c, no_p = F.col("has_c").isNull(), F.col("has_p").isNull()
    missing = F.when(no_c & no_p, "both").when(no_c, "customer").when(no_p, "product")
    return marked.select("sale_id", "customer_id", "product_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product ids defined more than once in the current files."""
    stage = Stage.open(spark, data_dir)
    parts = []
    for dim, df, cols in (
        ("customer", R.customers(stage), ["customer_id", "customer_name", "city"]),
        ("product", R.products(stage), ["product_id", "product_name", "category"]),
    ):
        per_row = df.where(F.col(cols[0]).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_row.groupBy(F.col(cols[0]).alias("id"))
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") >= 2)
            .select(F.lit(dim).alias("dimension"), "id", "copies", "distinct_rows")
        )
    return parts[0].unionByName(parts[1])


def normalize_text(c):
    """Surrounding white space removed (Unicode-aware) and lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def dimension_value_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities and categories written several ways, differing only in case or surrounding spaces."""
    stage = Stage.open(spark, data_dir)
    values = (
        R.customers(stage).select(F.lit("city").alias("attribute"), F.col("city").alias("value"))
        .unionByName(R.products(stage).select(F.lit("category").alias("attribute"), F.col("category").alias("value")))
        .where(F.col("value").isNotNull())
        .withColumn("normalized", normalize_text(F.col("value")))
        .where(F.col("normalized") != "")
    )
    per_value = values.groupBy("attribute", "normalized", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("attribute", "normalized").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("records")
    )


def sales_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sales path that landed again: records kept, added and removed between versions."""
    stage = Stage.open(spark, data_dir)
    versions = R.versions_of(stage, "sales/", current=False)
    pairs = consecutive_pairs(versions.select("file_id", "path", "landed_at"), "path", ["landed_at", "file_id"])
    recs = R.records_of(stage, versions).select("file_id", "record")
    return multiset_diff(recs, pairs.select("path", "from_file_id", "to_file_id"), "record").select(
        "path", "from_file_id", "to_file_id", "kept", "added", "removed"
    )


def _revenue(df: DataFrame) -> F.Column:
    return F.sum("total_amount").cast("decimal(38,2)")


def daily_revenue_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales, quantity and revenue per city and category from the sales summary."""
    v = R.summary(Stage.open(spark, data_dir))
    return v.groupBy("sale_date", "city", "category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("quantity"), _revenue(v).alias("revenue")
    )


def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by category and month, with category subtotals and a grand total."""
    v = R.summary(Stage.open(spark, data_dir)).where(F.col("sale_date").isNotNull())
    v = v.withColumn("month", F.trunc("sale_date", "month"))
    g = v.rollup("category", "month").agg(
        F.count(F.lit(1)).alias("sales"), _revenue(v).alias("revenue"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "category_month").when(F.col("_g") == 1, "category").otherwise("total")
    return g.select(level.alias("level"), "category", "month", "sales", "revenue")


def revenue_cube_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every city and category combination, with totals over either or both."""
    v = R.summary(Stage.open(spark, data_dir))
    g = v.cube("city", "category").agg(
        F.count(F.lit(1)).alias("sales"),
        _revenue(v).alias("revenue"),
        F.grouping("city").alias("gc"),
        F.grouping("category").alias("gk"),
    )
    return g.select(
        "city", "category", (F.col("gc") == 0).alias("grouped_city"), (F.col("gk") == 0).alias("grouped_category"),
        "sales", "revenue",
    )


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k products with the highest revenue in each category."""
    v = R.summary(Stage.open(spark, data_dir))
    rev = v.groupBy("category", "product_name").agg(_revenue(v).alias("revenue")).where(F.col("revenue").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_first())
    return rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "category", "rank", "product_name", "revenue"
    )


def _sales_with_amount(stage: Stage) -> DataFrame:
    return R.sales(stage).withColumn("amount", R.line_total(F.col("quantity"), F.col("unit_price")))


def customer_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer with its rank and its share of all revenue."""
    s = _sales_with_amount(Stage.open(spark, data_dir)).where(F.col("customer_id").isNotNull())
    per = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    ).checkpoint()
    total = per.agg(F.sum("revenue").alias("_total"))
    ranked = global_rank_desc(per, "revenue")
    share = F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
    return ranked.crossJoin(F.broadcast(total)).select("customer_id", "sales", "revenue", "rank", share.alias("share"))


def _day_revenue(stage: Stage) -> DataFrame:
    s = _sales_with_amount(stage).where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    return s.groupBy("customer_id", "sale_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("day_revenue")
    )


def customer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's running revenue over its sale dates."""
    d = _day_revenue(Stage.open(spark, data_dir))
    w = Window.partitionBy("customer_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return d.withColumn("running_revenue", F.sum("day_revenue").over(w).cast("decimal(38,2)"))


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive purchase dates of each customer."""
    d = _day_revenue(Stage.open(spark, data_dir)).select("customer_id", "sale_date")
    w = Window.partitionBy("customer_id").orderBy("sale_date")
    return (
        d.withColumn("prev_date", F.lag("sale_date").over(w))
        .where(F.col("prev_date").isNotNull())
        .withColumn("gap_days", F.datediff("sale_date", "prev_date").cast("int"))
    )


def late_sales(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Sales recorded more than ``days`` days after they happened (landing date in UTC)."""
    s = R.sales(Stage.open(spark, data_dir)).where(F.col("sale_date").isNotNull())
    lag = F.datediff(F.to_date("landed_at"), F.col("sale_date"))
    return s.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > days).select(
        "path", F.col("line_no").cast("int"), "sale_id", "sale_date", "landed_at", "lag_days"
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales priced under half or over double their product's lower median price.

    The median comes from a price histogram per product (one row per distinct
    price), so a best-selling product is reduced map-side before its window.
    """
    s = R.sales(Stage.open(spark, data_dir)).where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    hist = s.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("product_id").orderBy("unit_price")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("product_id")
    cum = hist.withColumn("cum", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(whole))
    median = (
        cum.where(F.col("cum") >= F.floor((F.col("total") + 1) / 2))
        .groupBy("product_id")
        .agg(F.min("unit_price").alias("median_price"))
    )
    out = s.join(median, "product_id")
    cond = (F.col("unit_price") < F.col("median_price") / 2) | (F.col("unit_price") > F.col("median_price") * 2)
    return out.where(cond).select(
        "path", F.col("line_no").cast("int"), "product_id", "unit_price", F.col("median_price").cast("decimal(10,2)")
    )


def approx_distinct_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per sale date (HyperLogLog++)."""
    s = R.sales(Stage.open(spark, data_dir)).where(F.col("sale_date").isNotNull() & F.col("customer_id").isNotNull())
    return s.groupBy("sale_date").agg(approx_distinct("customer_id").alias("customers"))


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of unit price per category."""
    v = R.summary(Stage.open(spark, data_dir)).where(F.col("unit_price").isNotNull())
    g = v.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("unit_price", [0.25, 0.5, 0.75, 0.99]).alias("q")
    )
    return g.select(
        "category", "n", *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )

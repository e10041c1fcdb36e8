"""Jobs over the documents of all stages, whatever their format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import xmltree as X
from ..sources.stage import CATALOG, PEOPLE, Stage
from . import books, people


def flattened(rows: DataFrame, value: str) -> DataFrame:
    """One level of a variant column: an array's elements by ``index``, an object's entries by ``key``, nothing for a scalar.

    Replaces the column by index, key and value; the other columns are repeated.
    """
    kept = [F.col(name) for name in rows.columns if name != value]
    inner = rows.sparkSession.tvf.variant_explode(F.col(value).outer()).toDF("_pos", "_key", "_value")
    index = F.when(F.col("_key").isNull(), F.col("_pos"))
    return rows.lateralJoin(inner).select(*kept, index.alias("index"), F.col("_key").alias("key"), F.col("_value").alias("value"))


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw people files and the contents of the catalogs' roots, flattened by one level as they are.

    A catalog too large for one tree is flattened tree by tree, so its indexes start anew in each.
    """
    stage = Stage.open(spark, data_dir)
    files = people.parsed_files(stage).where(F.col("value").isNotNull()).select(F.lit(PEOPLE).alias("stage"), "path", "value")
    roots = books.documents(stage).select(F.lit(CATALOG).alias("stage"), "path", X.content(F.col("tree")).alias("value"))
    return flattened(files, "value").unionByName(flattened(roots, "value"))

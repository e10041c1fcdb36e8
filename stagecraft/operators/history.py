"""Type-2 history: one row per period in which a key's attributes held.

Records are first reduced to the last one per (key, time) with an aggregate,
so the ordered window afterwards sees at most one row per key and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def type2_history(df: DataFrame, key: str, time: str, tiebreak: list[str], attrs: list[str]) -> DataFrame:
    """Rows (key, attrs..., valid_from, valid_to, is_current).

    A row starts when a key's attributes differ from its previous row
    (NULL equal to NULL); identical records start nothing.
    """
    last = F.max(F.struct(*[F.col(c) for c in tiebreak], *[F.col(a).alias(f"a_{a}") for a in attrs]))
    per_time = df.groupBy(key, time).agg(last.alias("_l")).select(key, time, *[F.col(f"_l.a_{a}").alias(a) for a in attrs])
    w = Window.partitionBy(key).orderBy(time)
    prev = F.lag(F.struct(*attrs)).over(w)
    changes = per_time.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*attrs))
    )
    nxt = F.lead(F.col(time)).over(w)
    return changes.select(
        key, *attrs, F.col(time).alias("valid_from"), nxt.alias("valid_to"), nxt.isNull().alias("is_current")
    )

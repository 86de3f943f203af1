"""Per-user aggregates that feed the statistics tags.

All of them aggregate with map-side partial aggregation, so a user holding a
large share of the rows (a hot member) is combined inside every map task and
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import integer_text


def latest_per_user(df: DataFrame, user: str, time_col: str,
                    out_col: str = "latest") -> DataFrame:
    """Each user's greatest time, read as whole epoch seconds.

    Values compare as numbers, not text; null, empty and non-integer values
    are ignored and the result is null when none is valid.  Users that are
    null are skipped.
    """
    return (df.where(F.col(user).isNotNull())
            .groupBy(user).agg(F.max(integer_text(F.col(time_col))).alias(out_col)))


def count_per_user_value(df: DataFrame, user: str, value: str,
                         count_col: str = "count") -> DataFrame:
    """Rows per user and exact value; a null value is a group of its own."""
    return (df.where(F.col(user).isNotNull())
            .groupBy(user, value).agg(F.count(F.lit(1)).alias(count_col)))


def most_frequent_value(counts: DataFrame, user: str, value: str,
                        count_col: str = "count") -> DataFrame:
    """Each user's value with the highest count.

    Ties go to the smallest value by code point, a null value last.  This is
    a second aggregation over the already-counted rows (a minimum over a
    ``(-count, is null, value)`` struct), not a window: it keeps map-side
    combine and never sorts a whole user group.
    """
    best = F.min(F.struct(
        (-F.col(count_col)).alias("neg"),
        F.col(value).isNull().alias("is_null"),
        F.col(value).alias("v")))
    return (counts.groupBy(user).agg(best.alias("_best"))
            .select(user, F.col("_best.v").alias(value),
                    (-F.col("_best.neg")).alias(count_col)))


def approx_quantiles(df: DataFrame, value: str, qs: tuple[float, ...],
                     accuracy: int = 10_000) -> DataFrame:
    """``(q, <value>)`` rows: approximate quantiles of a numeric column.

    Each answer is one of the column's values whose rank is within
    ``n / accuracy`` of the exact rank.  The sketches merge map-side, so
    only one small summary per task reaches the final aggregation.
    """
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    res = df.agg(F.percentile_approx(F.col(value), qarr, accuracy).alias("_v"))
    return res.select(F.posexplode("_v").alias("_i", value)).select(
        F.element_at(qarr, F.col("_i") + 1).alias("q"), F.col(value))

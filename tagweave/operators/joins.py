"""Label lookups: exact code match and numeric range match.

The label side of every lookup is a tag's children, a handful of catalog
rows.  It is broadcast only after its size is checked; past the bound the
join falls back to a shuffled one on an equality key: the code itself, or for
ranges a bucket of the value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .catalog import match_rules

# Largest label table broadcast to every task: rows and bytes of data.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

ON_UNMATCHED = ("error", "drop")


@dataclass(frozen=True)
class SizeBound:
    """An upper bound on a table's rows and data bytes."""

    rows: int
    bytes: int

    def fits(self, max_rows: int = BROADCAST_MAX_ROWS,
             max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
        return self.rows <= max_rows and self.bytes <= max_bytes


def measure(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> SizeBound:
    """Rows and data bytes of ``df``, reading at most ``max_rows + 1`` rows.

    Text counts its UTF-8 bytes, every other value 8 bytes, every row 16
    bytes of overhead.  A result above ``max_rows`` rows means "more than".
    """
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, StringType)
             else F.lit(8) for f in df.schema.fields]
    per_row = sum(sizes, F.lit(16))
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"),
                                     F.coalesce(F.sum(per_row), F.lit(0)).alias("b")).first()
    return SizeBound(int(row["n"]), int(row["b"]))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES,
                      known: SizeBound | None = None) -> DataFrame:
    """``broadcast(df)`` when it is provably small, else ``df`` unchanged.

    ``known`` is a bound the caller already established (for instance the
    size of the catalog slice the side is derived from); without it the side
    is measured, reading at most ``max_rows + 1`` rows, so the check stays
    cheap even when the side turns out to be large.  Past the bound the join
    is left to the planner's shuffled strategies.
    """
    bound = known if known is not None else measure(df, max_rows)
    if bound.fits(max_rows, max_bytes):
        return F.broadcast(df)
    return df


def match_tag(df: DataFrame, field: str, children: DataFrame, out_col: str,
              key: str = "id", user_col: str = "userId",
              on_unmatched: str = "error", keep: tuple[str, ...] = (),
              rules_bound: SizeBound | None = None) -> DataFrame:
    """Replace a code with its label by exact string match.

    ``children`` are the tag's attribute rows; a repeated code takes the
    label of the highest id.  With ``on_unmatched='drop'`` rows whose code is
    null or has no label give no row; with ``'error'`` such a row fails the
    job when the result is computed.  Columns in ``keep`` are carried along.
    """
    if on_unmatched not in ON_UNMATCHED:
        raise ValueError(f"on_unmatched must be one of {ON_UNMATCHED}, got {on_unmatched!r}")
    rules = bounded_broadcast(match_rules(children).select(
        F.col("rule").alias("_rule"), F.col("name").alias("_label")), known=rules_bound)
    src = df.select(F.col(key).alias(user_col), F.col(field).alias("_code"), *keep)
    if on_unmatched == "drop":
        joined = src.join(rules, F.col("_code") == F.col("_rule"), "inner")
        return joined.select(user_col, *keep, F.col("_label").alias(out_col))
    joined = src.join(rules, F.col("_code") == F.col("_rule"), "left")
    label = F.coalesce(F.col("_label"), F.raise_error(F.concat(
        F.lit(f"no {out_col} label for code "),
        F.coalesce(F.concat(F.lit("'"), F.col("_code"), F.lit("'")), F.lit("null")),
        F.lit(" of user "), F.coalesce(F.col(user_col).cast("string"), F.lit("null")))))
    return joined.select(user_col, *keep, label.alias(out_col))


def ranges_by_value(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each value of the column ``_value`` with each range that holds it, by equality joins.

    A range belongs to the level whose buckets are just wider than itself, so
    it touches at most two of them; a value looks into one bucket of each
    level that occurs, of which there are at most 64.
    """
    length = F.coalesce(F.length(F.bin(F.try_subtract("_end", "_start"))), F.lit(63))
    levelled = ranges.where("_start <= _end").withColumn("_level", length)
    levels = [row[0] for row in levelled.select("_level").distinct().collect()]
    buckets = levelled.withColumn("_bucket", F.explode(F.expr(
        "array_distinct(array(shiftright(_start, _level), shiftright(_end, _level)))")))
    looked_up = (values.withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
                 .withColumn("_bucket", F.expr("shiftright(_value, _level)")))
    return (looked_up.join(buckets, ["_level", "_bucket"])
            .where(F.col("_value").between(F.col("_start"), F.col("_end")))
            .drop("_level", "_bucket", "_start", "_end"))


def label_by_range(df: DataFrame, value: Column, ranges: DataFrame, out_col: str, how: str = "inner",
                   known: SizeBound | None = None) -> DataFrame:
    """``df`` with the label of the range ``start <= value <= end`` in ``out_col``.

    ``ranges`` is ``(name, start, end)``; overlapping ranges give one row
    each.  With ``how='left'`` rows in no range stay, with a null label.  Few
    ranges are broadcast, with no shuffle of ``df``; more are looked up once
    for each distinct value.
    """
    rules = ranges.select(F.col("name").alias(out_col), F.col("start").alias("_start"), F.col("end").alias("_end"))
    bound = known if known is not None else measure(rules)
    if bound.fits():
        inside = (value >= F.col("_start")) & (value <= F.col("_end"))
        return df.join(F.broadcast(rules), inside, how).drop("_start", "_end")
    valued = df.withColumn("_value", value.cast("bigint"))
    labels = ranges_by_value(valued.select("_value").where("_value IS NOT NULL").distinct(), rules)
    return valued.join(labels, "_value", how).drop("_value")


def range_tag(df: DataFrame, value_col: str, ranges: DataFrame, out_col: str,
              key: str, user_col: str = "userId", rules_bound: SizeBound | None = None) -> DataFrame:
    """Label rows whose value lies in a range ``start <= value <= end``.

    A null value or a value in no range gives no row; overlapping ranges
    give one row each.
    """
    src = df.select(F.col(key).alias(user_col), F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    return label_by_range(src, F.col("_v"), ranges, out_col, known=rules_bound).select(user_col, out_col)

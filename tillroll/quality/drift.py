"""Measure distribution drift between stored and new sales, which row-level rules cannot detect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sliced_window import SlicedWindow, running_total
from tillroll.session import status_frame
from tillroll.sources.scratch import materialize

NUMBERS = ("quantity", "discount", "price", "revenue")
TEXTS = ("product_id", "category", "state")


def compute_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    numbers: Sequence[str] = NUMBERS,
    texts: Sequence[str] = TEXTS,
) -> DataFrame:
    """Return each column's exact distribution distance and count of new rows with unseen values.

    The distance ranges from 0 to 1 and is null if either input is empty. Numeric columns use the
    Kolmogorov-Smirnov statistic and must not contain nulls. Text columns use total variation
    distance, with null as its own category. Each input is scanned once; all later steps run on the
    value counts.
    """
    columns = [*numbers, *texts]
    counts = materialize(_value_counts(old_df, new_df, numbers, texts))
    row_counts = (
        counts.filter(F.col("column_name") == columns[0])
        .agg(F.sum("old"), F.sum("new"))
        .first()
    )
    old_count, new_count = (count or 0 for count in row_counts)

    # Scale each relative frequency difference by both row counts to get integers that sum exactly.
    diffs = counts.withColumn(
        "gap",
        _multiply_as_decimal("old", new_count) - _multiply_as_decimal("new", old_count),
    )
    is_numeric = F.col("column_name").isin(list(numbers))
    numeric_diffs = diffs.filter(is_numeric)
    cdf_window = SlicedWindow.over(numeric_diffs, ["column_name"], ["number"])
    diffs = cdf_window.with_columns(
        numeric_diffs, gap=running_total("gap")
    ).unionByName(diffs.filter(~is_numeric))

    metrics_df = diffs.groupBy("column_name").agg(
        F.max(F.abs("gap")).cast("double").alias("widest"),
        F.sum(F.abs("gap")).cast("double").alias("total"),
        F.sum(F.when(F.col("old") == 0, F.col("new"))).alias("unseen"),
    )
    distance = F.when(is_numeric, F.col("widest")).otherwise(F.col("total") / 2)
    columns_df = status_frame(old_df.sparkSession, zip(columns), "column_name string")
    return columns_df.join(metrics_df, "column_name", "left").select(
        "column_name",
        F.lit(old_count).cast("bigint").alias("old_sales"),
        F.lit(new_count).cast("bigint").alias("new_sales"),
        F.try_divide(distance, F.lit(float(old_count * new_count))).alias("distance"),
        F.coalesce("unseen", F.lit(0)).alias("unseen_sales"),
    )


def _value_counts(
    old_df: DataFrame, new_df: DataFrame, numbers: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    """Count the old and new rows for each distinct value of each numeric or text column."""

    def build_value_struct(name: str) -> Column:
        number, text = (
            (F.col(name), F.lit(None))
            if name in numbers
            else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            number.cast("double").alias("number"),
            text.cast("string").alias("text"),
        )

    def unpivot_columns(df: DataFrame, is_new: bool) -> DataFrame:
        unpivot_expr = F.inline(F.array(*map(build_value_struct, [*numbers, *texts])))
        return df.select(unpivot_expr, F.lit(is_new).alias("is_new"))

    by_value = (
        unpivot_columns(old_df, False)
        .union(unpivot_columns(new_df, True))
        .groupBy("column_name", "number", "text")
    )
    is_new = F.col("is_new")
    return by_value.agg(
        F.count_if(~is_new).alias("old"), F.count_if(is_new).alias("new")
    )


def _multiply_as_decimal(column: str, multiplier: int) -> Column:
    return F.col(column).cast("decimal(18,0)") * F.lit(multiplier).cast("decimal(18,0)")

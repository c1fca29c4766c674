"""The relationship between thumbnail sentiment and views, overall and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaperf.functions.labels import sentiment_group
from mediaperf.functions.times import iso_month
from mediaperf.operators.documents import filter_valid_views, view_statistics

COMPARISONS = (("high", "low"), ("high", "neutral"), ("neutral", "low"))


def compare_sentiment_groups(documents: DataFrame) -> DataFrame:
    """Run Welch's t-test on views for each pair of sentiment groups (high, neutral, low) in one aggregation."""

    def build_group_stats(group: str) -> Column:
        views = F.when(F.col("group") == group, F.col("views"))
        return F.struct(
            F.lit(group).alias("group"),
            F.count(views).alias("n"),
            F.avg(views).alias("mean"),
            F.var_samp(views).alias("var"),
        )

    pairs = F.array(
        *(
            F.struct(build_group_stats(a).alias("a"), build_group_stats(b).alias("b"))
            for a, b in COMPARISONS
        )
    )
    a, b = F.col("a"), F.col("b")
    squared_se_a = F.try_divide(a["var"], a["n"])
    squared_se_b = F.try_divide(b["var"], b["n"])
    dof_denominator = F.try_divide(squared_se_a**2, a["n"] - 1) + F.try_divide(
        squared_se_b**2, b["n"] - 1
    )
    return (
        filter_valid_views(documents)
        .select("views", sentiment_group("analysis.labels").alias("group"))
        .agg(pairs.alias("pairs"))
        .select(F.inline("pairs"))
        .select(
            *(
                F.col(side)[name].alias(f"{name}_{side}")
                for name in ("group", "n", "mean", "var")
                for side in "ab"
            ),
            F.try_divide(
                a["mean"] - b["mean"], F.sqrt(squared_se_a + squared_se_b)
            ).alias("t_value"),
            F.try_divide((squared_se_a + squared_se_b) ** 2, dof_denominator).alias(
                "dof"
            ),
        )
    )


def compute_monthly_trend(documents: DataFrame) -> DataFrame:
    """Compute each sentiment group's share and mean views by publication month; unparseable dates share a bucket."""
    month = iso_month(F.col("snippet.publishedAt")).alias("publish_month")
    return (
        filter_valid_views(documents)
        .groupBy(month, sentiment_group("analysis.labels").alias("sentiment_group"))
        .agg(*view_statistics())
        .withColumn(
            "month_share",
            F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy("publish_month")),
        )
        .select(
            "publish_month", "sentiment_group", "n_docs", "month_share", "mean_views"
        )
    )

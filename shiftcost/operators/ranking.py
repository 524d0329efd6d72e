"""Exact ranks, medians and quantiles within groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.operators.joins import join_lookup

# A band is about 0.02% wide, which gives 10,000 bands for each power of ten.
_BANDS_PER_LOG_UNIT = 4343


def compute_rank_stats(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``below`` each distinct value in a group, its ``ties`` and the ``total``.

    Values are bucketed into narrow log-scale bands and sorted within each band. The per-group
    window only processes the band counts, which stay few regardless of the number of rows.
    """
    band = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
    )
    counts = (
        df.groupBy(*group, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("band", band)
    )
    group_window = Window.partitionBy(*group)
    band_offsets = (
        counts.groupBy(*group, "band")
        .agg(F.sum("ties").alias("size"))
        .select(
            *group,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    band_running_count = F.sum("ties").over(
        Window.partitionBy(*group, "band").orderBy(value_col)
    )
    num_below = F.col("before") + band_running_count - F.col("ties")
    return counts.join(band_offsets, [*group, "band"]).select(
        *group, value_col, num_below.alias("below"), "ties", "total"
    )


def compute_medians(
    rank_stats: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's ``median``, averaging the two middle values if the count is even."""
    half = F.col("total") / 2
    middle = rank_stats.filter(
        (F.col("below") <= half) & (F.col("below") + F.col("ties") >= half)
    )
    return middle.groupBy(*group).agg(F.avg(value_col).alias("median"))


def with_descending_rank(
    df: DataFrame,
    rank_stats: DataFrame,
    group: Sequence[str],
    value_col: str,
    row_key: str,
) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the group with a higher value."""
    rank = F.col("total") - F.col("below") - F.col("ties") + 1
    ranks = rank_stats.select(*group, value_col, rank.alias("rank"))
    return join_lookup(df, ranks, [*group, value_col], spread_by=[row_key])


def build_histogram_with_quantiles(
    df: DataFrame, group: Sequence[str], seconds_col: str, **probabilities: float
) -> DataFrame:
    """Return the ``count`` of each distinct value in a group, along with the group's quantiles.

    A quantile is the lowest value whose cumulative fraction reaches the given probability. Intended
    for whole seconds within a day, which bounds the histogram size even for the largest group.
    """
    window = Window.partitionBy(*group)
    cdf = F.sum("count").over(window.orderBy(seconds_col)) / F.sum("count").over(window)
    quantiles = {
        name: F.min(
            F.when(F.col("share_up_to") >= probability, F.col(seconds_col))
        ).over(window)
        for name, probability in probabilities.items()
    }
    histogram = df.groupBy(*group, seconds_col).count().withColumn("share_up_to", cdf)
    return histogram.withColumns(quantiles).drop("share_up_to")

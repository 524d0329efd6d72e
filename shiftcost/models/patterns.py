"""Cluster employees into shift patterns, such as office, night or part-time, using only punches."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcost.functions.punches import HOUR, clock_angle
from shiftcost.operators.shifts import get_complete_shifts
from shiftcost.schemas import BIGINT, DOUBLE, INT, columns
from shiftcost.sources.scratch import Scratch
from shiftcost.sources.stored import StoredTable

# Scales duration so that equal differences in duration and start time have about the same weight.
LENGTH_UNIT_SECS = 4 * HOUR

_PROFILE_SCHEMA = columns(start_cos=DOUBLE, start_sin=DOUBLE, length_units=DOUBLE)
_MEMBERS_SCHEMA = columns(columns(employee_id=BIGINT), _PROFILE_SCHEMA, cluster_id=INT)
_CENTRES_SCHEMA = columns(
    columns(cluster_id=INT, size=BIGINT),
    _PROFILE_SCHEMA,
    start_hour=DOUBLE,
    hours=DOUBLE,
)


def employee_profiles(timesheets: DataFrame) -> DataFrame:
    """Compute each employee's mean shift duration and mean cyclically encoded start time."""
    angle = clock_angle(F.col("start_secs"))
    return (
        get_complete_shifts(timesheets.filter(F.col("employee_id").isNotNull()))
        .groupBy("employee_id")
        .agg(
            F.avg(F.cos(angle)).alias("start_cos"),
            F.avg(F.sin(angle)).alias("start_sin"),
            (F.avg("measured_secs") / LENGTH_UNIT_SECS).alias("length_units"),
        )
    )


class ShiftPatterns:
    """Stores each employee's cluster assignment and each cluster's centroid and size."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.members = StoredTable(spark, root, "pattern_members", _MEMBERS_SCHEMA)
        self.centres = StoredTable(spark, root, "pattern_centres", _CENTRES_SCHEMA)

    def rebuild(self, timesheets: DataFrame, clusters: int, seed: int = 0) -> None:
        """Cluster the employee profiles with k-means and overwrite both tables."""
        with Scratch(self.spark) as scratch:
            profiles = scratch.keep(employee_profiles(timesheets))
            self.members.overwrite(_cluster_profiles(profiles, clusters, seed))
        start_hour = F.pmod(
            F.atan2("start_sin", "start_cos") / math.tau * 24, F.lit(24.0)
        )
        hours = F.col("length_units") * LENGTH_UNIT_SECS / HOUR
        self.centres.overwrite(
            self.members.read()
            .groupBy("cluster_id")
            .agg(
                F.count("*").alias("size"),
                *(F.avg(name).alias(name) for name in _PROFILE_SCHEMA.names)
            )
            .withColumns({"start_hour": start_hour, "hours": hours})
        )


def _cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*_PROFILE_SCHEMA.names))
    )
    model = KMeans(k=clusters, seed=seed, tol=1e-3, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df)

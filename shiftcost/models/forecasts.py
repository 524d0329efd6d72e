"""Per-branch forecasts of daily hours and month-end hourly rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import month_of
from shiftcost.functions.rounding import clamp, hourly_rate, sum_hours
from shiftcost.operators.facts import condensed_daily_fact
from shiftcost.operators.joins import join_calendar
from shiftcost.operators.rates import filter_non_null_branch, build_monthly_roster
from shiftcost.operators.shifts import filter_non_null_date
from shiftcost.periods import DateRange, add_days, build_date_predicate
from shiftcost.sources.scratch import materialize

# A branch's weekly seasonality changes slowly, while its level moves with every headcount change.
HALF_LIFE_DAYS = {"pattern": 42, "level": 10}
BASELINE_DAYS = 28

# Cap on the absolute log error of a month's projection.
_MAX_ERROR = 0.25
# Prior weight, in months, for shrinking a branch's mean error toward the company mean.
_PRIOR_MONTHS = 12


def daily_hours(fact: DataFrame) -> DataFrame:
    """Return total ``hours`` per branch and date, for dates on which the branch has a shift."""
    hours = F.zeroifnull(sum_hours()).alias("hours")
    return (
        filter_non_null_branch(filter_non_null_date(fact))
        .groupBy("branch_id", "date")
        .agg(hours)
    )


def forecast_hours(history: DataFrame, horizon: DateRange) -> DataFrame:
    """Forecast branch hours over ``horizon`` by scaling the weekday pattern to the recent level.

    Both are exponentially weighted means of the :func:`daily_hours` before the horizon. Dates with
    no hours company-wide, such as holidays and time clock outages, are excluded.
    """
    train_df = history.filter(F.col("date") < horizon.first)
    weekday = F.weekday("date").alias("weekday")
    age_days = F.datediff(F.lit(horizon.first), "date")
    weights = {
        name: F.pow(0.5, age_days / half_life)
        for name, half_life in HALF_LIFE_DAYS.items()
    }
    weekday_weights = (
        train_df.filter(F.col("hours") > 0)
        .select("date")
        .distinct()
        .groupBy(weekday)
        .agg(
            *(F.sum(weight).alias(f"{name}_weight") for name, weight in weights.items())
        )
    )
    weighted_hours = train_df.groupBy("branch_id", weekday).agg(
        *(
            F.sum(weight * F.col("hours")).alias(name)
            for name, weight in weights.items()
        )
    )
    branch_window = Window.partitionBy("branch_id")
    scale = F.try_divide(
        F.sum("level").over(branch_window), F.sum("pattern").over(branch_window)
    )
    hours_by_weekday = F.map_from_entries(
        F.collect_list(F.struct("weekday", "expected"))
    )
    return (
        join_calendar(weighted_hours, weekday_weights, "weekday", "left")
        .withColumns({name: F.try_divide(name, f"{name}_weight") for name in weights})
        .withColumn("expected", F.col("pattern") * scale)
        .groupBy("branch_id")
        .agg(hours_by_weekday.alias("week"))
        .withColumn(
            "date", F.explode(F.sequence(F.lit(horizon.first), F.lit(horizon.last)))
        )
        .withColumn(
            "forecast_hours", F.round(F.zeroifnull(F.col("week")[F.weekday("date")]), 2)
        )
        .drop("week")
    )


def backtest_hours(fact: DataFrame, horizon: DateRange) -> DataFrame:
    """Compare the forecast with actual hours and a flat baseline, the trailing four-week mean."""
    history = materialize(daily_hours(fact))
    baseline_range = DateRange(
        add_days(horizon.first, -BASELINE_DAYS), add_days(horizon.first, -1)
    )
    baselines = (
        history.filter(build_date_predicate("date", baseline_range))
        .groupBy("branch_id")
        .agg((sum_hours("hours") / BASELINE_DAYS).alias("baseline"))
    )
    return (
        forecast_hours(history, horizon)
        .join(baselines, "branch_id", "left")
        .join(history, ["branch_id", "date"], "left")
        .select(
            "branch_id",
            "date",
            F.zeroifnull("hours").alias("actual_hours"),
            F.zeroifnull("baseline").alias("baseline_hours"),
            "forecast_hours",
        )
    )


def forecast_month_end_rates(
    timesheets: DataFrame, employee_export: DataFrame, run_date: date
) -> DataFrame:
    """Return each branch's month-to-date rate with its predicted and actual month-end rates.

    Early in a month, the rate includes nearly all of the payroll but few of the hours. It is first
    scaled by the fraction of the month's work typically completed so far. That projection is then
    bias-corrected using company-wide and per-branch errors from earlier months.
    """
    yesterday = add_days(run_date, -1)
    current_month = yesterday.replace(day=1)
    fact = condensed_daily_fact(timesheets, employee_export)
    elapsed_shares = _expected_elapsed_share(
        timesheets.filter(F.col("date") < run_date), yesterday.day
    )
    monthly_rates = materialize(
        join_calendar(
            _early_and_final_rates(fact, yesterday.day), elapsed_shares, "month_start"
        )
        .dropna(subset="mtd_rate")
        .withColumn("projected", F.col("mtd_rate") * F.col("share_done"))
    )

    log_error = clamp(
        F.log(F.try_divide("final_rate", "projected")), -_MAX_ERROR, _MAX_ERROR
    )
    past_errors = monthly_rates.filter(F.col("month_start") < current_month).withColumn(
        "miss", log_error
    )
    company_bias = F.zeroifnull(past_errors.agg(F.avg("miss")).scalar())
    branch_errors = past_errors.groupBy("branch_id").agg(
        F.sum("miss").alias("missed"), F.count("miss").alias("months")
    )
    correction = (F.zeroifnull("missed") + company_bias * _PRIOR_MONTHS) / (
        F.zeroifnull("months") + _PRIOR_MONTHS
    )
    corrected_rate = F.greatest(F.col("projected") * F.exp(correction), F.lit(0))
    predicted_rate = F.round(corrected_rate, 2).alias("predicted_rate")
    return (
        monthly_rates.filter(F.col("month_start") == current_month)
        .join(branch_errors, "branch_id", "left")
        .select("branch_id", "mtd_rate", "final_rate", predicted_rate)
    )


def _early_and_final_rates(fact: DataFrame, through_day: int) -> DataFrame:
    """Compute the month-to-date rate at ``through_day`` and the final rate per branch and month."""
    is_mtd = F.dayofmonth("date") <= through_day
    roster = build_monthly_roster(
        filter_non_null_branch(fact),
        early_pay=F.max(F.when(is_mtd, F.col("monthly_salary"))),
        early_hours=sum_hours(F.when(is_mtd, F.col("work_hours"))),
    )
    return roster.groupBy("branch_id", "month_start").agg(
        hourly_rate(F.zeroifnull(F.sum("early_pay")), sum_hours("early_hours")).alias(
            "mtd_rate"
        ),
        hourly_rate(F.zeroifnull(F.sum("monthly_salary")), sum_hours()).alias(
            "final_rate"
        ),
    )


def _expected_elapsed_share(timesheets: DataFrame, through_day: int) -> DataFrame:
    """Estimate the fraction of each month's shifts worked by ``through_day`` from weekday means."""
    daily_counts = filter_non_null_date(timesheets).groupBy("date").count()
    weekday_means = daily_counts.groupBy(F.weekday("date").alias("weekday")).agg(
        F.avg("count").alias("usual")
    )
    date_spine = (
        daily_counts.select(month_of("date").alias("month_start"))
        .distinct()
        .withColumn(
            "date", F.explode(F.sequence("month_start", F.last_day("month_start")))
        )
        .withColumn("weekday", F.weekday("date"))
    )
    elapsed_shifts = F.sum(F.when(F.dayofmonth("date") <= through_day, F.col("usual")))
    return (
        join_calendar(date_spine, weekday_means, "weekday")
        .groupBy("month_start")
        .agg((elapsed_shifts / F.sum("usual")).alias("share_done"))
    )

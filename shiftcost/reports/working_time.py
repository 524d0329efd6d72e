"""Working time reports: overlaps, night work, staffing, overtime, rest, streaks and absences.

The data is skewed: a shared badge or the head office can account for a third of all shifts. Every
window function here therefore runs after an aggregation that limits the rows per key to the number
of days or seconds in its period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcost.functions.dates import (
    timestamp_at_second,
    date_sequence,
    from_clock_seconds,
    month_of,
    to_clock_seconds,
    week_of,
)
from shiftcost.functions.punches import DAY, HOUR, MINUTE
from shiftcost.functions.rounding import clamp, hundredths, sum_hours
from shiftcost.operators.joins import join_calendar, join_lookup
from shiftcost.operators.rates import (
    filter_non_null_branch,
    format_year_month,
    build_roster,
)
from shiftcost.operators.shifts import (
    filter_non_null_employee_and_date,
    get_branch_employees,
    get_branch_shifts,
    get_complete_shifts,
    filter_non_null_date,
    deduplicate_shifts,
    split_at_midnight,
    with_branch,
)
from shiftcost.operators.spreading import (
    aggregate_with_skew_handling,
    repartition_by_keys,
)
from shiftcost.operators.versions import get_latest_timesheets

NIGHT_ENDS, NIGHT_BEGINS = 6 * HOUR, 22 * HOUR
QUANTILES = {"p10_secs": 0.1, "p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}

_BRANCH_DAY = ("branch_id", "calendar_date")


def _shift_start() -> Column:
    return to_clock_seconds(F.col("date"), F.col("start_secs"))


def _shift_end() -> Column:
    return _shift_start() + F.col("measured_secs")


def _seconds_within(start_secs: int, end_secs: int) -> Column:
    """Return the overlap in seconds between a single-day shift segment and a time-of-day range."""
    overlap = F.least("to_secs", F.lit(end_secs)) - F.greatest(
        "from_secs", F.lit(start_secs)
    )
    return F.greatest(overlap, F.lit(0))


def merge_overlapping_shifts(
    timesheets: DataFrame, sample_from: DataFrame | None = None, **periods: Column
) -> DataFrame:
    """Merge each employee's overlapping or adjacent shifts into blocks, including across dates.

    Args:
        sample_from: The source table of ``timesheets``, to sample instead if it is cheaper to read.
        periods: Grouping expressions derived from the work date, such as its month. Shifts in
            different periods are never merged.
    """
    keys = ["employee_id", *periods]
    shifts = deduplicate_shifts(timesheets, sample_from).filter(
        F.col("measured_secs") > 0
    )
    # Shifts that contain the same instant belong to the same block. Pre-aggregating on a shift's
    # first hour boundary (or minute, or second) reduces a shared badge to a few rows per day
    # without a sort.
    start, end = _shift_start(), _shift_end()
    boundaries = (start + F.pmod(-start, F.lit(unit)) for unit in (HOUR, MINUTE))
    anchor = F.coalesce(
        *(F.when(boundary <= end, boundary) for boundary in boundaries), start
    )
    shifts = repartition_by_keys(
        shifts.withColumns({**periods, "instant": anchor}), *keys, "instant"
    )
    intervals = shifts.groupBy(*keys, "instant").agg(
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        F.count("*").alias("shifts"),
        F.sum("measured_secs").alias("gross_secs"),
    )
    window = Window.partitionBy(*keys).orderBy("start", "instant")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_keys(intervals, *keys)
        .withColumn("opens_block", F.col("start") > max_previous_end)
        .withColumn("block", F.count_if("opens_block").over(window))
        .groupBy(*keys, "block")
        .agg(
            from_clock_seconds(F.min("start")).alias("block_start"),
            from_clock_seconds(F.max("end")).alias("block_end"),
            F.sum("shifts").alias("shifts"),
            F.sum("gross_secs").alias("gross_secs"),
            (F.max("end") - F.min("start")).alias("net_secs"),
        )
        .drop("block")
    )


def compute_calendar_day_hours(
    timesheets: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute total, carried-over and night seconds worked per branch and calendar day."""
    worked_secs = F.col("to_secs") - F.col("from_secs")
    carried_secs = F.when(
        F.col("calendar_date") > F.col("date"), worked_secs
    ).otherwise(0)
    night_secs = _seconds_within(0, NIGHT_ENDS) + _seconds_within(NIGHT_BEGINS, DAY)
    return (
        split_at_midnight(get_branch_shifts(timesheets, employees))
        .groupBy("branch_id", "calendar_date")
        .agg(
            F.sum(worked_secs).alias("worked_secs"),
            F.sum(carried_secs).alias("carried_secs"),
            F.sum(night_secs).alias("night_secs"),
        )
    )


def compute_hourly_staffing(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute seconds worked and distinct employees per branch, weekday and hour of the day.

    The 24 hourly totals are aggregated as columns per employee and weekday before being exploded
    into rows. One row per shift and hour would put nine times as many rows in the main shuffle.
    """
    hourly_sums = F.array(
        *(F.sum(_seconds_within(sec, sec + HOUR)) for sec in range(0, DAY, HOUR))
    )
    branch_total = F.sum("worked_secs").over(Window.partitionBy("branch_id"))
    segments = split_at_midnight(get_branch_shifts(timesheets, employees))
    segments = segments.withColumn("weekday", F.weekday("calendar_date") + 1)
    keys = ["branch_id", "weekday", "employee_id"]

    def sum_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(hourly_sums.alias("by_hour"))

    return (
        aggregate_with_skew_handling(
            segments, keys, sum_by_hour, sample_from=timesheets
        )
        .select(
            "branch_id", "weekday", F.posexplode("by_hour").alias("hour_of_day", "secs")
        )
        .filter(F.col("secs") > 0)
        .groupBy("branch_id", "weekday", "hour_of_day")
        .agg(F.sum("secs").alias("worked_secs"), F.count("*").alias("employee_count"))
        .withColumn("share", F.col("worked_secs") / branch_total)
    )


def _compute_staffing_levels(segments: DataFrame) -> DataFrame:
    """Count active segments (``running``) per branch and day at each start or end ``second``."""
    events = F.array(
        F.struct(F.col("from_secs").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("to_secs").alias("second"), F.lit(-1).alias("change")),
    )
    window = Window.partitionBy(*_BRANCH_DAY).orderBy("second")
    changes = (
        repartition_by_keys(
            segments.select(*_BRANCH_DAY, F.inline(events)), *_BRANCH_DAY, "second"
        )
        .groupBy(*_BRANCH_DAY, "second")
        .agg(F.sum("change").alias("change"))
    )
    return repartition_by_keys(changes, *_BRANCH_DAY).withColumns(
        {
            "running": F.sum("change").over(window),
            "lasts_secs": F.lead("second").over(window) - F.col("second"),
        }
    )


def compute_daily_peak_staffing(
    timesheets: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute peak concurrent shifts per branch and day, and when the peak was first reached."""
    return (
        _compute_staffing_levels(
            split_at_midnight(get_branch_shifts(timesheets, employees))
        )
        .groupBy(*_BRANCH_DAY)
        .agg(F.min(F.struct(-F.col("running"), "second", "running")).alias("peak"))
        .select(
            *_BRANCH_DAY,
            F.col("peak.running").alias("peak_shifts"),
            timestamp_at_second(F.col("calendar_date"), F.col("peak.second")).alias(
                "peak_at"
            ),
        )
    )


def _compute_daily_presence(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each employee's on-site intervals per calendar day from the latest timesheets."""
    blocks = merge_overlapping_shifts(
        get_latest_timesheets(timesheets), sample_from=timesheets
    )
    branch_lookup = get_branch_employees(employees)
    start = F.col("block_start")
    end = F.col("block_end")

    def to_second_of_day(ts: Column) -> Column:
        day_offset = F.datediff(ts.cast("date"), "calendar_date").cast("bigint")
        secs_since_midnight = F.hour(ts) * HOUR + F.minute(ts) * MINUTE + F.second(ts)
        return clamp(day_offset * DAY + secs_since_midnight, 0, DAY)

    return (
        join_lookup(
            blocks,
            branch_lookup,
            ["employee_id"],
            spread_by=["block_start"],
            sample_from=timesheets,
        )
        .withColumn(
            "calendar_date",
            F.explode(date_sequence(start.cast("date"), end.cast("date"))),
        )
        .withColumns(
            {"from_secs": to_second_of_day(start), "to_secs": to_second_of_day(end)}
        )
        .filter(F.col("from_secs") < F.col("to_secs"))
    )


def compute_daily_coverage(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute staffed time, single-employee time and coverage gaps per branch and day."""
    staff = F.col("running")
    conditions = {
        "staffed_secs": staff > 0,
        "lone_secs": staff == 1,
        "gap_secs": staff == 0,
    }
    duration_aggs = (
        F.zeroifnull(F.sum(F.when(condition, F.col("lasts_secs")))).alias(name)
        for name, condition in conditions.items()
    )
    day = F.col("calendar_date")
    return (
        _compute_staffing_levels(_compute_daily_presence(timesheets, employees))
        .groupBy(*_BRANCH_DAY)
        .agg(
            timestamp_at_second(day, F.min("second")).alias("opened_at"),
            timestamp_at_second(day, F.max("second")).alias("closed_at"),
            *duration_aggs,
        )
    )


def weekly_overtime(fact: DataFrame, limit_hours: float) -> DataFrame:
    """Count employees over the hours limit and sum their overtime per week and branch."""
    roster = build_roster(
        filter_non_null_branch(filter_non_null_date(fact)),
        week_of("date").alias("week_start"),
    )
    hours = F.zeroifnull("work_hours")
    return roster.groupBy("week_start", "branch_id").agg(
        F.count("*").alias("employee_count"),
        F.count_if(hours > limit_hours).alias("employees_over"),
        sum_hours(hours).alias("work_hours"),
        sum_hours(F.greatest(hours - limit_hours, F.lit(0))).alias("overtime_hours"),
    )


def sustained_long_weeks(fact: DataFrame, weeks: int, limit_hours: float) -> DataFrame:
    """Find worked weeks where an employee's rolling mean hours over ``weeks`` exceed the limit."""
    week = F.unix_date("week_start")
    window = (
        Window.partitionBy("employee_id")
        .orderBy(week)
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    rolling_hundredths = F.sum(hundredths(F.col("work_hours"))).over(window)
    return (
        build_roster(filter_non_null_date(fact), week_of("date").alias("week_start"))
        .select(
            "employee_id",
            "week_start",
            "branch_id",
            F.count("*").over(window).alias("weeks_worked"),
            (rolling_hundredths / (100 * weeks)).alias("mean_weekly_hours"),
        )
        .filter(F.col("mean_weekly_hours") > limit_hours)
    )


def find_short_rest_periods(timesheets: DataFrame, minimum_hours: float) -> DataFrame:
    """Find workdays with less than ``minimum_hours`` of rest since the employee's previous one."""
    window = Window.partitionBy("employee_id").orderBy("date")
    return (
        get_complete_shifts(filter_non_null_employee_and_date(timesheets))
        .filter(F.col("measured_secs") > 0)
        .groupBy("employee_id", "date")
        .agg(F.min(_shift_start()).alias("start"), F.max(_shift_end()).alias("end"))
        .select(
            "employee_id",
            "date",
            F.lag("date").over(window).alias("previous_date"),
            (F.col("start") - F.lag("end").over(window)).alias("rest_secs"),
        )
        .filter(F.col("rest_secs") < minimum_hours * HOUR)
    )


def find_work_streaks(timesheets: DataFrame, minimum_days: int) -> DataFrame:
    """Find streaks of at least ``minimum_days`` consecutive workdays and days off after each."""
    window = Window.partitionBy("employee_id").orderBy("date")
    return (
        filter_non_null_employee_and_date(timesheets)
        .select("employee_id", "date")
        .distinct()
        .withColumns(
            {
                "streak": F.unix_date("date") - F.row_number().over(window),
                "days_off": F.datediff(F.lead("date").over(window), "date") - 1,
            }
        )
        .groupBy("employee_id", "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
            F.max_by("days_off", "date").alias("days_off_after"),
        )
        .filter(F.col("streak_days") >= minimum_days)
        .drop("streak")
    )


def summarize_absences(timesheets: DataFrame) -> DataFrame:
    """Compute each employee's absent days and Bradford factor between their first and last shift.

    There is no work schedule, so employees are expected on the weekdays they work more than half
    the time, excluding dates on which nobody works. An absence spell lasts until the next shift.
    The Bradford factor is spells squared times absent days, which weights frequent short absences
    more heavily than a single long one.
    """
    next_shift = F.lead("last_shift").over(
        Window.partitionBy("employee_id").orderBy("last_shift")
    )
    range_end = F.coalesce(F.date_sub(next_shift, 1), "last_shift")
    employee_days = (
        filter_non_null_employee_and_date(timesheets)
        .select("employee_id", F.col("date").alias("last_shift"))
        .distinct()
        .withColumn("dates", F.sequence("last_shift", range_end))
        .select("employee_id", "last_shift", F.explode("dates").alias("date"))
    )
    is_absent = F.col("date") > F.col("last_shift")
    weekday_window = Window.partitionBy("employee_id", F.weekday("date"))
    return (
        join_calendar(
            employee_days, timesheets.select("date").distinct(), "date", "left_semi"
        )
        .withColumn(
            "is_expected", F.avg(is_absent.cast("int")).over(weekday_window) < 0.5
        )
        .filter("is_expected")
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("expected_days"),
            F.count_if(is_absent).alias("absent_days"),
            F.count_distinct(F.when(is_absent, F.col("last_shift"))).alias("spells"),
        )
        .withColumn(
            "bradford_factor", F.col("spells") * F.col("spells") * F.col("absent_days")
        )
    )


def estimate_duration_quantiles(
    timesheets: DataFrame, employees: DataFrame, accuracy: int
) -> DataFrame:
    """Estimate quantiles of measured shift duration per month and branch using mergeable sketches.

    Each estimate is an observed duration with a rank error of at most ``shifts / accuracy``.
    """
    estimates = F.percentile_approx("measured_secs", list(QUANTILES.values()), accuracy)
    return format_year_month(
        with_branch(get_complete_shifts(filter_non_null_date(timesheets)), employees)
        .groupBy(month_of("date").alias("month_start"), "branch_id")
        .agg(F.count("*").alias("shifts"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )

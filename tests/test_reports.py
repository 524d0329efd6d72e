"""Tests for report and audit behaviour beyond matching their SQL definitions."""

import numpy as np
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.audits.clock_feed import corrections, find_fault_days
from shiftcost.audits.imputation import estimate_rate_intervals
from shiftcost.audits.vintages import compute_rate_vintages
from shiftcost.operators.facts import full_fact
from shiftcost.operators.rates import monthly_report
from shiftcost.operators.shifts import get_complete_shifts
from shiftcost.periods import DateRange, received_before
from shiftcost.reports import bridges, cost, timekeeping, working_time
from shiftcost.sources.tables import InputTables
from tests.support import row_multiset, create_dataframe


def test_payroll_bridge_balances_and_reconciles_with_monthly_report(
    spark, awkward_data
):
    tables = InputTables(spark, awkward_data)
    key_cols = ["year_month", "branch_id"]
    bridge_pdf = (
        bridges.build_branch_payroll_bridge(tables.timesheets, tables.employees)
        .toPandas()
        .set_index(key_cols)
    )
    assert bridge_pdf.eval(
        "opening + hired + returned - resigned - idle == closing"
    ).all()
    report_pdf = (
        monthly_report(full_fact(tables.timesheets, tables.employees))
        .toPandas()
        .set_index(key_cols)
    )
    payroll = report_pdf.salary.fillna(0)
    assert not bridge_pdf.opening["2019-08"].sub(payroll["2019-07"], fill_value=0).any()
    assert not bridge_pdf.closing.sub(
        payroll.drop("2019-07", level=0), fill_value=0
    ).any()


def test_moving_hours_to_higher_rate_branch_has_only_mix_effect(spark):
    employees_df = create_dataframe(
        spark, schemas.EMPLOYEES, [(1, 10, 80), (2, 10, 80), (3, 20, 320), (4, 20, 320)]
    )
    employee_ids_by_day = {"2020-01-15": (1, 2, 3), "2020-02-15": (1, 3, 4)}
    rows = [
        (0, id_, day, "9:0:0", "17:0:0")
        for day, ids in employee_ids_by_day.items()
        for id_ in ids
    ]
    fact_df = full_fact(create_dataframe(spark, schemas.TIMESHEETS, rows), employees_df)
    (bridge_row,) = bridges.build_company_rate_bridge(fact_df).collect()
    assert bridge_row.year_month == "2020-02"
    np.testing.assert_allclose(bridge_row[1:], [30, 20, 0, 10, 0], atol=1e-9)


def test_coverage_distinguishes_lone_work_from_gaps_across_midnight(spark, example):
    shifts = [
        (0, 1, "2020-02-03", "08:00:00", "12:00:00"),
        (1, 2, "2020-02-03", "11:00:00", "13:00:00"),
        (2, 1, "2020-02-03", "23:00:00", "02:00:00"),
    ]
    coverage_df = working_time.compute_daily_coverage(
        create_dataframe(spark, schemas.TIMESHEETS, shifts), example.employees
    )
    assert sorted(row_multiset(coverage_df.drop("branch_id", "calendar_date"))) == [
        ("2020-02-03 08:00:00", "2020-02-04 00:00:00", 6 * 3600, 5 * 3600, 10 * 3600),
        ("2020-02-04 00:00:00", "2020-02-04 02:00:00", 2 * 3600, 2 * 3600, 0),
    ]


def test_weekends_and_holidays_do_not_count_as_absences_or_split_spells(spark):
    open_days = [
        day for day in DateRange.parse("2020-03-02", "2020-03-27") if day.day != 11
    ]
    absent_days = {6, 9, 19}  # A Friday, the following Monday, and a Thursday
    rows = [(0, 1, day) for day in open_days]
    rows += [
        (0, 2, day)
        for day in open_days
        if day.weekday() < 5 and day.day not in absent_days
    ]
    absences_df = working_time.summarize_absences(
        create_dataframe(spark, schemas.TIMESHEETS, rows)
    )
    assert sorted(row_multiset(absences_df)) == [(1, 25, 0, 0, 0), (2, 19, 3, 2, 12)]


def test_fault_detection_flags_missing_punch_spike_but_not_high_baseline(
    spark, example
):
    def make_checkout(employee_id: int, day: int, shift_index: int) -> str | None:
        is_missing = (
            shift_index % 2
            if employee_id == 3
            else shift_index == 0 or (day == 7 and shift_index < 15)
        )
        return None if is_missing else "17:0:0"

    rows = [
        (
            shift_index,
            employee_id,
            f"2020-02-{day:02}",
            "9:0:0",
            make_checkout(employee_id, day, shift_index),
        )
        for employee_id in (1, 3)
        for day in range(1, 21)
        for shift_index in range(20)
    ]
    fault_days_df = find_fault_days(
        create_dataframe(spark, schemas.TIMESHEETS, rows), example.employees, 1e-5
    )
    assert row_multiset(fault_days_df, "branch_id", "date", "incomplete_shifts") == {
        (10, "2020-02-07", 15): 1
    }


def test_redelivered_record_is_not_counted_as_correction(spark, example):
    checkouts = [("17:0:0", "17:0:0"), (None, "17:0:0"), ("17:0:0", "16:30:0")]
    rows = [
        (
            timesheet_id,
            1,
            "2020-02-03",
            "9:0:0",
            checkout,
            f"2020-02-0{4 + version} 00:00",
        )
        for timesheet_id, versions in enumerate(checkouts)
        for version, checkout in enumerate(versions)
    ]
    corrections_df = corrections(
        create_dataframe(spark, schemas.TIMESHEETS, rows), example.employees
    )
    assert row_multiset(corrections_df) == {("2020-02", 10, 3, 2, 0, 1, 0, 1800): 1}


def test_rate_intervals_contain_true_rate_when_checkouts_are_masked(spark, sample_data):
    tables = InputTables(spark, str(sample_data / "sf0.01"))
    complete_df = get_complete_shifts(tables.timesheets).select(
        *schemas.TIMESHEETS.names
    )
    keep_checkout = F.pmod(F.xxhash64("timesheet_id"), F.lit(5)) > 0
    masked_df = complete_df.withColumn(
        "checkout", F.when(keep_checkout, F.col("checkout"))
    )
    ground_truth_pdf = monthly_report(
        full_fact(complete_df, tables.employees)
    ).toPandas()
    intervals_pdf = estimate_rate_intervals(
        full_fact(masked_df, tables.employees), 0.95
    ).toPandas()

    merged_pdf = intervals_pdf.merge(
        ground_truth_pdf, on=["year_month", "branch_id"], suffixes=("", "_true")
    )
    merged_pdf = merged_pdf.query("imputed_shifts > 0").dropna()
    true_rate = merged_pdf.salary_per_hour_true
    assert (
        true_rate.between(merged_pdf.lowest_rate, merged_pdf.highest_rate).mean()
        >= 0.85
    )
    mean_relative_error = (
        (merged_pdf[["adjusted_rate", "salary_per_hour"]].div(true_rate, axis=0) - 1)
        .abs()
        .mean()
    )
    assert mean_relative_error.adjusted_rate < mean_relative_error.salary_per_hour


def test_vintage_matches_point_in_time_full_refresh(spark, awkward_data):
    tables = InputTables(spark, awkward_data)
    vintages_df = compute_rate_vintages(tables.timesheets, tables.employees, [3]).where(
        "year_month = '2020-02'"
    )
    as_of_df = tables.timesheets.where(received_before("2020-03-04"))
    report_df = monthly_report(full_fact(as_of_df, tables.employees)).where(
        "year_month = '2020-02'"
    )
    assert row_multiset(vintages_df, *report_df.columns) == row_multiset(report_df)
    assert not vintages_df.where("revision != 0").isEmpty()


def test_overtime_is_paid_in_month_when_limit_is_exceeded(spark):
    employees_df = create_dataframe(spark, schemas.EMPLOYEES, [(1, 10, 5200)])
    week = DateRange.parse("2020-01-28", "2020-02-01")
    shifts_df = create_dataframe(
        spark, schemas.TIMESHEETS, [(0, 1, day, "7:0:0", "18:0:0") for day in week]
    )
    report_df = cost.compute_rates_with_overtime(
        full_fact(shifts_df, employees_df), 40, 1.5
    ).orderBy("year_month")
    metrics = report_df.select(
        "overtime_hours", "overtime_pay", "cost_per_hour"
    ).collect()
    np.testing.assert_allclose(metrics, [(4, 180, 5380 / 44), (11, 495, 5695 / 11)])


def test_late_start_detection_handles_midnight_and_excludes_other_shifts(spark):
    checkins = [
        "23:50:00",
        "23:55:00",
        "23:58:00",
        "00:10:00",
        "00:28:00",
        "15:00:00",
        "00:13:00",
    ]
    rows = [
        (0, 1, f"2020-02-1{day}", checkin)
        for day, checkin in enumerate([*checkins, None])
    ]
    late_starts_df = timekeeping.summarize_late_starts(
        create_dataframe(spark, schemas.TIMESHEETS, rows), grace_minutes=15
    )
    assert row_multiset(late_starts_df) == {("2020-02", 1, 86_280, 7, 1, 1, 1800): 1}


def test_rounding_impact_is_netted_per_employee(spark, example):
    rows = [
        (0, 1, "2020-02-03", "08:52:30", "17:07:29"),
        (0, 1, "2020-02-04", "09:05:00", "17:00:00"),
        (0, 2, "2020-02-03", "23:55:00", "05:52:30"),
    ]
    shifts_df = create_dataframe(spark, schemas.TIMESHEETS, rows)
    impact_df = timekeeping.compute_rounding_impact(
        shifts_df, example.employees, minutes=15
    )
    assert row_multiset(impact_df, "employees_losing", "gained_secs", "lost_secs") == {
        (1, 150, 599): 1
    }

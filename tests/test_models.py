"""Test models for holdout accuracy, temporal data leakage and valid output on edge-case input."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.definitions import load_sql_definition
from shiftcost.models import forecasts, late_hours, queries
from shiftcost.models.anomalies import (
    ATTENDANCE_FEATURES,
    compute_anomaly_scores,
    build_attendance_features,
)
from shiftcost.models.durations import DurationModel, evaluate_holdout
from shiftcost.models.patterns import ShiftPatterns
from shiftcost.models.resignations import predict_resignation_risks
from shiftcost.operators.facts import full_fact
from shiftcost.periods import DateRange, received_before
from shiftcost.sources.tables import InputTables
from tests.support import (
    assert_same_rows,
    row_multiset,
    create_dataframe,
    run_duckdb_sql,
)

# Query name -> (prediction column, min value, max value, SQL definition of the other columns).
MODEL_SPECS = {
    "learned_duration_imputation": ("predicted_secs", 0, 86_399, "held_out_durations"),
    "branch_hours_forecast": ("forecast_hours", 0, 1e9, "held_out_hours"),
    "month_end_rate_forecast": ("predicted_rate", 0, 1e15, "held_out_rates"),
    "late_hours_nowcast": ("expected_hours", 0, 1e9, "held_out_late_hours"),
    "resignation_risk": ("risk", 0, 1, "held_out_resignations"),
    "shift_pattern_clusters": ("cluster_id", 0, 5, "employee_profiles"),
}


@pytest.fixture(scope="module")
def data(spark, sample_data) -> InputTables:
    return InputTables(spark, str(sample_data / "sf0.01"))


@pytest.mark.parametrize("name", MODEL_SPECS)
def test_edge_case_input_yields_expected_rows_and_predictions_in_range(
    spark, awkward_data, name
):
    prediction_col, min_value, max_value, definition = MODEL_SPECS[name]
    result = getattr(queries, name)(spark, awkward_data).toArrow()
    assert_same_rows(
        result.drop(prediction_col),
        run_duckdb_sql(awkward_data, load_sql_definition(definition)),
    )
    assert result.num_rows
    assert all(
        min_value <= value <= max_value for value in result[prediction_col].to_pylist()
    )


def test_duration_model_beats_daily_mean_without_leakage(spark, data, root):
    cutoff = date(2020, 2, 1)
    scored = evaluate_holdout(
        DurationModel(spark, root), data.timesheets, cutoff
    ).toArrow()
    labeled = scored.to_pandas().dropna(subset="actual_secs")
    error = (
        labeled[["predicted_secs", "baseline_secs"]]
        .sub(labeled.actual_secs, axis=0)
        .abs()
        .mean()
    )
    assert error.predicted_secs <= 0.5 * error.baseline_secs

    comparison_cols = ["employee_id", "date", "predicted_secs"]
    masked_checkin = F.when(F.col("date") < cutoff, F.col("checkin"))
    masked_timesheets = data.timesheets.withColumn("checkin", masked_checkin)
    rescored = evaluate_holdout(DurationModel(spark, root), masked_timesheets, cutoff)
    assert_same_rows(rescored.select(comparison_cols), scored.select(comparison_cols))


def test_saved_duration_model_scores_without_retraining(spark, root):
    mondays = ["2020-01-06", "2020-01-13", "2020-01-20"]
    training_rows = [
        (0, 1, day, "9:0:0", end)
        for day, end in zip(mondays, ["13:0:0", "13:0:0", "8:0:0"])
    ]
    training_rows += [(0, 2, mondays[0], "9:0:0", "17:0:0")]
    DurationModel(spark, root).fit(
        create_dataframe(spark, schemas.TIMESHEETS, training_rows)
    )

    scoring_df = create_dataframe(
        spark, schemas.TIMESHEETS, [(0, 1, "2020-02-03"), (0, 3, "2020-02-04")]
    )
    scored = DurationModel(spark, root).score(scoring_df)
    assert row_multiset(scored, "employee_id", "predicted_secs") == {
        (1, 4 * 3600): 1,
        (3, 6 * 3600): 1,
    }


def test_hours_forecast_beats_flat_baseline_without_leakage(data):
    horizon = DateRange.parse("2020-03-02", "2020-03-15")

    def backtest(timesheets):
        return forecasts.backtest_hours(
            full_fact(timesheets, data.employees), horizon
        ).toArrow()

    result = backtest(data.timesheets)
    result_pdf = result.to_pandas()
    error = (
        result_pdf[["forecast_hours", "baseline_hours"]]
        .sub(result_pdf.actual_hours, axis=0)
        .abs()
        .sum()
    )
    assert error.forecast_hours <= 0.8 * error.baseline_hours
    past_only_result = backtest(data.timesheets.where(F.col("date") < horizon.first))
    assert_same_rows(past_only_result.drop("actual_hours"), result.drop("actual_hours"))


def test_month_end_forecast_beats_month_to_date_rate_without_leakage(data):
    run_date = date(2020, 2, 11)

    def forecast(timesheets):
        return forecasts.forecast_month_end_rates(
            timesheets, data.employee_export, run_date
        ).toArrow()

    result = forecast(data.timesheets)
    result_pdf = result.to_pandas().query("final_rate > 0")
    error = (
        (
            result_pdf[["predicted_rate", "mtd_rate"]].div(
                result_pdf.final_rate, axis=0
            )
            - 1
        )
        .abs()
        .median()
    )
    assert error.predicted_rate <= 0.05 * error.mtd_rate
    past_only_result = forecast(data.timesheets.where(F.col("date") < run_date))
    assert_same_rows(past_only_result.drop("final_rate"), result.drop("final_rate"))


def test_late_hours_nowcast_beats_received_hours_without_leakage(data):
    run_date = date(2020, 2, 11)
    result = late_hours.backtest(
        data.timesheets, data.employee_export, run_date
    ).toArrow()
    result_pdf = result.to_pandas()
    error = (
        result_pdf[["expected_hours", "received_hours"]]
        .sub(result_pdf.final_hours, axis=0)
        .abs()
        .sum()
    )
    assert error.expected_hours <= 0.5 * error.received_hours
    received_timesheets = data.timesheets.where(received_before(run_date))
    past_only_result = late_hours.expected_hours(
        received_timesheets, data.employee_export, run_date
    )
    assert_same_rows(past_only_result, result.drop("final_hours"))


def test_resignation_risk_meets_auc_threshold_without_leakage(data):
    as_of = date(2020, 1, 1)

    def predict_risks(timesheets, employees):
        scored = predict_resignation_risks(timesheets, employees, as_of, 60)
        return scored.toPandas().set_index("employee_id").sort_index()

    result = predict_risks(data.timesheets, data.employees)
    pairwise_diffs = np.subtract.outer(
        result.risk[result.resigned].values, result.risk[~result.resigned].values
    )
    roc_auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert roc_auc >= 0.75

    resigned_later = F.col("resign_date").try_cast("date") >= as_of
    masked_resign_date = F.when(resigned_later, None).otherwise(F.col("resign_date"))
    past_only_result = predict_risks(
        data.timesheets.where((F.col("date") < as_of) & received_before(as_of)),
        data.employees.withColumn("resign_date", masked_resign_date),
    )
    assert not past_only_result.resigned.any()
    assert past_only_result.risk.equals(result.risk)


def test_shift_clusters_explain_most_variance_and_centroids_are_saved(
    spark, data, root
):
    patterns = ShiftPatterns(spark, root)
    patterns.rebuild(data.timesheets, clusters=6)
    members = patterns.members.read().toPandas().set_index("employee_id")
    features = members.drop(columns="cluster_id")
    by_cluster = features.groupby(members.cluster_id)
    within_cluster_sse = ((features - by_cluster.transform("mean")) ** 2).values.sum()
    assert within_cluster_sse <= 0.2 * ((features - features.mean()) ** 2).values.sum()

    centroids = patterns.centres.read().toPandas().set_index("cluster_id").sort_index()
    assert centroids["size"].tolist() == by_cluster.size().tolist()
    np.testing.assert_allclose(centroids[features.columns], by_cluster.mean())


def test_injected_anomalies_rank_highest_and_regular_night_worker_scores_low(spark):
    rng = random.Random(6)
    rows = []
    for employee, month, day in np.ndindex(40, 3, 20):
        start_hour = 22 if employee == 0 else 8
        checkin, checkout = (
            f"{hour % 24}:{rng.randrange(40)}:0"
            for hour in (start_hour, start_hour + 8)
        )
        record = len(rows), employee, date(2020, month + 1, day + 1)
        anomaly_type = employee if month == 1 else None
        if anomaly_type == 1 or rng.random() < 0.03:
            rows.append((*record, checkin, None, "2020-04-01 00:00"))
        if anomaly_type == 2:
            checkin, checkout = "20:0:0", "4:0:0"
        if rng.random() < (0.7 if anomaly_type == 3 else 0.05):
            checkout = None
        rows.append((*record, checkin, checkout, "2020-04-02 00:00"))

    employees = create_dataframe(
        spark, schemas.EMPLOYEES, [(employee, 10) for employee in range(39)]
    )
    scores = compute_anomaly_scores(
        create_dataframe(spark, schemas.TIMESHEETS, rows), employees
    ).toPandas()
    assert len(scores) == 40 * 3
    top_anomalies = scores.query(
        "year_month == '2020-02' and anomaly_rank <= 3"
    ).set_index("employee_id")
    assert set(top_anomalies.index) == {1, 2, 3}
    assert top_anomalies.main_reason[[1, 2]].tolist() == [
        "corrections",
        "change_in_start",
    ]
    assert (
        scores.query("employee_id == 0").anomaly_score.max()
        < top_anomalies.anomaly_score.min() / 2
    )


def test_anomaly_scores_match_mahalanobis_distances_on_edge_case_input(
    spark, awkward_data
):
    data = InputTables(spark, awkward_data)
    key_cols = ["year_month", "employee_id"]
    scores = compute_anomaly_scores(data.timesheets, data.employees).toArrow()
    shift_counts_sql = f"""
        SELECT strftime(date, '%Y-%m') AS year_month, employee_id, count(*) AS shifts
        FROM ({load_sql_definition("timesheets_upsert")})
        WHERE date IS NOT NULL AND employee_id IS NOT NULL
        GROUP BY ALL
    """
    assert_same_rows(
        scores.select([*key_cols, "shifts"]),
        run_duckdb_sql(awkward_data, shift_counts_sql),
    )

    monthly_features = build_attendance_features(data.timesheets, data.employees).sort(
        "month_start", "employee_id"
    )
    feature_matrix = monthly_features.select(*ATTENDANCE_FEATURES).toPandas().to_numpy()

    def compute_mahalanobis(reference: np.ndarray) -> np.ndarray:
        deviations = feature_matrix - reference.mean(axis=0)
        precision = np.linalg.inv(
            np.cov(reference.T, bias=True) + np.eye(len(ATTENDANCE_FEATURES)) / 10_000
        )
        return np.sqrt((deviations @ precision * deviations).sum(axis=1))

    scores_pdf = scores.to_pandas().sort_values(key_cols)
    expected = compute_mahalanobis(
        feature_matrix[compute_mahalanobis(feature_matrix) <= 5]
    )
    np.testing.assert_allclose(scores_pdf.anomaly_score, expected, atol=1e-4)
    expected_ranks = scores_pdf.groupby("year_month").anomaly_score.rank(
        method="min", ascending=False
    )
    assert scores_pdf.anomaly_rank.tolist() == expected_ranks.tolist()

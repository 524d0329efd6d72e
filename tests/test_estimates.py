"""Test approximate and sampling queries against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shiftcost import schemas
from shiftcost.audits.queries import audit_sample
from shiftcost.audits.records import sample_records
from shiftcost.audits.shared_badges import find_heavy_hitters
from shiftcost.definitions import load_sql_definition
from shiftcost.reports.queries import approx_duration_quantiles
from shiftcost.reports.working_time import QUANTILES
from shiftcost.sources.tables import InputTables
from tests.support import row_multiset, create_dataframe, run_duckdb_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward_data) -> str:
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward_data


def get_sorted_values_by_branch_month(
    folder: str, column: str, distinct: str = ""
) -> dict:
    grouped = run_duckdb_sql(
        folder,
        f"""
        SELECT strftime(date, '%Y-%m'), branch_id, list({distinct} {column} ORDER BY {column})
        FROM ({load_sql_definition("measured_timesheets")}) JOIN employees USING (employee_id)
        WHERE date IS NOT NULL AND branch_id IS NOT NULL AND {column} IS NOT NULL
        GROUP BY ALL
        """,
    )
    return {
        (month, branch): values
        for month, branch, values in zip(*grouped.to_pydict().values())
    }


def test_approx_quantiles_are_observed_durations_within_rank_tolerance(spark, folder):
    durations_by_group = get_sorted_values_by_branch_month(folder, "measured_secs")
    rows = approx_duration_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(durations_by_group)
    for row in rows:
        durations = durations_by_group[row[:2]]
        assert row.shifts == len(durations)
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(durations, row[name]) + 1
            max_rank = bisect_right(durations, row[name])
            tolerance = 0.002 * len(durations) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(durations)
                <= max_rank + tolerance
            )


def test_audit_sample_covers_every_stratum_without_bias(spark, folder):
    strata = get_sorted_values_by_branch_month(folder, "timesheet_id", "DISTINCT")
    rows = audit_sample(spark, folder).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*stratum, sample_index + 1, len(ids))
        for stratum, ids in strata.items()
        for sample_index in range(len(ids[:5]))
    )
    assert len({(*row[:2], row.timesheet_id) for row in rows}) == len(rows)
    relative_ranks = [
        (strata[row[:2]].index(row.timesheet_id) + 0.5) / row.population for row in rows
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_duplicates_or_partitioning(
    spark, awkward_data
):
    data = InputTables(spark, awkward_data)
    sample = row_multiset(sample_records(data.timesheets, data.employees, 5, seed=0))
    duplicated = data.timesheets.union(data.timesheets).repartition(3)
    assert row_multiset(sample_records(duplicated, data.employees, 5, seed=0)) == sample
    assert (
        row_multiset(sample_records(data.timesheets, data.employees, 5, seed=1))
        != sample
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_heavy_hitter_counts_are_within_tolerance_in_any_row_order(
    spark, configure, in_order
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    rng = random.Random(5)
    january_ids = (
        [1] * 3000
        + [2] * 200
        + [3] * 99
        + [rng.randrange(10, 900) for _ in range(6701)]
    )
    pairs = [(id_, "2020-01-31") for id_ in january_ids] + [
        (3, "2020-02-01"),
        (None, "2020-02-01"),
        (1,),
    ]
    pairs = pairs if in_order else rng.sample(pairs, len(pairs))
    timesheets = create_dataframe(
        spark, schemas.TIMESHEETS, [(0, *pair) for pair in pairs]
    )

    heavy_hitters = {
        row[:2]: row[2:]
        for row in find_heavy_hitters(timesheets, 0.02, 0.004).collect()
    }
    assert heavy_hitters.pop(("2020-02", 3)) == (1, 1)
    assert set(heavy_hitters) == {("2020-01", 1), ("2020-01", 2)}
    for (_, id_), (month_row_count, estimate) in heavy_hitters.items():
        assert month_row_count == 10_000
        assert 0 <= Counter(january_ids)[id_] - estimate <= 40

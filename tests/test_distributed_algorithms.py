"""Test distributed operators across multiple tasks against brute-force reference results."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftcost import schemas
from shiftcost.audits import buddy_punching
from shiftcost.audits.buddy_punching import find_punch_groups
from shiftcost.definitions import load_sql_definition
from shiftcost.operators import ranking
from shiftcost.operators.batches import validate_batches
from shiftcost.operators.components import connected_components
from shiftcost.operators.joins import join_lookup, join_non_unique_lookup
from shiftcost.schemas import BIGINT, DOUBLE, columns
from shiftcost.sources.scratch import materialize
from shiftcost.sources.tables import InputTables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    row_multiset,
    create_dataframe,
    get_physical_plan,
    recording_writes,
    run_duckdb_sql,
)


@pytest.fixture(autouse=True)
def several_tasks(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = [*[1, None, 9] * 100, *range(20)]
    df = create_dataframe(spark, columns(id=BIGINT, key=BIGINT), enumerate(keys))
    lookup = create_dataframe(
        spark, columns(key=BIGINT, value=BIGINT), [(1, 5), (1, 6), (2, 7), (None, 8)]
    )
    joined = join_lookup(df, lookup, ["key"], how, spread_by=["id"])
    assert row_multiset(joined) == row_multiset(df.join(lookup, "key", how))


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, configure, hot_key):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(30_000).withColumn("key", key)
    joined = join_lookup(
        df, spark.range(30_000).toDF("key"), ["key"], "left", spread_by=["id"]
    )
    assert (
        max(row_multiset(joined.select(F.spark_partition_id())).values())
        < 30_000 / 32 * 2.5
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    df = spark.range(0, 30_000, numPartitions=64).select(key.alias("key"))
    joined = join_lookup(
        df, spark.range(30_000).toDF("key"), ["key"], spread_by=["key"]
    )
    assert (
        max(row_multiset(joined.select(F.spark_partition_id())).values())
        < 30_000 / 32 * 2.5
    )


def test_hot_key_in_lookup_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "16")
    df = create_dataframe(
        spark, columns(id=BIGINT, key=BIGINT), enumerate([7, 7, None, -1, *range(100)])
    )
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    lookup = spark.range(0, 9000, numPartitions=32).select(
        key.alias("key"), F.lit(1).alias("pay")
    )
    joined = join_non_unique_lookup(df, lookup, ["key"], spread_by=["id"])
    assert row_multiset(joined) == row_multiset(df.join(lookup, "key", "left"))
    assert max(row_multiset(joined.select(F.spark_partition_id())).values()) < 9000 / 3


def test_highly_compressed_large_lookup_is_not_broadcast(spark):
    lookup = materialize(
        spark.range(3_000_000).select(F.lit(7).cast("bigint").alias("id"))
    )
    joined = join_non_unique_lookup(spark.range(10), lookup, ["id"], spread_by=["id"])
    assert "Broadcast" not in get_physical_plan(joined)


def test_ranks_and_medians_are_exact(spark):
    rng = random.Random(1)
    choices = [-3.5, 0.0, 1e-9, 1e12, *(1000 + n / 100 for n in range(60))]
    groups = {
        size: [rng.choice(choices) for _ in range(size)] for size in (1, 2, 51, 200)
    }
    pairs = [(group, value) for group, values in groups.items() for value in values]
    df = create_dataframe(spark, columns(team=BIGINT, value=DOUBLE), pairs)
    rank_stats = ranking.compute_rank_stats(df, ["team"], "value")

    ranked = ranking.with_descending_rank(
        df, rank_stats, ["team"], "value", "value"
    ).collect()
    assert len(ranked) == len(pairs)
    assert all(
        r.rank == 1 + sum(other > r.value for other in groups[r.team]) for r in ranked
    )
    medians = ranking.compute_medians(rank_stats, ["team"], "value")
    assert_same_rows(medians, df.groupBy("team").agg(F.median("value").alias("median")))


def test_connected_components_on_random_path_and_star_graphs(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (5000, 5000),
    ]
    components = connected_components(
        create_dataframe(spark, columns(a=BIGINT, b=BIGINT), edges), "a", "b"
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([999, *range(500, 600)], 500)
    assert row_multiset(components) == dict.fromkeys(expected.items(), 1)


@pytest.mark.parametrize("walk_limit", [1000, 3])
def test_batch_validation_matches_sequential_reference(spark, walk_limit):
    rng = random.Random(3)
    batches = {2 * n: [1000 + n, 1001 + n] for n in range(150)}
    batches |= {
        2 * n + 1: rng.sample(range(250), rng.randint(1, 4)) for n in range(150)
    }
    stored_ids, accepted_batches = {0}, set()
    for batch, ids in sorted(batches.items()):
        if stored_ids.isdisjoint(ids):
            stored_ids.update(ids)
            accepted_batches.add(batch)

    rows = [(batch, id_) for batch, ids in batches.items() for id_ in ids]
    validation_results = validate_batches(
        create_dataframe(spark, schemas.EMPLOYEE_BATCHES, rows),
        create_dataframe(spark, schemas.EMPLOYEES, [(0,)]),
        walk_limit,
        claims_per_range=120,
    )
    actual = row_multiset(validation_results.select("batch_id", F.isnull("reason")))
    assert actual == {(batch, batch in accepted_batches): 1 for batch in batches}


def test_rows_written_scale_linearly_with_batch_conflict_chain_length(spark):
    def count_rows_written(length: int) -> int:
        chain = [(n, n + k) for n in range(length) for k in (0, 1)]
        tables = create_dataframe(
            spark, schemas.EMPLOYEE_BATCHES, chain
        ), create_dataframe(spark, schemas.EMPLOYEES, [])
        with recording_writes() as writes:
            validation_results = validate_batches(*tables, claims_per_range=100)
        assert (
            validation_results.filter("reason IS NULL AND batch_id % 2 = 0").count()
            == length // 2
        )
        return sum(write.rows for write in writes)

    assert count_rows_written(400) < 2.5 * count_rows_written(200)


def test_branch_with_shared_default_punches_skips_tile_comparison(spark, monkeypatch):
    days = [f"2020-01-{day}" for day in range(10, 16)]
    employee_ids = range(300)
    default_punches = [
        (0, id_, day, "9:0:0", "17:0:0") for id_ in employee_ids for day in days[:5]
    ]
    paired_punches = [
        (0, id_, days[5], f"8:{id_ // 120}:{id_ // 2 % 60}", "17:0:0")
        for id_ in employee_ids
    ]

    def fail_on_compare(punches, min_dates):
        raise MemoryError(f"a tile of {len(punches)} punches")

    monkeypatch.setattr(buddy_punching, "_compare_tile", fail_on_compare)
    timesheets = create_dataframe(
        spark, schemas.TIMESHEETS, default_punches + paired_punches
    )
    groups = find_punch_groups(
        timesheets,
        create_dataframe(spark, schemas.EMPLOYEES, [(n, 1) for n in employee_ids]),
        5,
    )
    assert row_multiset(groups, "group_id", "group_size", "partners") == {
        (0, 300, 299): 300
    }


def test_punch_groups_match_sql_with_hot_keys_and_identical_histories(spark, tmp_path):
    rng = random.Random(4)
    shifts = [
        (employee, day, rng.choices(range(8), weights=[12, *[2] * 7])[0])
        for employee in range(50)
        for day in range(1, 19)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    shifts += [
        (employee + 50, day, start) for employee, day, start in shifts if employee < 6
    ]
    shifts += [(employee, day, 30) for employee in (60, 62, 64) for day in range(1, 6)]
    timesheets = [
        (n, employee, f"2020-01-{day:02}", f"9:{start}:0", "17:0:0", "2020-02-01 00:00")
        for n, (employee, day, start) in enumerate(shifts)
    ]
    employees = [(employee, employee % 2) for employee in range(70)]
    pq.write_table(
        make_arrow_table(schemas.TIMESHEETS, timesheets),
        tmp_path / "timesheets.parquet",
    )
    pq.write_table(
        make_arrow_table(schemas.EMPLOYEES, employees), tmp_path / "employees.parquet"
    )

    data = InputTables(spark, str(tmp_path))
    groups = find_punch_groups(
        data.timesheets, data.employees, 5, crowd_size=4, tile_side=8
    )
    expected = run_duckdb_sql(tmp_path, load_sql_definition("buddy_punch_groups"))
    assert len(set(expected["partners"].to_pylist())) > 5
    assert_same_rows(groups, expected)


def limit_tile_size(monkeypatch, max_punches: float) -> None:
    original_compare = buddy_punching._compare_tile

    def compare_with_size_limit(punches, min_dates):
        if len(punches) > max_punches:
            raise MemoryError(f"a tile of {len(punches)} punches")
        return original_compare(punches, min_dates)

    monkeypatch.setattr(buddy_punching, "_compare_tile", compare_with_size_limit)


def test_tile_size_is_bounded_for_shared_badge(spark, monkeypatch):
    badge = 0
    employee_ids = range(1, 60)
    days = [f"2020-01-{day}" for day in range(10, 20)]
    hot_key_punches = [
        (0, id_, day, "9:0:0", "17:0:0")
        for id_ in (badge, *employee_ids)
        for day in days[:5]
    ]
    paired_punches = [
        (0, id_, day, f"18:{n}:0", "22:0:0")
        for n in employee_ids
        for id_ in (badge, n)
        for day in days
    ]
    badge_punch_count = len(paired_punches) // 2
    limit_tile_size(monkeypatch, badge_punch_count / 2)
    timesheets = create_dataframe(
        spark, schemas.TIMESHEETS, hot_key_punches + paired_punches
    )
    employees = create_dataframe(
        spark, schemas.EMPLOYEES, [(id_, 1) for id_ in (badge, *employee_ids)]
    )
    groups = find_punch_groups(timesheets, employees, 5, tile_side=4)
    assert row_multiset(groups, "group_id", "group_size", "partners") == {
        (badge, 60, 59): 60
    }


def test_tile_size_is_bounded_when_two_badges_share_hot_keys(spark, monkeypatch):
    badges = (0, 1)
    employee_ids = range(2, 60)
    days = [f"2020-01-{day}" for day in range(10, 20)]
    two_badge_punches = [
        (0, id_, day, f"18:{n}:0", "22:0:0")
        for n in employee_ids
        for id_ in (*badges, n)
        for day in days
    ]
    one_badge_punches = [
        (0, id_, days[0], "9:0:0", "17:0:0") for id_ in (badges[0], *employee_ids[:2])
    ]
    limit_tile_size(monkeypatch, len(employee_ids) * len(days))
    timesheets = create_dataframe(
        spark, schemas.TIMESHEETS, two_badge_punches + one_badge_punches
    )
    employees = create_dataframe(
        spark, schemas.EMPLOYEES, [(id_, 1) for id_ in (*badges, *employee_ids)]
    )
    groups = find_punch_groups(timesheets, employees, 5, crowd_size=2, tile_side=4)
    assert row_multiset(groups, "group_id", "group_size", "partners") == {
        (0, 60, 59): 2,
        (0, 60, 2): 58,
    }

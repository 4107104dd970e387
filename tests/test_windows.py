"""Tests comparing split windows, ranks, quantiles and correlations with native Spark windows and NumPy."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    dense_rank,
    desc,
    floor,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from tests.rows import make_df, sorted_tuples
from titlekit.operators import ranking
from titlekit.operators.correlation import correlate
from titlekit.operators.quantiles import compute_box_plot_stats
from titlekit.operators.split_window import (
    Lead,
    GroupSize,
    Lag,
    RowNumber,
    RunningSum,
    SplitWindow,
)

SCHEMA = "id bigint, team string, value double"


def skewed_rows(count=3000):
    """Generate rows where about half share a team and a third share a value, including nulls and signed zeros."""
    rng = random.Random(1)
    teams = ["big"] * 6 + [None, "", "a", "b"]
    return [
        (
            row_id,
            rng.choice([*teams, f"rare {row_id % 200}", f"lone {row_id}"]),
            rng.choice(
                [
                    5.0,
                    5.0,
                    5.0,
                    None,
                    0.0,
                    -0.0,
                    rng.gauss(0, 9),
                    rng.gauss(0, 9),
                    rng.randint(-9, 99),
                ]
            ),
        )
        for row_id in range(count)
    ]


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, SCHEMA, skewed_rows())


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("groups", [[], ["team"]])
def test_dense_rank_matches_native_window(rows, groups, descending):
    expected_rank = dense_rank().over(
        Window.partitionBy(*groups).orderBy(desc("value") if descending else "value")
    )
    ranked_df = ranking.with_dense_rank(
        rows, "value", partition_by=groups, descending=descending, keep=["id", "rank"]
    )
    assert sorted_tuples(ranked_df) == sorted_tuples(rows.select("id", expected_rank))


@pytest.mark.parametrize(
    "measure",
    [
        r"concat('it\'s \\ ${x} é', string(value))",
        "timestamp_micros(bigint(value * 1000))",
        "date_add(DATE '1582-10-10', int(value))",
        "float(value)",
        "9007199254740992 + bigint(value)",
    ],
)
def test_dense_rank_supports_orderable_types(rows, measure):
    rows = rows.selectExpr("id", f"{measure} AS `odd name`")
    expected_rank = dense_rank().over(Window.orderBy(desc("odd name")))
    assert sorted_tuples(
        ranking.with_dense_rank(rows, "odd name"), "id", "rank"
    ) == sorted_tuples(rows.select("id", expected_rank))


def test_skewed_group_and_value_are_spread_across_all_partitions(rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = ranking.with_dense_rank(
        rows.where("team = 'big'"), "value", partition_by=["team"]
    )
    partition_sizes = [
        row.load
        for row in ranked_df.groupBy(spark_partition_id())
        .agg(F.count("rank").alias("load"))
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 3


def test_split_window_functions_match_native_window(rows):
    window = Window.partitionBy("team").orderBy("id")
    expected_columns = [
        row_number().over(window),
        F.count("*").over(Window.partitionBy("team")),
        lag("value").over(window),
        lead("value").over(window),
        F.sum("whole").over(window),
    ]
    rows = rows.withColumn("whole", floor("value"))
    result_df = SplitWindow(rows, ["id"], ["team"]).add(
        rows,
        number=RowNumber(),
        size=GroupSize(),
        previous=Lag("value"),
        following=Lead("value"),
        total=RunningSum("whole"),
    )
    assert sorted_tuples(result_df) == sorted_tuples(
        rows.select("*", *expected_columns)
    )


@pytest.mark.parametrize("descending", [True, False])
def test_limit_before_ranking_preserves_ranks(rows, descending):
    order = desc("value") if descending else asc("value")
    expected_df = (
        rows.withColumn("rank", dense_rank().over(Window.orderBy(order)))
        .orderBy(order, "id")
        .limit(400)
    )
    assert (
        ranking.get_top_n(rows, "value", size=400, descending=descending).collect()
        == expected_df.collect()
    )


def test_large_group_threshold_keeps_all_top_n_rows(rows, either_join):
    rows = rows.where("team IS NOT NULL")
    with_group_size_df = rows.withColumn(
        "group_size", F.count("*").over(Window.partitionBy("team"))
    )
    expected_df = ranking.top_n_per_group(
        with_group_size_df, ["team"], [desc("value"), "id"], 7
    )
    columns = ["id", "position", "group_size"]
    assert sorted_tuples(
        ranking.top_n_per_large_group(rows, "team", "value", 7), *columns
    ) == sorted_tuples(expected_df, *columns)


def crowded_rows():
    """Generate values too tightly clustered for the first two binning scales to separate, plus extreme outliers."""
    rng = random.Random(5)
    values = [*(rng.gauss(0, 1e-13) for _ in range(3000)), -1e-3, 1e-3, 1e300, -1e300]
    return [
        (row_id, "ab"[row_id % 7 > 0], value) for row_id, value in enumerate(values)
    ]


@pytest.mark.parametrize("make_rows", [skewed_rows, crowded_rows])
def test_box_plot_stats_match_numpy(spark, make_rows):
    df = make_df(spark, "id bigint, team string, value double", make_rows())
    stats_by_team = {
        row[0]: row[1:]
        for row in compute_box_plot_stats(df, "team", "value", "id").collect()
    }
    values_by_team = (
        pd.DataFrame(make_rows(), columns=["id", "team", "value"])
        .dropna()
        .groupby("team")
        .value
    )
    assert len(stats_by_team) == len(values_by_team)
    for team, values in values_by_team:
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        expected = (len(values), q1, median, q3, *whiskers, len(values) - len(inliers))
        assert stats_by_team[team] == pytest.approx(expected, rel=1e-9, abs=1e-24)


def test_correlations_match_numpy(rows):
    points_df = rows.selectExpr(
        "id", "value AS x", "rint(value * value / 50) + id % 3 AS y"
    )
    non_null = points_df.toPandas().dropna()
    pearson = np.corrcoef(non_null.x, non_null.y)[0, 1]
    spearman = np.corrcoef(non_null.x.rank(), non_null.y.rank())[0, 1]
    expected = (
        len(non_null),
        pearson,
        spearman,
        *np.polyfit(non_null.x, non_null.y, 1),
    )
    assert sorted_tuples(
        correlate(points_df, {"both": ("x", "y")}, "id").drop("pair")
    ) == [pytest.approx(expected)]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (0, None, None, None, None)),
        ([(1, 0.1, 1.0), (2, 0.1, 2.0), (3, 0.1, 4.0)], (3, None, None, None, None)),
        ([(1, 1.0, 3.0), (2, 2.0, 3.0)], (2, None, None, 0.0, 3.0)),
    ],
)
def test_correlations_are_null_for_empty_input_or_constant_column(
    spark, points, expected
):
    df = make_df(spark, "id bigint, x double, y double", points)
    assert sorted_tuples(correlate(df, {"both": ("x", "y")}, "id")) == [
        ("both", *expected)
    ]

"""Tests that force the code paths for large or skewed data on small inputs and compare with brute-force results."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from ledgerloom.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    with_quantile_bounds,
)
from ledgerloom.operators.skew import (
    fill_gaps,
    join_lookup,
    with_row_number,
    bloom_semi_join,
)
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.sinks import Output
from ledgerloom.streaming.runtime import build_append_writer, run_until_caught_up
from tests.support import assert_same_rows, physical_plan, records

SCHEMA = "id bigint, key string, day int, often double, once double, never double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows with two hot keys and many small ones. The only non-null ``once`` value must propagate across all range partitions."""
    rng = np.random.default_rng(3)
    keys = ["hot"] * 600 + ["warm"] * 150 + [f"cold{i % 60}" for i in range(250)]
    return [
        (
            row_id,
            key,
            int(rng.integers(3)),
            None if rng.random() < 0.9 else float(row_id),
        )
        + (7.0 if row_id == 300 else None, None)
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so small partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def largest_task_share(df, key: str) -> float:
    partition_sizes = [
        row["count"]
        for row in df.groupBy("key", spark_partition_id()).count().collect()
        if row.key == key
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key_rows", [100, 10_000])
def test_gaps_are_filled_forward_then_backward(spark, rows, hot_key_rows):
    df = create_small_dataframe(spark, SCHEMA, rows)
    columns = ["often", "once", "never"]
    expected = pd.DataFrame(rows, columns=df.columns).astype(
        dict.fromkeys(columns, float)
    )
    expected = expected.sort_values(["day", "id"])
    expected[columns] = expected.groupby("key")[columns].transform(
        lambda values: values.ffill().bfill()
    )
    filled_df = fill_gaps(df, "key", ["day", "id"], columns, hot_key_rows)
    assert_same_rows(filled_df, expected.replace({np.nan: None}).to_dict("records"))


def test_row_numbering_splits_hot_key_across_partitions(no_broadcasts, rows):
    numbered_df = with_row_number(
        create_small_dataframe(no_broadcasts, SCHEMA, rows),
        "key",
        ["day", "id"],
        "number",
        hot_key_rows=100,
    )
    expected = pd.DataFrame(rows).sort_values([2, 0]).groupby(1).cumcount() + 1
    assert dict(numbered_df.select("id", "number").collect()) == expected.to_dict()
    assert largest_task_share(numbered_df, "hot") < 0.8


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(
    no_broadcasts, rows, how
):
    df = create_small_dataframe(no_broadcasts, SCHEMA, rows)
    lookup_df = create_small_dataframe(
        no_broadcasts,
        "key string, note string",
        [("hot", "a"), ("cold1", None), ("absent", "c")],
    )
    joined_df = join_lookup(
        df, lookup_df, ["key"], how, broadcast_bytes=100, hot_key_rows=50
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert how == "anti" or largest_task_share(joined_df, "hot") < 0.8


def test_streaming_join_is_salted_without_hot_key_detection(
    no_broadcasts, rows, tmp_path
):
    df = create_small_dataframe(no_broadcasts, SCHEMA, rows)
    df.write.parquet(str(tmp_path / "arrivals"))
    stream_df = no_broadcasts.readStream.schema(SCHEMA).parquet(
        str(tmp_path / "arrivals")
    )
    lookup_df = create_small_dataframe(
        no_broadcasts, "key string, note string", [("hot", "a"), ("cold1", "b")]
    )
    joined_df = join_lookup(
        stream_df, lookup_df, ["key"], broadcast_bytes=0
    ).withColumn("task", spark_partition_id())
    output = Output(no_broadcasts, str(tmp_path))
    run_until_caught_up(no_broadcasts, build_append_writer(joined_df, output, "joined"))
    assert_same_rows(
        output.read("joined").drop("task"), df.join(lookup_df, "key", "left")
    )
    assert (
        output.read("joined").where("key = 'hot'").select("task").distinct().count() > 1
    )


def test_keyed_table_read_splits_hot_key_across_partitions(
    no_broadcasts, rows, output_dir
):
    table = KeyedTable(no_broadcasts, output_dir, ["key"])
    table.upsert(create_small_dataframe(no_broadcasts, SCHEMA, rows))
    table.upsert(create_small_dataframe(no_broadcasts, SCHEMA, rows[600:601]))
    stored_df = table.read(broadcast_bytes=0, hot_key_rows=50)
    assert_same_rows(stored_df, rows[:601] + rows[750:])
    assert "SortMergeJoin" in physical_plan(stored_df)
    assert largest_task_share(stored_df, "hot") < 0.8


@pytest.mark.parametrize(("words", "most_others"), [(1, 9000), (1000, 30)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_others):
    candidate_ids = {
        row.id
        for row in bloom_semi_join(
            spark.range(10_000), spark.range(0, 10_000, 10), words
        ).collect()
    }
    assert candidate_ids >= set(range(0, 10_000, 10))
    assert len(candidate_ids) <= 1000 + most_others


def test_small_lookup_join_avoids_shuffle(no_broadcasts, rows):
    lookup_df = create_small_dataframe(
        no_broadcasts, "key string, note string", [("hot", "a")]
    )
    assert "Exchange hash" not in physical_plan(
        join_lookup(
            create_small_dataframe(no_broadcasts, SCHEMA, rows), lookup_df, ["key"]
        )
    )


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(5)
    return {
        "heavy tails": rng.standard_cauchy(4000),
        "a third zeros": np.concatenate([np.zeros(1000), rng.normal(size=2001)]),
        "two halves": np.repeat([1.0, 9.0], 500),
        **{
            f"of {size}": rng.normal(size=size)
            for size in (1, 2, 40, 41, 42, 43, 99, 100)
        },
    }


def make_key_value_df(spark, groups):
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    return create_small_dataframe(
        spark, "key string, value double", [*rows, ("only nulls", None)]
    ).repartition(5)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, groups, accuracy):
    probabilities = {"least": 0.0, "low": 0.25, "median": 0.5, "top": 0.99}
    assert_same_rows(
        exact_quantiles(
            make_key_value_df(spark, groups), ["key"], probabilities, accuracy
        ),
        [
            (
                key,
                len(values),
                values.mean(),
                *np.quantile(values, list(probabilities.values())),
            )
            for key, values in groups.items()
        ],
    )


def test_median_candidate_count_is_bounded_regardless_of_group_size(spark):
    values_df = spark.range(300_000).selectExpr(
        "id < 3000 AS key", "double(xxhash64(id)) AS value"
    )
    with_bounds_df = with_quantile_bounds(
        values_df, ["key"], {"median": 0.5}, accuracy=100
    )
    candidates_df = with_bounds_df.where(
        "value BETWEEN _below_median AND _above_median"
    )
    assert [
        0 < row["count"] <= 200
        for row in candidates_df.groupBy("key").count().collect()
    ] == [True, True]


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark, groups):
    estimates = records(
        approximate_quantiles(
            make_key_value_df(spark, groups), ["key"], [5, 50, 95], accuracy=200
        )
    )
    assert len(estimates) == 3 * len(groups)
    for key, percentile, count, value in map(dict.values, estimates):
        assert count == len(groups[key])
        assert value in groups[key]
        assert (groups[key] < value).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (groups[key] <= value).sum() >= (percentile / 100 - 0.005) * count - 1


def test_hot_key_range_partition_count_is_limited_by_row_count(no_broadcasts, rows):
    no_broadcasts.conf.set("spark.sql.shuffle.partitions", "10")
    df = create_small_dataframe(no_broadcasts, SCHEMA, rows)
    repartition_by_range = type(df).repartitionByRange
    with mock.patch.object(
        type(df), "repartitionByRange", autospec=True, side_effect=repartition_by_range
    ) as spy:
        numbered_df = with_row_number(df, "key", ["id"], "number", hot_key_rows=400)
    assert spy.call_args.args[1] == 6
    assert_same_rows(
        numbered_df.where("key = 'hot'").select("id", "number"),
        [(n, n + 1) for n in range(600)],
    )

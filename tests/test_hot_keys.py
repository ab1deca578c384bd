"""Tests that skew-aware operators match plain Spark results while spreading hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    desc_nulls_last,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sha1,
    spark_partition_id,
    struct,
    timestamp_micros,
    when,
)

from epiloom.operators import features, ranking, skew
from epiloom.operators.features import with_case_mean, with_target
from epiloom.operators.series import with_series_windows
from epiloom.schema import CASE_MEAN
from epiloom.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    session_settings,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 6000


@pytest.fixture
def reports(spark):
    """Create skewed reports: one location has half the rows, mostly on one date; some locations are null."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "xxhash64(id) AS obs_id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 99 != 1 THEN concat('place', id % 301) END AS location",
        "date_add(DATE '2021-01-01', if(id % 3 = 0, int(id % 50), 20)) AS date",
        "CASE WHEN id % 7 != 0 THEN double(id % 11) END AS new_cases",
    )


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def uncoalesced(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def neighbours(window) -> dict:
    return {
        "before": lag("obs_id", 2).over(window),
        "after": lead("obs_id").over(window),
        "mean": avg("new_cases").over(window.rowsBetween(-2, 0)),
    }


def test_find_hot_keys_returns_only_keys_above_skew_threshold(reports):
    assert skew.find_hot_keys(reports, "location") == {"hot": ROWS // 2}


@pytest.mark.parametrize("size", [1, 2, 3, 9, 17, ROWS])
def test_series_windows_match_plain_window(reports, size):
    """Small sizes produce blocks of one or two rows, so a window frame spans several adjacent blocks."""
    df = reports.orderBy("obs_id").limit(size)
    expected_df = df.withColumns(
        neighbours(Window.partitionBy("location").orderBy("date", "obs_id"))
    )
    assert_same_rows(with_series_windows(df, neighbours, back=2, ahead=1), expected_df)


def test_series_windows_join_attributes_to_every_block_of_multiple_hot_keys(
    spark, reports
):
    """Cover location names that need escaping and struct IDs like those of ingested feed files."""
    names = lit(['d\'Or, "Isle"\\', "\U0001f30d", "Ａ", ""])[
        pmod("obs_id", lit(4)).cast("int")
    ]
    nested_id = struct(
        timestamp_micros(col("obs_id") % 5000).cast("timestamp_ntz").alias("at"),
        "obs_id",
    )
    location_col = when(dayofmonth("date") != 2, names).otherwise(col("location"))
    df = reports.withColumns({"location": location_col, "obs_id": nested_id})
    locations_df = df.filter("location != 'place3'").groupBy("location").count()
    plain_window_df = df.withColumns(
        neighbours(Window.partitionBy("location").orderBy("date", "obs_id"))
    )
    assert len(skew.find_hot_keys(df, "location")) == 4
    actual_df = with_series_windows(
        df, neighbours, back=2, ahead=1, locations=locations_df
    )
    assert_same_rows(
        actual_df.collect(), plain_window_df.join(locations_df, "location").collect()
    )


def test_window_and_join_shuffle_wide_rows_once(reports):
    wide_df = reports.withColumn("payload", sha1(col("obs_id").cast("string")))
    plan = get_physical_plan(with_target(wide_df, reports.groupBy("location").count()))
    exchanges = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert sum("payload" in node for node in exchanges) == 1 and "Broadcast" not in plan


def test_hot_key_is_split_across_window_partitions(reports):
    numbered_df = with_series_windows(
        reports, lambda window: {"seen": row_number().over(window)}, back=2, ahead=2
    )
    assert numbered_df.agg(F.max("seen")).first()[0] < ROWS / 8


def test_case_mean_uses_row_based_frame_and_ignores_nulls(spark):
    rows = [
        (index, "a", index * 7, cases)
        for index, cases in enumerate([1.0, None, None, None, 5.0])
    ]
    means_df = with_case_mean(
        create_dataframe(
            spark, rows, "obs_id int, location string, date int, new_cases double"
        )
    )
    assert [row[CASE_MEAN] for row in means_df.orderBy("obs_id").collect()] == [
        1,
        1,
        1,
        None,
        5,
    ]


def test_running_total_matches_plain_window(reports):
    df = reports.dropna(subset="location")
    amount = pmod("obs_id", lit(5))
    window = Window.partitionBy("location", "date")
    sum_cols = {
        "through": F.sum(amount).over(window.orderBy("obs_id")),
        "total": F.sum(amount).over(window),
    }
    assert_same_rows(
        ranking.with_running_total(df, ["location", "date"], ["obs_id"], amount),
        df.withColumns(sum_cols),
    )


def test_number_rows_avoids_single_partition_shuffle(reports):
    order_by = [desc_nulls_last("new_cases"), "obs_id"]
    numbered_df, row_count = ranking.number_rows(reports, order_by)
    assert row_count == ROWS and "SinglePartition" not in get_physical_plan(numbered_df)
    assert_same_rows(
        numbered_df,
        reports.withColumn("position", row_number().over(Window.orderBy(*order_by))),
    )


@pytest.mark.parametrize(
    ("rows", "sizes"), [(12, [3, 3, 2, 2, 2]), (10, [2] * 5), (3, [1, 1, 1]), (0, [])]
)
def test_fold_sizes_differ_by_at_most_one_row(spark, rows, sizes):
    folds = ranking.assign_folds(spark.range(rows), ["id"]).orderBy("id").collect()
    assert [row.fold for row in folds] == [
        fold for fold, size in enumerate(sizes) for _ in range(size)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, reports, how):
    rows = [("hot", 1), ("hot", 2), ("place3", 3), (None, 4), ("absent", 5)]
    lookup_df = create_dataframe(spark, rows, "location string, trait int")
    assert_same_rows(
        skew.lookup_join(reports, lookup_df, "location", how),
        reports.join(lookup_df, "location", how),
    )


def test_large_lookup_join_salts_hot_key_without_broadcast(reports, uncoalesced):
    joined_df = skew.lookup_join(
        reports, reports.groupBy("location").count(), "location", "left"
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df.filter("count > 0")) < ROWS / 3


def test_null_join_keys_are_spread_across_partitions(reports, uncoalesced):
    df = reports.replace("hot", None, "location")
    joined_df = skew.lookup_join(
        df, reports.groupBy("location").count(), "location", "left"
    )
    assert get_max_partition_size(joined_df.filter("count IS NULL")) < ROWS / 4


def test_top_n_per_key_applies_partial_limit_before_shuffle(reports):
    plan = get_physical_plan(
        ranking.top_n_per_key(reports, ["location"], ["obs_id"], 3)
    )
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    ("kept", "hot"), [("true", {"hot"}), ("location != 'hot'", set())]
)
def test_only_hot_keys_are_materialized_between_labelling_passes(
    spark, reports, monkeypatch, kept, hot
):
    df, materialized = reports.filter(kept), []
    locations_df = create_dataframe(
        spark, [("hot", 1), ("place1", 2), ("place3", 3)], "location string, trait int"
    )
    monkeypatch.setattr(
        features,
        "materialize_if_large",
        lambda x: materialized.append(materialize(x)) or materialized[-1],
    )
    labelled_df = features.label_in_passes(df, locations_df, passes=2)
    window = Window.partitionBy("location").orderBy("date", "obs_id")
    label_cols = {
        "target": lead("new_cases").over(window),
        "target_date": lead("date").over(window),
    }
    for _ in range(2):
        df = df.withColumns(label_cols).dropna(subset="target")
    frame = window.rowsBetween(-2, 0)
    rolling_cols = {
        "values_used": count("new_cases").over(frame),
        CASE_MEAN: avg("new_cases").over(frame),
    }
    assert_same_rows(
        labelled_df, df.withColumns(rolling_cols).join(locations_df, "location")
    )
    assert {
        row.location for pass_df in materialized for row in pass_df.collect()
    } == hot

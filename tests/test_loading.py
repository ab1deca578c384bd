"""Tests for the tables written by the load jobs, including reruns and failure recovery."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    sequence,
    size,
    spark_partition_id,
    transform,
)

from epiloom.functions import strict_json
from epiloom.operators import columns
from epiloom.operators.flatten import (
    STORED_ORDER,
    unpivot_facts,
    flatten,
    get_column_key_mapping,
)
from epiloom.operators.panel import reports
from epiloom.plans import loading
from epiloom.plans.store import Store
from epiloom.queries.catalog import QUERIES
from epiloom.sources.feed import explode_feed_records, parse_feed
from epiloom.sources.inputs import read_input, read_inputs, read_landed_files
from epiloom.sources.table import Table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_dataframe,
    get_physical_plan,
    run_sql,
    session_settings,
    get_reference_sql,
    stopping_at,
)

DAY = date(2021, 5, 3)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def create_download_df(spark, cases_by_date: dict[str, int], **extra_fields):
    entries = [
        {"date": day, "new_cases": count, **extra_fields}
        for day, count in cases_by_date.items()
    ]
    body = json.dumps(
        {
            "A": {
                "location": "Alba",
                "continent": "North",
                "population": "12",
                "data": entries,
            }
        }
    )
    rows = [(1, "2021-06-01", 200, body), (2, "2021-06-01", 200, body[:-1])]
    files_df = create_dataframe(
        spark, rows, "file_id bigint, fetched_at string, status_code int, body string"
    )
    return files_df.withColumn("fetched_at", files_df.fetched_at.cast("timestamp_ntz"))


def read_cases(store: Store):
    return store.facts.read().select("date", "new_cases")


def test_initial_load_is_idempotent_after_interruption(spark, store):
    files_df = create_download_df(
        spark, {"2021-05-03": 3, "bad": 4}, **{"cases.probable": "1"}
    )
    with stopping_at(store.facts):
        loading.load_feed(files_df, store)
    for _ in range(2):
        loading.load_feed(files_df, store)
        assert_same_rows(read_cases(store), [("2021-05-03", "3"), ("bad", "4")])
        assert_same_rows(
            store.locations.read().select("location", "population"), [("Alba", 12.0)]
        )
    assert (
        "cases.probable" in store.facts.read().columns
        and "data" not in store.locations.read().columns
    )
    assert_same_rows(
        store.rejected_files.read().select("file_id", "verdict"), [(2, "malformed")]
    )


def test_daily_load_overwrites_only_run_date(spark, store):
    loading.load_feed(
        create_download_df(spark, {"2021-04-30": 1, "2021-05-02": 2, "2021-05-03": 3}),
        store,
    )
    location_dirs = store.locations.folders()
    revised_df = create_download_df(
        spark, {"2021-05-02": 20, "2021-05-03": 30, "2021-05-04": 40}, booster_doses="5"
    )
    for _ in range(2):
        loading.load_feed(revised_df, store, DAY)
        facts_df = store.facts.read().select("date", "new_cases", "booster_doses")
        assert_same_rows(
            facts_df,
            [
                ("2021-04-30", "1", None),
                ("2021-05-02", "2", None),
                ("2021-05-03", "30", "5"),
            ],
        )
    assert store.locations.folders() == location_dirs


def test_daily_load_does_not_write_locations_table(spark, store):
    loading.load_feed(create_download_df(spark, {"2021-05-03": 3}), store, DAY)
    assert not store.locations.exists


def test_daily_load_rejects_malformed_run_date(spark, awkward_dir):
    with pytest.raises(ValueError):
        QUERIES["ingest_daily_load"](spark, awkward_dir, "03.05.2021")


def test_append_mode_does_not_deduplicate(spark, store):
    for run_date in (None, DAY):
        loading.load_feed(
            create_download_df(spark, {"2021-05-02": 2, "2021-05-03": 3}),
            store,
            run_date,
            append=True,
        )
    assert_same_rows(
        read_cases(store),
        [("2021-05-02", "2"), ("2021-05-03", "3"), ("2021-05-03", "3")],
    )


def test_replay_resumes_from_first_incomplete_run(spark, awkward_dir, store, tmp_path):
    requests_df, records_df = read_inputs(
        spark, awkward_dir, "run_requests", "raw_locations"
    )
    with stopping_at(store.load_runs, write=3):
        loading.replay_runs(requests_df, records_df, store)
    location_files = list_data_files(tmp_path / "store" / "locations")

    store = Store(spark, store.path)
    assert_same_rows(
        loading.replay_runs(requests_df, records_df, store),
        run_sql(awkward_dir, get_reference_sql("replay_load_runs")),
    )
    assert list_data_files(tmp_path / "store" / "locations") == location_files
    source_keys_sql = (
        "SELECT record_id, generate_subscripts(data, 1) FROM raw_locations"
    )
    assert_same_rows(
        store.facts.read().select(*STORED_ORDER), run_sql(awkward_dir, source_keys_sql)
    )


def test_replay_processes_long_queue_in_batches(spark, awkward_dir, store):
    requests_df, records_df = read_inputs(
        spark, awkward_dir, "run_requests", "raw_locations"
    )
    assert requests_df.count() > 3
    replayed_df = loading.replay_runs(requests_df, records_df, store, block_runs=3)
    assert_same_rows(
        replayed_df, run_sql(awkward_dir, get_reference_sql("replay_load_runs"))
    )


def test_rejected_files_are_quarantined_with_their_bodies(spark, awkward_dir, tmp_path):
    quarantine = Table(spark, str(tmp_path))
    loading.validate_files(read_input(spark, awkward_dir, "feed_files"), quarantine)
    expected_sql = f"""SELECT file_id, body, verdict FROM ({get_reference_sql("validate_feed_files")}) JOIN feed_files USING (file_id)
                   WHERE verdict <> 'accepted'"""
    assert_same_rows(
        quarantine.read().select("file_id", "body", "verdict"),
        run_sql(awkward_dir, expected_sql),
    )


def test_keys_differing_only_by_case_map_to_stable_columns_across_loads(spark, store):
    for key in ("Remark", "remark", "Remark"):
        records_df = create_dataframe(
            spark,
            [{"record_id": 1, "location": "Alba", "data": [{key: key}]}],
            "raw_locations",
        )
        loading.load_records(records_df, store, append=True)
    column_by_key = {
        key: name for name, key in get_column_key_mapping(store.facts.schema).items()
    }
    assert column_by_key["Remark"] == "Remark"
    facts_df = store.facts.read().select(
        column_by_key["Remark"], column_by_key["remark"]
    )
    assert_same_rows(facts_df, [("Remark", None), ("Remark", None), (None, "remark")])


def test_flatten_preserves_special_keys_and_values_and_parses_json_once(spark):
    edge_cases = [
        "",
        " ",
        "null",
        "1.50",
        '{"a": 1}',
        "\\u0041\\",
        "\x00\n\r\t",
        "\U0001f30d",
    ]
    edge_cases += ["a.b", "A.B", "`", "é" * 900]
    keys = [*edge_cases, "_corrupt_record", "_values", "key0", "date"]
    entries = [dict.fromkeys(keys, value) for value in [*edge_cases, "x" * 25_000]]
    facts_df = flatten(
        create_dataframe(
            spark,
            [{"record_id": 1, "data": [*entries, dict.fromkeys(keys), None]}],
            "raw_locations",
        )
    )
    expected = [
        (1, entry_no, *pair)
        for entry_no, entry in enumerate(entries, start=1)
        for pair in entry.items()
    ]
    assert_same_rows(unpivot_facts(facts_df, STORED_ORDER), expected)
    assert get_physical_plan(facts_df.filter("date > '2021'")).count("from_json") == 1


def test_flatten_raises_when_keys_exceed_column_limit(spark):
    with session_settings(
        spark, {columns.MAX_DISCOVERED_COLUMNS_CONF: "2"}
    ), pytest.raises(ValueError, match="than 2 col"):
        flatten(
            create_dataframe(
                spark,
                [{"record_id": 1, "data": [{"a": "1", "b": "2", "c": "3"}]}],
                "raw_locations",
            )
        )


def test_loads_plain_json_files(spark, store, tmp_path):
    record = {"location": "Alba", "data": [{"date": "2021-05-03", "new_cases": 2.5}]}
    (tmp_path / "feed.json").write_text(json.dumps({"A": record}, indent=2))
    loading.load_feed(read_landed_files(spark, str(tmp_path / "feed.json")), store)
    assert_same_rows(read_cases(store), [("2021-05-03", "2.5")])


def test_load_preserves_previously_rejected_files(spark, store):
    files_df = create_download_df(spark, {"2021-05-03": 3})
    loading.load_feed(files_df, store)
    loading.load_feed(files_df.withColumn("file_id", files_df.file_id + 10), store, DAY)
    assert_same_rows(store.rejected_files.read().select("file_id"), [(2,), (12,)])


def test_flatten_preserves_entry_keys_that_collide_with_source_columns(spark):
    facts_df = flatten(
        create_dataframe(
            spark,
            [{"record_id": 7, "data": [{"record_id": "a", "entry_no": "b"}]}],
            "raw_locations",
        )
    )
    assert_same_rows(
        facts_df.select("record_id", "entry_no", *STORED_ORDER), [("a", "b", 7, 1)]
    )


def test_date_range_filter_prunes_month_partitions(spark, store, tmp_path):
    loading.load_feed(
        create_download_df(spark, {"2021-04-30": 1, "2021-05-31": 2, "2021-06-01": 3}),
        store,
    )
    for file in list_data_files(tmp_path / "store" / "facts"):
        if not file.parent.name.endswith("2021-05"):
            file.write_bytes(b"damaged on purpose")
    may_df = reports(
        store.observations(),
        ["new_cases"],
        since=date(2021, 5, 1),
        before=date(2021, 6, 1),
    )
    assert_same_rows(may_df.select("new_cases"), [(2.0,)])


@pytest.mark.parametrize(
    "name", ["validate_feed_files", "ingest_initial_load", "infer_feed_schema"]
)
def test_streaming_json_parser_matches_reference_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(strict_json, "LONGEST_VARIANT_TEXT", 0)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )


def test_body_exceeding_variant_limit_is_fully_parsed_and_repartitioned(spark):
    record_json = json.dumps(
        {
            "location": "Alba",
            "data": [{"date": "2021-05-03", "remark": "x" * 100_000}] * 10,
        }
    )
    record_keys = sequence(lit(1), col("id") + 140)
    json_members = transform(
        record_keys, lambda key: concat(lit('"'), key, lit(f'":{record_json}'))
    )
    body = concat(lit("{"), array_join(json_members, ","), lit("}")).alias("body")
    files_df = spark.range(0, 1, 1, 1).select(
        col("id").alias("file_id"), lit(200).alias("status_code"), body
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        records_df = explode_feed_records(
            parse_feed(files_df.withColumn("fetched_at", lit(0)))
        )
        entry_counts = records_df.select(spark_partition_id(), size("data")).collect()
    assert (
        sum(count for _, count in entry_counts) == 1400
        and len({partition_id for partition_id, _ in entry_counts}) > 1
    )

"""Check physical plans for performance regressions that small datasets would not reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from spinledger.plans import charts, dashboard, ingest, listeners, messages
from spinledger.toolkit import joins
from tests.support import get_executed_plan, collect_sorted_rows, settings

# Force many input splits to simulate a large table.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "100"}


@pytest.fixture
def plan(spark, test_data):
    def get_plan(query):
        with settings(
            spark, SMALL_SPLITS_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            return get_executed_plan(query(spark, str(test_data / "sf0.01")))

    return get_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (dashboard.listening_totals, {"duration_ms"}),
        (dashboard.leaderboard_snapshot, {"seq", "artist_name"}),
        (dashboard.hourly_play_counts, {"play_time", "event_time"}),
        (messages.normalize_events, {"seq", "msg_value"}),
        (messages.partition_skew, {"seq", "topic", "topic_partition", "msg_key"}),
        (listeners.listening_streaks, {"listener_id", "ts", "ms_played"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan, query, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(query))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "query",
    [
        messages.normalize_events,
        messages.artist_duration_pairs,
        dashboard.timed_events,
        ingest.ingest_timestamp,
    ],
)
def test_parsing_avoids_shuffles_and_python_udfs(plan, query):
    assert not re.search("Exchange|Python|Pandas", plan(query))


@pytest.mark.parametrize(
    "query",
    [
        messages.normalize_events,
        messages.artist_duration_pairs,
        messages.path_reconciliation,
    ],
)
def test_valid_message_is_parsed_once(plan, query):
    assert plan(query).count("from_json(StructField(items") == 1


def test_timestamp_is_parsed_once(plan):
    assert plan(dashboard.tumbling_artist_duration).count("regexp_extract") == 1


@pytest.mark.parametrize(
    "query",
    [dashboard.top_artists, dashboard.recent_events, dashboard.leaderboard_snapshot],
)
def test_top_n_avoids_global_sort(plan, query):
    assert "TakeOrderedAndProject" in plan(query)


@pytest.mark.parametrize(
    "query",
    [
        charts.artist_top_tracks,
        charts.top_tracks_and_albums,
        listeners.listener_top_artists,
    ],
)
def test_top_n_per_group_applies_limit_before_shuffle(plan, query):
    assert re.search("WindowGroupLimit .* Partial", plan(query))


@pytest.mark.parametrize(
    "query",
    [
        charts.track_skip_rates,
        charts.event_lateness_profile,
        charts.artist_play_spikes,
        listeners.listener_year_summary,
        ingest.history_to_events,
    ],
)
def test_multi_step_query_scans_base_table_once(plan, query, monkeypatch):
    step_plans = []

    def write_spy(writer, path, original_write=DataFrameWriter.parquet):
        step_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    step_plans.append(plan(query))
    assert len(re.findall(r"FileScan .*/sf0\.01/", "\n".join(step_plans))) == 1


@pytest.mark.parametrize("hub_rows", [100, 2000])
def test_repeated_lookup_shuffles_only_lookup_table(spark, monkeypatch, hub_rows):
    monkeypatch.setattr(joins, "HUB_ROWS", hub_rows)
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id % 50) AS key", "id")
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    no_auto_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_auto_broadcast, joins.repeated_lookup(skewed_df, "key") as join_lookup:
        joined_df = join_lookup(lookup_df).select("key", "id", "value")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            joins.lookup_join(skewed_df, lookup_df, "key")
        )
        assert (
            "Exchange"
            not in get_executed_plan(joined_df).partition("InMemoryTableScan")[0]
        )

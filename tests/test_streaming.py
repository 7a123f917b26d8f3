"""Streaming jobs produce the same final result regardless of micro-batch boundaries or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from statistics import median

import pytest

from cytotally.schema import POPULATIONS, InvalidInput
from cytotally.sources import journal
from cytotally.sources.journal import Journal, batches_dir
from cytotally.sources.releases import publishing
from cytotally.sources.tables import Store
from cytotally.streaming import (
    deliveries,
    deliveries_sql,
    files,
    readings,
    readings_sql,
)
from cytotally.streaming.runner import Pace
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows, collect_tuples
from tests.support.datasets import (
    make_edge_case_tables,
    read_rows,
    make_reading,
    write_table,
)
from tests.support.faults import fail_after_publishing, fail_before_publishing
from tests.test_csv_files import expected_ledger


def expected_statistics(data_dir):
    valid_rows = (
        row
        for row in read_rows(data_dir, "sample_sheet")
        if not brute_force.has_negative_count(row)
    )
    rows = brute_force.filter_arm_observations(
        brute_force.sheet_frequencies(
            brute_force.filter_study_cohort(brute_force.latest_rows(valid_rows))
        )
    )
    for key, (responders, non_responders) in brute_force.groups_with_both_arms(
        rows, "population"
    ).items():
        u_statistic, p_value, _ = brute_force.rank_test(
            responders, non_responders, exact=False
        )
        yield *key, len(responders), len(non_responders), u_statistic, round(
            p_value, 4
        ), float(median(responders)), float(median(non_responders)), p_value < 0.05


STREAMS = {
    files.stream_file_intake: ("csv_files", expected_ledger),
    deliveries.stream_sheet_load: ("sample_sheet", deliveries_sql.LOADED_TABLES),
    deliveries.stream_response_statistics: ("sample_sheet", expected_statistics),
    deliveries.stream_baseline_breakdown: (
        "sample_sheet",
        deliveries_sql.BASELINE_BREAKDOWN,
    ),
    deliveries.stream_outlier_alerts: ("sample_sheet", deliveries_sql.OUTLIER_ALERTS),
    readings.stream_sample_frequencies: ("count_feed", readings_sql.SAMPLE_FREQUENCIES),
    readings.stream_feed_quality: ("count_feed", readings_sql.FEED_QUALITY),
    readings.stream_incomplete_samples: ("count_feed", readings_sql.INCOMPLETE_SAMPLES),
}


def assert_final_result(result_df, expected, data_dir):
    if isinstance(expected, str):
        assert_matches_sql(result_df, expected, data_dir)
    else:
        assert_rows(result_df, expected(data_dir))


@pytest.mark.parametrize("stream", STREAMS)
def test_single_batch_matches_expected(spark, trial_dir, stream):
    assert_final_result(stream(spark, trial_dir), STREAMS[stream][1], trial_dir)


@pytest.mark.parametrize("stream", STREAMS)
def test_multiple_batches_with_restarts_match_expected(
    spark, tmp_path, output_dir, monkeypatch, stream
):
    monkeypatch.setattr(journal, "BATCHES_PER_SNAPSHOT", 2)
    source_table, expected = STREAMS[stream]
    tables = make_edge_case_tables()
    data_dir = str(tmp_path)
    for name, rows in tables.items():
        if name != source_table:
            write_table(tmp_path / f"{name}.parquet", name, rows)

    def write_source_file(part):
        write_table(
            tmp_path / f"{source_table}.parquet" / f"{part}.parquet",
            source_table,
            tables[source_table][part::4],
        )

    write_source_file(0)
    with fail_after_publishing():
        stream(spark, data_dir, output_dir)
    write_source_file(1)
    with fail_before_publishing():
        stream(spark, data_dir, output_dir)
    write_source_file(2)
    write_source_file(3)
    assert_final_result(
        stream(spark, data_dir, output_dir, pace=Pace(files_per_batch=1)),
        expected,
        data_dir,
    )

    output_journal = Journal.open(spark, output_dir)
    assert len(output_journal.releases) >= 3
    if stream is deliveries.stream_sheet_load:
        rejected_ids = [
            (row["row_id"],)
            for row in tables[source_table]
            if not brute_force.meets_row_rules(row)
        ]
        assert_rows(
            output_journal.appended(deliveries.QUARANTINE).select("row_id"),
            rejected_ids,
        )
        expected_projects = {
            (row["project"],)
            for row in tables[source_table]
            if brute_force.meets_row_rules(row)
        }
        assert_rows(Store.open(spark, output_dir).projects, expected_projects)
    if stream is files.stream_file_intake:
        expected_counts = [
            sum(entry[column] for entry in expected(data_dir)) for column in (3, 4)
        ]
        assert [
            output_journal.appended(table).count()
            for table in (files.LANDING, files.REFUSED)
        ] == expected_counts


def test_alert_is_raised_after_one_day_then_updated_or_retracted(
    spark, tmp_path, output_dir
):
    def ingest_and_get_alerts(*rows):
        write_table(
            Path(tmp_path, "count_feed.parquet", f"{rows[0]['reading_id']}.parquet"),
            "count_feed",
            list(rows),
        )
        alerts_df = readings.stream_incomplete_samples(
            spark, str(tmp_path), output_dir, feed_ended=False
        )
        return {
            sample: (missing, completed_at)
            for sample, _, missing, completed_at in collect_tuples(alerts_df)
        }

    initial_keys = [
        (sample, population)
        for sample in ("late", "delayed")
        for population in POPULATIONS[:4]
    ]
    initial_readings = [
        make_reading(reading_id, *key, 5) for reading_id, key in enumerate(initial_keys)
    ]
    assert (
        ingest_and_get_alerts(
            *initial_readings, make_reading(10, "new", "b_cell", 5, 24)
        )
        == {}
    )

    open_alert = (["monocyte"], None)
    assert ingest_and_get_alerts(make_reading(11, "new", "nk_cell", 5, 25)) == {
        "late": open_alert,
        "delayed": open_alert,
    }

    late_reading = make_reading(12, "late", "monocyte", 5, 30)
    final_alerts = ingest_and_get_alerts(
        late_reading, make_reading(13, "delayed", "monocyte", 5, 24)
    )
    assert final_alerts == {"late": (["monocyte"], late_reading["received_at"])}


def test_end_of_feed_stores_alerts_for_incomplete_samples(spark, tmp_path, output_dir):
    def ingest_and_get_stored_alerts(part, populations):
        rows = [
            make_reading(10 * part + offset, "s1", population, 5)
            for offset, population in enumerate(populations)
        ]
        write_table(
            tmp_path / "count_feed.parquet" / f"{part}.parquet", "count_feed", rows
        )
        readings.stream_incomplete_samples(spark, str(tmp_path), output_dir)
        return collect_tuples(
            Journal.open(spark, output_dir)
            .current(readings.ALERTS)
            .select("sample", "missing")
        )

    assert ingest_and_get_stored_alerts(0, POPULATIONS[:3]) == [
        ("s1", ["monocyte", "nk_cell"])
    ]
    assert ingest_and_get_stored_alerts(1, ["nk_cell"]) == [("s1", ["monocyte"])]


def test_small_batch_state_lookup_pushes_down_key_filter(
    spark, awkward_dir, output_dir, monkeypatch, capsys
):
    deliveries.stream_response_statistics(spark, awkward_dir, output_dir)
    state = Journal.open(spark, output_dir)
    keys_df = (
        state.current(deliveries.LATEST_ROWS)
        .select("sample")
        .orderBy("sample")
        .limit(3)
    )
    matched_df = state.current(deliveries.LATEST_ROWS, keys_df)
    matched_df.explain()
    assert "PushedFilters: [In(sample" in capsys.readouterr().out
    monkeypatch.setattr(journal, "MOST_LOOKUPS", 2)
    assert_rows(
        state.current(deliveries.LATEST_ROWS, keys_df), collect_tuples(matched_df)
    )


def test_running_stream_ingests_new_files(spark, tmp_path, output_dir):
    def write_file_and_await_batch(batch_number):
        write_table(
            tmp_path / "upload",
            "count_feed",
            [make_reading(batch_number, "s1", "b_cell", 10 * batch_number)],
        )
        (tmp_path / "upload").rename(
            tmp_path / "count_feed.parquet" / f"{batch_number}.parquet"
        )
        deadline = time.monotonic() + 60
        while len(Journal.open(spark, output_dir).releases) < batch_number:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    (tmp_path / "count_feed.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        trigger_config = Pace(watch_every="1 second")
        stream_future = pool.submit(
            readings.stream_feed_quality,
            spark,
            str(tmp_path),
            output_dir,
            trigger_config,
        )
        try:
            write_file_and_await_batch(1)
            write_file_and_await_batch(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(stream_future.result().select("readings", "mean_count")) == [
        (2, 15.0)
    ]


def test_resume_without_checkpoint_raises(spark, awkward_dir, output_dir):
    with publishing(spark, batches_dir(output_dir)):
        pass
    with pytest.raises(InvalidInput, match="no checkpoint"):
        readings.stream_feed_quality(spark, awkward_dir, output_dir)

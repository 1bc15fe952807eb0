"""Tests that jobs produce the same tables however their loads are batched, rerun or interrupted."""

from __future__ import annotations

import csv
import math
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from fleetgauge.jobs.curation import Curation
from fleetgauge.jobs.registry import Registry
from fleetgauge.jobs.series_summary import SeriesSummary
from fleetgauge.jobs.site_reports import SiteReports
from fleetgauge.jobs.uplink_ingest import UplinkIngest
from fleetgauge.jobs.validation import Validation
from fleetgauge.queries.catalog import get_all_queries
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import read_table
from tests.odd_fleet import write_tables
from tests.rows import at, column, device, reading, table, collect_tuples

QUERIES = get_all_queries()


def test_late_row_at_previous_cutoff_is_processed_exactly_once(spark, tmp_path):
    job = SeriesSummary(spark, str(tmp_path))
    tied_ts = at(hours=1)
    rows = [
        reading(1, at()),
        reading(2, tied_ts),
        reading(3, tied_ts),
        reading(4, tied_ts),
    ]
    rows.append(reading(5, at(hours=2)))
    for n_arrived, cutoff in [
        (2, tied_ts),
        (3, tied_ts),
        (3, tied_ts),
        (5, at(hours=2)),
        (5, at(hours=3)),
    ]:
        job.update(table(spark, "readings", rows[:n_arrived] * 2), cutoff)
        assert column(job.days.read(), "n_readings") == [n_arrived]


@pytest.mark.parametrize("job_type", [Curation, Validation])
def test_job_scans_source_once_for_all_loads_and_tables(spark, tmp_path, job_type):
    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    n_read = spark.sparkContext.accumulator(0)
    df = table(spark, "readings", [reading(day, at(days=day)) for day in range(6)])
    lookups = [table(spark, "devices", [device(1)]), table(spark, "metric_specs", [])]
    lookups = lookups if job_type is Validation else lookups[:1]
    cutoffs = [at(days=day) for day in (1, 3, 5)]
    job_type(spark, str(tmp_path)).update(
        df.mapInArrow(count_rows, df.schema), *lookups, *cutoffs
    )
    assert n_read.value == 6


def test_load_prunes_partitions_of_date_partitioned_source(spark, tmp_path):
    df = table(
        spark, "readings", [reading(day, at(days=day, hours=1)) for day in range(4)]
    )
    source = tmp_path / "readings.parquet"
    dated_df = df.selectExpr("*", "date(received_at) AS received_date")
    dated_df.write.partitionBy("received_date").parquet(str(source))
    job = SeriesSummary(spark, str(tmp_path / "store"))
    job.update(read_table(spark, str(tmp_path), "readings"), at(days=1))
    # Add deliberately corrupt files to the partitions just outside the next load's date range.
    for day in (0, 3):
        (source / f"received_date={at(days=day).date()}" / "broken.parquet").write_text(
            "broken"
        )
    job.update(read_table(spark, str(tmp_path), "readings"), at(days=2, hours=12))
    assert column(job.days.read(), "n_readings") == [1, 1, 1]


def test_invalid_messages_and_samples_are_quarantined_with_payload_and_reason(
    spark, tmp_path
):
    # Deliberately malformed synthetic payloads.
    payloads = [
        '{"ts":1,"sam',
        '{"ts":"1","samples":[]}',
        '{"ts":1,"samples":{}}',
        '{"ts":1,"samples":[{"value":1},{"metric":"t","value":212,"unit":"F"},{"metric":"t"}]}',
        '{"ts":1,"samples":[]}',
    ]
    uplinks = [(n, 1, 9, at(), n, -70, payload) for n, payload in enumerate(payloads)]
    job = UplinkIngest(spark, str(tmp_path))
    job.update(table(spark, "uplinks", uplinks), at())
    assert collect_tuples(
        job.measurements.read(), "uplink_id", "sample_no", "value"
    ) == [(3, 1, 100.0)]
    assert collect_tuples(
        job.quarantine.read(), "uplink_id", "sample_no", "reason", "payload"
    ) == [
        (0, None, "not_a_json_object", payloads[0]),
        (1, None, "bad_ts", payloads[1]),
        (2, None, "bad_samples", payloads[2]),
        (3, 0, "bad_metric", payloads[3]),
        (3, 2, "bad_value", payloads[3]),
    ]


def test_late_reading_updates_only_its_date_partition(spark, tmp_path):
    rows = [
        reading(1, at()),
        reading(2, at(days=1)),
        reading(3, at(), 5.0, received_at=at(days=9)),
    ]
    job = SeriesSummary(spark, str(tmp_path))
    job.update(table(spark, "readings", rows), at(days=1))
    second_day_dirs = job.days.folders([str(at(days=1).date())])
    job.update(table(spark, "readings", rows), at(days=9))
    assert (
        second_day_dirs
        and job.days.folders([str(at(days=1).date())]) == second_day_dirs
    )
    assert collect_tuples(job.days.read(), "n_readings", "total_value", "n_late") == [
        (1, 1, 0),
        (2, 6, 1),
    ]


def test_out_of_order_change_does_not_restore_deleted_device(spark, tmp_path):
    changes = [
        (2, 1, at(hours=2), True, None, None, None, at(hours=2)),
        (1, 1, at(hours=1), False, 5, "b2", "2.0", at(days=3)),
    ]
    job = Registry(spark, str(tmp_path))
    job.start_from(table(spark, "devices", [device(1), device(2)]))
    for day in (1, 3):
        job.update(table(spark, "device_changes", changes), at(days=day))
    assert column(job.devices(), "device_id") == [2]


def test_reading_after_edition_cutoff_is_included_in_next_edition(spark, tmp_path):
    job = SiteReports(spark, str(tmp_path))
    rows = [reading(n, at(hours=n)) for n in (1, 2)]
    static_inputs = table(spark, "devices", [device(1)]), table(
        spark, "device_changes", []
    )
    for hours in (1, 2, 30):
        job.update(table(spark, "readings", rows), *static_inputs, at(hours=hours))
    revisions = collect_tuples(
        job.log.read(), "edition_date", "revision_no", "n_readings"
    )
    assert revisions == [(at().date(), 1, 1), (at(days=1).date(), 2, 2)]
    assert collect_tuples(job.current.read()) == collect_tuples(job.log.read())[1:]


def test_site_reports_scan_new_readings_only_to_store_them(spark, tmp_path, capsys):
    readings = table(spark, "readings", [reading(1, at(hours=1))])
    changes = table(
        spark, "device_changes", [(1, 1, at(), False, 2, "a1", "1.0", at())]
    )
    job = SiteReports(spark, str(tmp_path))
    df_class = type(readings)
    with (
        patch.object(
            df_class, "first", autospec=True, side_effect=df_class.first
        ) as first_spy,
        patch.object(
            StoredTable, "append", autospec=True, side_effect=StoredTable.append
        ) as append_spy,
    ):
        job.update(readings, table(spark, "devices", [device(1)]), changes, at(days=1))
    assert collect_tuples(job.log.read(), "site_id", "n_readings") == [(2, 1)]
    input_files = [
        file for call in first_spy.call_args_list for file in call.args[0].inputFiles()
    ]
    assert not [file for file in input_files if "/loads/" in file]
    append_spy.call_args_list[1].args[1].explain("formatted")
    assert "PushedFilters: [IsNotNull(change_id)]" in capsys.readouterr().out


def test_site_reports_handle_nulls_and_single_source_or_empty_loads(spark, tmp_path):
    rows = [
        reading(1, at(), 2.0),
        reading(2, at(), None),
        reading(3, None, received_at=at()),
    ]
    rows += [
        reading(4, at(), device_id=None),
        reading(5, at(), 4.0, device_id=2, metric=None),
    ]
    changes = [(1, 1, at(), False, 2, None, None, at(days=2))]
    job = SiteReports(spark, str(tmp_path))
    job.update(
        table(spark, "readings", rows * 2),
        table(spark, "devices", [device(1), device(2)]),
        table(spark, "device_changes", changes * 2),
        *(at(days=day) for day in (2, 0, 1)),
    )
    columns = (
        "site_id",
        "metric",
        "edition_date",
        "revision_no",
        "n_readings",
        "mean_value",
    )
    assert collect_tuples(job.log.read(), *columns) == [
        (1, None, at().date(), 1, 1, 4.0),
        (1, "power", at().date(), 1, 1, 2.0),
        (1, "power", at(days=2).date(), 2, 0, None),
        (2, "power", at(days=2).date(), 1, 1, 2.0),
    ]
    assert collect_tuples(job.current.read(), "site_id", "n_readings") == [
        (1, 0),
        (1, 1),
        (2, 1),
    ]


def test_erased_device_is_removed_from_all_data_files(spark, tmp_path):
    tables = {
        "readings": [reading(n, at(), device_id=n) for n in (1, 2)],
        "uplinks": [(1, 2, 1, at(), 0, -70, None), (2, 1, 2, at(), 0, -70, None)],
        "radio_links": [(2, 1, at(), 5), (2, 3, at(), 5)],
        "device_changes": [(1, 1, at(), True, None, None, None, at())],
    }
    store = tmp_path / "store"
    audit = QUERIES["erase_deleted_devices"](
        spark, write_tables(tmp_path, tables), str(store)
    )
    assert collect_tuples(audit) == [
        ("radio_links", 2, 2, 1, 0),
        ("readings", 1, 1, 0, 0),
        ("readings", 2, 1, 1, 0),
        ("uplinks", 1, 1, 0, 0),
        ("uplinks", 2, 1, 1, 1),
    ]
    files = set(store.rglob("*.parquet")) - set(store.glob("audit/**/*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    ids = {
        row.get(name)
        for row in rows
        for name in ("device_id", "neighbor_id", "gateway_id")
    }
    assert ids == {2, 3, None}

"""Daily aggregates per site, with numbered revisions when late data changes published results."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, time_literal, utc_date
from fleetgauge.operators.editions import (
    AGGREGATE_KEY,
    preaggregate_readings,
    aggregate_by_edition,
    assign_sites_by_edition,
)
from fleetgauge.operators.readings import MEASUREMENT_COLUMNS, filter_usable
from fleetgauge.plans.sizing import bounded_tasks
from fleetgauge.sources.loads import Load, Loads
from fleetgauge.sources.scratch import materialize, release
from fleetgauge.sources.stored_table import StoredTable

_READING_FIELDS = "reading_id bigint, metric string, ts timestamp_ntz, value double"
_CHANGE_FIELDS = (
    "change_id bigint, changed_at timestamp_ntz, is_delete boolean, site_id bigint"
)
_COMMON_FIELDS = "device_id bigint, edition_date date"
_EVENT_SCHEMA = f"row_id struct<is_change:boolean,id:bigint>, {_READING_FIELDS}, {_CHANGE_FIELDS}, {_COMMON_FIELDS}"
REVISION_SCHEMA = (
    "site_id bigint, metric string, reading_date date, edition_date date, revision_no int, "
    "n_readings bigint, mean_value double"
)


class SiteReports:
    """Maintains the revision ``log`` and the ``current`` aggregates under ``path``.

    There is one report edition per arrival date. Each load recomputes only the reading dates
    affected by its readings or device changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = Loads(spark, f"{path}/loads", _EVENT_SCHEMA)
        readings_spec = (
            f"{_READING_FIELDS}, {_COMMON_FIELDS}, reading_date date",
            "reading_date",
        )
        self._readings = StoredTable(spark, f"{path}/readings", *readings_spec)
        self._changes = StoredTable(
            spark, f"{path}/changes", f"{_CHANGE_FIELDS}, {_COMMON_FIELDS}"
        )
        self.log = StoredTable(spark, f"{path}/log", REVISION_SCHEMA, "edition_date")
        self.current = StoredTable(
            spark, f"{path}/current", REVISION_SCHEMA, "reading_date"
        )

    def update(
        self,
        readings: DataFrame,
        devices: DataFrame,
        changes: DataFrame,
        *cutoffs: datetime,
    ) -> None:
        """Publish editions up to the last cutoff; earlier cutoffs are rounded up to end of day.

        Published editions are immutable, so later arrivals on the same date go into the next one.
        """
        reading_events = filter_usable(readings).selectExpr(
            "struct(false AS is_change, reading_id AS id) AS row_id",
            *MEASUREMENT_COLUMNS,
            "received_at",
        )
        change_events = changes.drop("model", "firmware").selectExpr(
            "struct(true AS is_change, change_id AS id) AS row_id", "*"
        )
        events = reading_events.unionByName(change_events, allowMissingColumns=True)
        previous_cutoff = self._loads.through
        arrival_date = utc_date(F.col("received_at"))
        next_date = F.date_add(utc_date(time_literal(previous_cutoff)), 1)
        events = events.withColumn("edition_date", F.greatest(arrival_date, next_date))
        dates = {
            cutoff.date()
            for cutoff in cutoffs
            if not previous_cutoff or cutoff.date() > previous_cutoff.date()
        }
        load_cutoffs = (
            min(datetime.combine(date, time.max), max(cutoffs)) for date in dates
        )
        self._take_in(events, devices, sorted(load_cutoffs))

    def _take_in(
        self, events: DataFrame, devices: DataFrame, cutoffs: list[datetime]
    ) -> None:
        # No edition spans two loads, so a load's editions start the day after the previous cutoff.
        starts = [
            cutoff + DAY if cutoff else datetime.min
            for cutoff in [self._loads.through, *cutoffs][:-1]
        ]
        first_editions = {
            load_number: start.date().isoformat()
            for load_number, start in enumerate(starts, self._loads.n_loads + 1)
        }
        for load in self._loads.take(events, cutoffs):
            self._publish(load, devices, first_editions.get(load.number))

    def _publish(
        self, load: Load, devices: DataFrame, first_edition: str | None
    ) -> None:
        """Publish one load. ``first_edition`` is None when resuming an interrupted load."""
        events = load.rows.withColumn("reading_date", utc_date(F.col("ts")))
        existing_folders = set(self._readings.folders())
        for table, id_col in (
            (self._readings, "reading_id"),
            (self._changes, "change_id"),
        ):
            if load.is_new_to(table):
                # Unlike dropna, this filter pushes down to Parquet, skipping the other feed's files.
                table.append(
                    events.where(F.isnotnull(id_col)), load.number, staged=True
                )
        if first_edition:
            new_folders = set(self._readings.folders()) - existing_folders
            dates = [folder.rpartition("=")[2] for folder in new_folders]
        else:
            first_edition, dates = events.selectExpr(
                "string(min(edition_date))", "collect_set(string(reading_date))"
            ).first()
        is_new = F.col("edition_date") >= first_edition
        changes = self._changes.read()
        min_change_date = (
            changes.where(is_new).selectExpr("string(date(min(changed_at)))").first()[0]
        )
        if min_change_date:
            # ISO dates sort lexicographically, except for years beyond 9999, which have a "+" prefix.
            stored_dates = self._readings.partitions()
            dates += [
                day for day in stored_dates if day >= min_change_date or day[0] == "+"
            ]

        if load.is_new_to(self.log):
            readings = self._readings.read(dates)
            with bounded_tasks(readings):
                partial_aggs = materialize(
                    preaggregate_readings(readings, changes), "bundles"
                )
            with_sites = assign_sites_by_edition(partial_aggs, devices, changes)
            revision_offset = F.row_number().over(
                Window.partitionBy(*AGGREGATE_KEY).orderBy("edition_date")
            )
            revisions = (
                aggregate_by_edition(with_sites)
                .where(is_new)
                .join(
                    self.current.read(dates).select(*AGGREGATE_KEY, "revision_no"),
                    list(AGGREGATE_KEY),
                    "left",
                )
                .withColumn(
                    "revision_no", F.zeroifnull("revision_no") + revision_offset
                )
            )
            self.log.append(revisions, load.number)
            release(partial_aggs)
        if load.is_new_to(self.current):
            editions = [day for day in self.log.partitions() if day >= first_edition]
            self.current.merge(
                self.log.read(editions), _get_latest_revisions, load.number
            )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("edition_date", "revision_no", "n_readings", "mean_value"))
    return (
        revisions.groupBy(*AGGREGATE_KEY)
        .agg(latest.alias("last"))
        .select(*AGGREGATE_KEY, "last.*")
    )

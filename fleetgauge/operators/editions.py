"""Point-in-time daily site aggregates. Each edition uses only the data received by its date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.operators.readings import SERIES_KEY, SERIES_ORDER
from fleetgauge.operators.registry import CHANGE_ORDER
from fleetgauge.plans.joins import as_of_join, lookup_join

AGGREGATE_KEY = ("site_id", "metric", "reading_date")


def preaggregate_readings(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate readings that always share a site assignment into a count ``n`` and sum ``total``.

    Readings in a group have the same series, date and ``edition_date``, with no device change
    between them. Their minimum ``reading_id`` and ``ts`` can therefore represent the group in
    :func:`assign_sites_by_edition`.
    """
    change_dates = changes.select(
        "device_id", utc_date(F.col("changed_at")).alias("date")
    )
    change_dates = change_dates.distinct().withColumn("has_change", F.lit(True))
    readings_with_date = readings.withColumn("date", utc_date(F.col("ts")))
    return (
        lookup_join(readings_with_date, change_dates, "device_id", "date")
        .withColumn("instant", F.when(F.col("has_change"), F.col("ts")))
        .groupBy(*SERIES_KEY, "date", "edition_date", "instant")
        .agg(
            *(F.min(name).alias(name) for name in SERIES_ORDER),
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
        )
        .drop("date", "instant")
    )


def assign_sites_by_edition(
    readings: DataFrame, devices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Assign each reading a ``site_id``, valid from ``edition_date`` to ``until`` (exclusive).

    Readings and changes must be deduplicated and carry the ``edition_date`` on which they became
    available. A reading is assigned a site in its first edition, then reassigned in each later
    edition that contains a change to its device.
    """
    edition_date = F.col("edition_date")
    change_editions = changes.groupBy("device_id").agg(
        F.collect_set(edition_date).alias("news")
    )
    applicable_editions = F.filter("news", lambda date: date >= edition_date)
    versions = lookup_join(changes, change_editions, "device_id").select(
        "device_id",
        F.explode(applicable_editions).alias("as_of"),
        *CHANGE_ORDER,
        F.when(~F.col("is_delete"), F.col("site_id")).alias("site_id"),
    )
    readings_with_site = lookup_join(
        readings, devices.select("device_id", "site_id"), "device_id"
    )
    enriched_readings = lookup_join(
        readings_with_site, change_editions, "device_id", sample_from=readings
    )
    reading_editions = (
        enriched_readings.dropna(subset="news")
        .withColumn(
            "edition_date",
            F.explode(F.array_union(F.array(edition_date), applicable_editions)),
        )
        .withColumn(
            "as_of", F.array_max(F.filter("news", lambda date: date <= edition_date))
        )
        .drop("news")
    )
    resolved_site_id = F.when(F.isnull("version"), F.col("site_id")).otherwise(
        F.col("version.site_id")
    )
    edition_window = Window.partitionBy("reading_id").orderBy(edition_date)
    versioned_assignments = (
        as_of_join(
            reading_editions,
            versions,
            ["device_id", "as_of"],
            SERIES_ORDER,
            CHANGE_ORDER,
        )
        .withColumn("site_id", resolved_site_id)
        .withColumn(
            "stays", F.col("site_id").eqNullSafe(F.lag("site_id").over(edition_window))
        )
        .where("NOT stays")
        .select(
            *readings.columns,
            "site_id",
            F.lead(edition_date).over(edition_window).alias("until"),
        )
    )
    static_assignments = enriched_readings.where(F.isnull("news")).drop("news")
    return static_assignments.unionByName(
        versioned_assignments, allowMissingColumns=True
    ).dropna(subset="site_id")


def aggregate_by_edition(assigned_readings: DataFrame) -> DataFrame:
    """Compute each aggregate's count and mean for every edition that adds or removes its readings.

    ``assigned_readings`` holds rows from :func:`preaggregate_readings` with sites assigned. Rows
    with the same validity interval are summed first. Each aggregate is recomputed from the groups
    valid in that edition rather than by subtraction, so removing a very large value leaves no
    floating-point error.
    """
    interval_totals = (
        assigned_readings.withColumn("reading_date", utc_date(F.col("ts")))
        .groupBy(*AGGREGATE_KEY, F.col("edition_date").alias("since"), "until")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    edition_date = F.col("edition_date")
    aggregate_window = Window.partitionBy(*AGGREGATE_KEY)
    boundary_dates = F.array_union(
        *(F.collect_set(bound).over(aggregate_window) for bound in ("since", "until"))
    )
    is_in_edition = (F.col("since") <= edition_date) & (
        F.isnull("until") | (edition_date < F.col("until"))
    )
    n, total = (F.sum(F.when(is_in_edition, F.col(name))) for name in ("n", "total"))
    return (
        interval_totals.withColumn("events", boundary_dates)
        .withColumn("edition_date", F.explode("events"))
        .groupBy(*AGGREGATE_KEY, edition_date)
        .agg(F.zeroifnull(n).alias("n_readings"), (total / n).alias("mean_value"))
    )

"""Device activity metrics: sessions, reporting gaps, outages and delivery lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    DAY,
    day_start,
    to_interval_string,
    seconds_between,
    time_literal,
    utc_date,
)
from fleetgauge.functions.quality import has_plausible_timestamp
from fleetgauge.operators.readings import (
    SERIES_KEY,
    SERIES_ORDER,
    filter_timestamped,
    filter_usable,
)
from fleetgauge.operators.registry import join_device_sites
from fleetgauge.plans.joins import lookup_join
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.ranks import percentile, ranked
from fleetgauge.plans.scans import Count, Max, Previous, WindowFrame, Sum
from fleetgauge.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
OFFLINE_THRESHOLD = timedelta(hours=24)


def to_spans(readings: DataFrame) -> DataFrame:
    """Convert each timestamped reading to a zero-length activity span for :func:`merge_spans`."""
    return filter_timestamped(readings).select(
        "device_id",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("n_readings"),
        F.col("reading_id").alias("span_id"),
    )


def preaggregate_spans(readings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate deduplicated readings into one span per device and window for :func:`merge_spans`.

    A tumbling window of length ``gap`` cannot contain a session break, so each window is reduced
    to one row before the shuffle, regardless of the device's data volume.
    """
    time_window = F.window("first_ts", to_interval_string(gap))
    return _joined(to_spans(readings).groupBy("device_id", time_window)).drop("window")


def merge_spans(
    spans: DataFrame, gap: timedelta = SESSION_GAP, may_be_hot: bool = True
) -> DataFrame:
    """Deduplicate each device's spans and merge those that overlap or are at most ``gap`` apart.

    If ``may_be_hot`` is false, hot key sampling is skipped and the spans are read only once.
    """
    sample_source = spans if may_be_hot else spans.limit(0)
    sessionized = (
        order_by_key(
            spans,
            ["device_id"],
            ["first_ts", "span_id"],
            distinct=True,
            sample_from=sample_source,
        )
        .scan(active_until=Max("last_ts", WindowFrame.BEFORE))
        .scan(session_no=Count(F.col("first_ts") - F.col("active_until") > gap))
    )
    return _joined(sessionized.rows.groupBy("device_id", "session_no")).drop(
        "session_no"
    )


def _joined(grouped_spans: GroupedData) -> DataFrame:
    return grouped_spans.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_readings").alias("n_readings"),
        F.min("span_id").alias("span_id"),
    )


def sessionize(readings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each device's readings into sessions, splitting on inactivity longer than ``gap``."""
    return merge_spans(to_spans(readings), gap).drop("span_id")


def reporting_gaps(
    readings: DataFrame, offline_threshold: timedelta = OFFLINE_THRESHOLD
) -> DataFrame:
    """Return pairs of consecutive readings per device more than ``offline_threshold`` apart.

    A tumbling window of that length cannot contain a gap, so each window is reduced to its first
    and last reading before the shuffle. This leaves one row per device and window, regardless of
    data volume.
    """
    sort_key = F.struct(*SERIES_ORDER)
    time_window = F.window("ts", to_interval_string(offline_threshold))
    device_window = Window.partitionBy("device_id").orderBy("first")
    return (
        filter_timestamped(readings)
        .groupBy("device_id", time_window)
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .withColumn("before", F.lag("last").over(device_window))
        .where(F.col("first.ts") - F.col("before.ts") > offline_threshold)
        .select(
            "device_id",
            F.col("before.ts").alias("gap_start"),
            F.col("first.ts").alias("gap_end"),
            F.col("before.reading_id").alias("before_id"),
            F.col("first.reading_id").alias("after_id"),
            seconds_between(F.col("before.ts"), F.col("first.ts")).alias("gap_seconds"),
        )
    )


def availability(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the fraction of expected reports delivered and the longest gap per scheduled device.

    The arrival time range, extended to whole days, is split into slots of the device's
    ``report_seconds``. A slot is filled if it contains the event time of a usable reading. Gaps
    are measured in slots.
    """
    received_at = F.col("received_at")
    start, end = readings.agg(
        day_start(F.min(received_at)), day_start(F.max(received_at)) + DAY
    ).first()
    period_seconds = int((end - start).total_seconds()) if start else 0
    scheduled_devices = devices.where("report_seconds > 0").selectExpr(
        "device_id", "report_seconds", f"{period_seconds} div report_seconds AS n_slots"
    )
    slot, n_slots = F.col("slot"), F.col("n_slots")
    period_readings = filter_usable(readings).where(F.col("ts") >= time_literal(start))
    slots = (
        lookup_join(period_readings, scheduled_devices, "device_id", how="inner")
        .withColumn("seconds", (F.col("ts") - time_literal(start)).cast("bigint"))
        .withColumn("slot", F.expr("seconds div report_seconds"))
        .where(slot < n_slots)
        .select("device_id", "ts", "slot")
    )
    slot_stats = (
        order_by_key(
            slots, ["device_id"], ["ts"], distinct=True, sample_from=period_readings
        )
        .scan(previous=Previous("slot"))
        .rows.where(~slot.eqNullSafe(F.col("previous.slot")))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_filled"),
            F.max(slot - F.zeroifnull(F.col("previous.slot") + 1)).alias(
                "longest_before_last"
            ),
            (F.max(slot) + 1).alias("filled_until"),
        )
    )
    trailing_gap = n_slots - F.zeroifnull("filled_until")
    return scheduled_devices.join(slot_stats, "device_id", "left").select(
        "device_id",
        "n_slots",
        F.zeroifnull("n_filled").alias("n_filled"),
        F.try_divide(F.zeroifnull("n_filled"), n_slots).alias("availability"),
        F.greatest("longest_before_last", trailing_gap).alias("longest_lapse"),
    )


def site_outages(
    readings: DataFrame,
    devices: DataFrame,
    offline_threshold: timedelta = OFFLINE_THRESHOLD,
) -> DataFrame:
    """Find intervals in which at least two, and at least half, of a site's devices were offline.

    Each reporting gap emits +1 at its start and -1 at its end. The running sum of these deltas
    gives the number of offline devices at any time.
    """
    gaps = join_device_sites(
        reporting_gaps(readings.where(has_plausible_timestamp()), offline_threshold),
        devices,
    )
    site_sizes = devices.groupBy("site_id").agg(F.count("*").alias("n_devices"))
    deltas = (
        gaps.selectExpr(
            "site_id", "stack(2, gap_start, 1, gap_end, -1) AS (moment, step)"
        )
        .groupBy("site_id", "moment")
        .agg(F.sum("step").alias("step"))
    )
    deltas = lookup_join(materialize(deltas, "silence-steps"), site_sizes, "site_id")
    min_offline = F.greatest(F.lit(2), F.col("n_devices") / 2)
    is_down = F.col("n_silent") >= min_offline
    was_down = F.col("n_silent") - F.col("step") >= min_offline
    return (
        order_by_key(deltas, ["site_id"], ["moment"])
        .scan(n_silent=Sum("step"))
        .where(is_down | was_down)
        .scan(outage_no=Count(~was_down))
        .rows.groupBy("site_id", "outage_no")
        .agg(
            F.min("moment").alias("outage_start"),
            F.max("moment").alias("outage_end"),
            F.max("n_devices").alias("n_devices"),
            F.max("n_silent").alias("peak_silent"),
        )
        .drop("outage_no")
    )


def delivery_lag(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute exact delivery lag percentiles and out-of-order counts per model and arrival date.

    A reading is out of order if another in its series has a later event time but arrived earlier.
    """
    ts = F.col("ts")
    received_at = F.col("received_at")
    group_keys = ("model", "received_date")
    plausible_readings = readings.where(has_plausible_timestamp()).select(
        *SERIES_KEY, "received_at", *SERIES_ORDER
    )
    # Ties on arrival time are sorted by ts, so they are never out of order relative to each other.
    deliveries = (
        order_by_key(
            plausible_readings,
            SERIES_KEY,
            ["received_at", *SERIES_ORDER],
            distinct=True,
        )
        .scan(newest=Max("ts"))
        .rows.select(
            "device_id",
            "reading_id",
            utc_date(received_at).alias("received_date"),
            seconds_between(ts, received_at).alias("lag"),
            (F.col("newest") > ts).alias("is_overtaken"),
        )
    )
    models = devices.select("device_id", "model")
    deliveries = lookup_join(
        deliveries, models, "device_id", sample_from=readings
    ).drop("device_id")
    return (
        ranked(materialize(deliveries, "deliveries"), group_keys, "lag", "reading_id")
        .rows.groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if("is_overtaken").alias("n_out_of_order"),
            percentile("lag", 50).alias("p50_seconds"),
            percentile("lag", 99).alias("p99_seconds"),
            F.max("lag").alias("max_seconds"),
        )
    )


def clock_offsets(
    readings: DataFrame,
    tolerance: timedelta = timedelta(minutes=1),
    min_deliveries: int = 5,
) -> DataFrame:
    """Find devices whose clock offset exceeds ``tolerance``; positive means the clock is ahead.

    Buffering and backlogs can only make readings appear older, so each delivery's offset uses its
    latest reading, and a device's offset is the 80th percentile across its deliveries. This matches
    the clock error as long as 20% of deliveries arrive without delay and fewer than 20% have
    timestamps far in the future.
    """
    deliveries = (
        filter_timestamped(readings)
        .groupBy("device_id", "received_at")
        .agg(seconds_between(F.col("received_at"), F.max("ts")).alias("offset"))
    )
    return (
        ranked(
            materialize(deliveries, "deliveries"),
            ["device_id"],
            "offset",
            "received_at",
        )
        .rows.groupBy("device_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            percentile("offset", 80).alias("offset_seconds"),
        )
        .where(F.col("n_deliveries") >= min_deliveries)
        .where(F.abs("offset_seconds") > tolerance.total_seconds())
    )

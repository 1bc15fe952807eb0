"""Deduplication, decoding and link metrics for raw radio uplinks received by gateways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import from_epoch_micros, utc_date
from fleetgauge.functions.strict_json import (
    json_array,
    json_integer,
    json_number,
    json_string,
    with_json_object,
)
from fleetgauge.plans.ordered import order_by_key
from fleetgauge.plans.scans import Previous
from fleetgauge.sources.scratch import materialize

FRAME_COUNTER_SIZE = 65536
# 2100-01-01 in epoch milliseconds; a later timestamp can only come from a faulty clock.
LAST_PAYLOAD_MILLIS = 4_102_444_800_000


def deduplicate_messages(uplinks: DataFrame) -> DataFrame:
    """Keep the earliest received uplink of each message and add a ``message_key``."""
    dedup_keys = ("device_id", "frame_no", "payload")
    # This encoding distinguishes a null payload from an empty one.
    hash_input = F.concat_ws(
        ":",
        "device_id",
        F.coalesce(F.col("frame_no").cast("string"), F.lit("")),
        "payload",
    )
    return (
        uplinks.groupBy(*dedup_keys)
        .agg(F.min(F.struct("received_at", "uplink_id", "gateway_id")).alias("first"))
        .select(
            *dedup_keys,
            "first.*",
            F.unhex(F.sha2(hash_input, 256)).alias("message_key"),
        )
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse payloads into one row per sample of a valid message and one per invalid message.

    ``reason`` holds the rejection reason for a message or sample. It is null for valid samples,
    whose ``value`` is in standard units. An invalid sample doesn't affect the rest of its message.
    """
    document = F.col("document")
    sample = F.col("sample")
    millis = F.col("millis")
    message_error = (
        F.when(document.isNull(), "not_a_json_object")
        .when(millis.isNull() | ~millis.between(0, LAST_PAYLOAD_MILLIS), "bad_ts")
        .when(F.col("samples").isNull(), "bad_samples")
    )
    is_valid = F.col("reason").isNull()
    raw_value = json_number(sample, "$.value")
    converted_value = F.when(
        json_string(sample, "$.unit") == "F", (raw_value - 32) / 1.8
    )
    sample_error = F.when(F.col("metric").isNull(), "bad_metric").when(
        F.col("value").isNull(), "bad_value"
    )
    return (
        with_json_object(messages, "payload", "document")
        .withColumn("millis", json_integer(document, "$.ts", "bigint"))
        .withColumn("samples", json_array(document, "$.samples"))
        .withColumn("reason", message_error)
        .select(
            *messages.columns,
            "reason",
            F.when(is_valid, from_epoch_micros(millis * 1000)).alias("ts"),
            F.posexplode_outer(F.when(is_valid, F.col("samples"))).alias(
                "sample_no", "sample"
            ),
        )
        .where(~is_valid | F.col("sample_no").isNotNull())
        .withColumn("metric", json_string(sample, "$.metric"))
        .withColumn("value", converted_value.otherwise(raw_value))
        .withColumn("reason", F.coalesce("reason", sample_error))
        .drop("sample")
    )


def gateway_coverage(uplinks: DataFrame) -> DataFrame:
    """Compute reception statistics and exclusive coverage for each gateway.

    ``n_sole_messages`` counts messages that no other gateway received. ``n_dependent_devices``
    counts devices that never reached any other gateway.
    """
    message_keys = (
        "device_id",
        "frame_no",
        F.sha2("payload", 256).alias("payload_hash"),
    )
    receptions = uplinks.groupBy("gateway_id", *message_keys).agg(
        F.max("rssi").alias("rssi")
    )
    receptions = materialize(receptions, "hearings")

    def count_exclusive_per_gateway(output_column: str, *keys: str) -> DataFrame:
        return (
            receptions.groupBy(*keys)
            .agg(
                F.min("gateway_id").alias("gateway_id"),
                F.max("gateway_id").alias("other_id"),
            )
            .groupBy("gateway_id")
            .agg(
                F.count_if(F.col("gateway_id") == F.col("other_id")).alias(
                    output_column
                )
            )
        )

    sole_messages = count_exclusive_per_gateway(
        "n_sole_messages", "device_id", "frame_no", "payload_hash"
    )
    return (
        receptions.groupBy("gateway_id")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("device_id").alias("n_devices"),
            F.avg("rssi").alias("mean_rssi"),
        )
        .join(sole_messages, "gateway_id", "left")
        .join(
            count_exclusive_per_gateway("n_dependent_devices", "device_id"),
            "gateway_id",
            "left",
        )
        .fillna(0, ["n_sole_messages", "n_dependent_devices"])
    )


def frame_loss(uplinks: DataFrame, max_step: int = 1000) -> DataFrame:
    """Count frames, duplicates, lost frames and restarts per device and received date.

    Counts are derived from the step of the wrapping frame counter between consecutive uplinks: 0 is
    a duplicate, up to ``max_step`` means any skipped frames were lost, and more is a restart.
    """
    valid_frames = uplinks.where(
        F.col("frame_no").between(0, FRAME_COUNTER_SIZE - 1)
    ).select("device_id", "received_at", "uplink_id", "frame_no")
    counter_delta = F.pmod(
        F.col("frame_no") - F.col("previous.frame_no"), FRAME_COUNTER_SIZE
    )
    step, n_lost = F.col("step"), F.col("n_lost")
    return (
        order_by_key(
            valid_frames, ["device_id"], ["received_at", "uplink_id"], distinct=True
        )
        .scan(previous=Previous("frame_no"))
        .rows.withColumn("step", F.coalesce(counter_delta, F.lit(1)))
        .groupBy("device_id", utc_date(F.col("received_at")).alias("received_date"))
        .agg(
            F.count_if(step > 0).alias("n_frames"),
            F.count_if(step == 0).alias("n_copies"),
            F.sum(F.when(step.between(1, max_step), step - 1).otherwise(0)).alias(
                "n_lost"
            ),
            F.count_if(step > max_step).alias("n_restarts"),
        )
        .withColumn("loss_rate", F.try_divide(n_lost, n_lost + F.col("n_frames")))
    )

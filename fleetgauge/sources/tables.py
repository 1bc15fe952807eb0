"""The input tables and their declared schemas. All timestamps are in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "readings": (
        "reading_id bigint, device_id bigint, metric string, ts timestamp_ntz, value double, "
        "props string, received_at timestamp_ntz"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "uplinks": (
        "uplink_id bigint, device_id bigint, gateway_id bigint, received_at timestamp_ntz, "
        "frame_no int, rssi int, payload string"
    ),
    "devices": (
        "device_id bigint, site_id bigint, model string, firmware string, is_gateway boolean, "
        "report_seconds int"
    ),
    "device_changes": (
        "change_id bigint, device_id bigint, changed_at timestamp_ntz, is_delete boolean, "
        "site_id bigint, model string, firmware string, received_at timestamp_ntz"
    ),
    "sites": "site_id bigint, parent_id bigint, site_name string, time_zone string",
    "calibrations": (
        "calibration_id bigint, device_id bigint, metric string, valid_from timestamp_ntz, "
        "gain double, bias double"
    ),
    "work_orders": (
        "work_order_id bigint, device_id bigint, kind string, opened_at timestamp_ntz, "
        "closed_at timestamp_ntz, note string"
    ),
    "radio_links": "device_id bigint, neighbor_id bigint, seen_at timestamp_ntz, link_cost int",
    "metric_specs": "metric string, unit string, kind string, min_valid double, max_valid double",
    "alert_rules": (
        "rule_id bigint, metric string, model string, is_upper boolean, raise_level double, "
        "clear_level double, severity string"
    ),
}
# The readings schema without the props column.
DELIVERY_SCHEMA = SCHEMAS["readings"].replace("props string, ", "")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stream(
    spark: SparkSession,
    input_dir: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` from ``input_dir`` and its subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")

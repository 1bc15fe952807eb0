"""Parse and profile the JSON properties that devices attach to their readings."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.strict_json import (
    json_integer,
    json_string,
    json_strings,
    json_type,
    with_json_object,
)
from fleetgauge.operators.readings import deduplicate_by_device

KNOWN_PROPERTIES = {
    "rssi": (json_integer, "$.rssi"),
    "quality": (json_string, "$.quality"),
    "reboots": (json_integer, "$.diag.reboots"),
    "codes": (json_strings, "$.diag.codes"),
}


def parse_props(
    readings: DataFrame,
    properties: Mapping[
        str, tuple[Callable[[Column, str], Column], str]
    ] = KNOWN_PROPERTIES,
) -> DataFrame:
    """Add ``is_parsed`` and one typed column per property to every row.

    ``properties`` maps each column name to an extractor and a JSON path. A property that is missing
    or has the wrong type is null and doesn't affect the others. All properties are null if
    ``props`` isn't a single well-formed JSON object.
    """
    document = F.col("_props")
    fields = {
        name: extractor(document, path)
        for name, (extractor, path) in properties.items()
    }
    parsed = with_json_object(readings, "props", "_props")
    return parsed.withColumns({"is_parsed": document.isNotNull(), **fields}).drop(
        "_props"
    )


def profile_keys(readings: DataFrame) -> DataFrame:
    """Count readings and devices per top-level key and JSON type, with first and last arrival."""
    deduplicated = deduplicate_by_device(
        readings, ["reading_id", "device_id", "props", "received_at"]
    )
    parsed = with_json_object(deduplicated, "props", "document")
    entries = F.explode(F.col("document").cast("map<string,variant>"))
    return (
        parsed.select(
            "device_id", "received_at", entries.alias("prop_key", "prop_value")
        )
        .groupBy("prop_key", json_type(F.col("prop_value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("device_id").alias("n_devices"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )

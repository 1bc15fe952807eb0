"""Strict JSON parsing, with no lenient syntax and no type coercion.

``from_json`` coerces numbers to strings, accepts single quotes and ignores trailing content after
the first value. These helpers parse the text once into a ``variant`` and extract a field only if
it has the requested type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.session import ALLOW_REPEATED_JSON_KEYS


def allow_repeated_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys, which are valid JSON.

    Spark's parser rejects them by default and has no per-call option.
    """
    spark.conf.set(ALLOW_REPEATED_JSON_KEYS, "true")


def with_json_object(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Parse ``source_col`` into the variant ``target_col``; null unless exactly one JSON object."""
    if df.sparkSession.conf.get(ALLOW_REPEATED_JSON_KEYS).lower() != "true":
        raise RuntimeError(f"reading JSON needs {ALLOW_REPEATED_JSON_KEYS}=true")
    # The parser stops after the first value, so parse "[text, sentinel]" to detect trailing
    # content: the sentinel is the second element only if nothing follows that value. Using the
    # text's own hash as the sentinel prevents the input from spoofing it.
    sentinel = F.xxhash64(source_col)
    wrapped = F.concat(
        F.lit("["), F.col(source_col), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(target_col, "$[1]", "bigint") == sentinel
    is_object = F.col(source_col).rlike(r"^\s*\{")
    return df.withColumn(target_col, F.try_parse_json(wrapped)).withColumn(
        target_col,
        F.when(
            is_single_value & is_object,
            F.try_variant_get(target_col, "$[0]", "variant"),
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = {
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    sql_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return F.create_map(*(F.lit(name) for pair in type_map.items() for name in pair))[
        sql_type
    ]


def json_string(document: Column, path: str) -> Column:
    """Return the string at ``path``, or null."""
    is_string = _sql_type(document, path) == "STRING"
    return F.when(is_string, F.try_variant_get(document, path, "string"))


def json_integer(document: Column, path: str, sql_type: str = "int") -> Column:
    """Return the number at ``path`` if it is an integer literal that fits ``sql_type``, or null."""
    is_integer = _sql_type(document, path) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(document, path, sql_type))


def json_number(document: Column, path: str) -> Column:
    """Return the number at ``path`` as a double, or null."""
    is_number = json_type(F.try_variant_get(document, path, "variant")) == "number"
    return F.when(is_number, F.try_variant_get(document, path, "double"))


def json_array(document: Column, path: str) -> Column:
    """Return the elements of the array at ``path`` as variants, or null."""
    return F.try_variant_get(document, path, "array<variant>")


def json_strings(document: Column, path: str) -> Column:
    """Return the array at ``path`` if it contains only strings, or null."""
    strings = F.try_variant_get(document, path, "array<string>")
    has_valid_type = _sql_type(document, path).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(
        has_valid_type & F.forall(strings, lambda text: text.isNotNull()), strings
    )


def _sql_type(document: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))

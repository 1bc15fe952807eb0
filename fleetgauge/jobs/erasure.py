"""Audited erasure of stored data for devices deleted from the registry."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.registry import to_changed_states, last_states
from fleetgauge.plans.joins import lookup_join
from fleetgauge.sources.scratch import materialize, release
from fleetgauge.sources.stored_table import StoredTable
from fleetgauge.sources.tables import SCHEMAS

ERASED_TABLES = ("readings", "uplinks", "calibrations", "work_orders", "radio_links")
_COUNTS = ("n_before", "n_after", "n_masked")
AUDIT_SCHEMA = "table_name string, device_id bigint, n_before bigint, n_after bigint, n_masked bigint"


class Erasure:
    """Maintains ``copies`` of :data:`ERASED_TABLES` and a row-count ``audit`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.copies = {
            name: StoredTable(spark, f"{path}/{name}", SCHEMAS[name])
            for name in ERASED_TABLES
        }
        self.audit = StoredTable(spark, f"{path}/audit", AUDIT_SCHEMA)

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Copy the given tables and record baseline row counts, unless already initialized."""
        for name, table in self.copies.items():
            if not table.version:
                table.replace(tables[name])
        if not self.audit.version:
            baseline = self._stored_rows().withColumn("n_before", F.col("n_after"))
            self.audit.replace(_sum_audit_counts(baseline))

    def erase(self, changes: DataFrame) -> None:
        """Erase rows that belong or link to devices whose latest change is a delete.

        If a deleted device was only the gateway for another device's message, ``gateway_id`` is set
        to null. Files from earlier runs aren't removed; a warning lists them for manual cleanup.
        """
        deleted_ids = (
            last_states(to_changed_states(changes))
            .where("is_delete")
            .select("device_id")
        )
        deleted_ids = materialize(deleted_ids, "gone")
        # Each table stores a fingerprint of the erased device set, so a rerun rewrites nothing.
        fingerprint = list(
            deleted_ids.agg(F.count("*"), F.bit_xor(F.xxhash64("device_id"))).first()
        )
        for table in self.copies.values():
            if table.progress != fingerprint:
                table.replace(_erase_devices(table.read(), deleted_ids), fingerprint)
            table.remove_unused()
        release(deleted_ids)
        if self.audit.progress != fingerprint:
            baseline = self.audit.read().withColumns(
                {"n_after": F.lit(0), "n_masked": F.lit(0)}
            )
            self.audit.replace(
                _sum_audit_counts(baseline.unionByName(self._stored_rows())),
                fingerprint,
            )
        if stale_folders := [
            folder
            for table in self.copies.values()
            for folder in table.unused_folders()
        ]:
            warnings.warn(
                f"erased rows remain until these are removed: {stale_folders}",
                stacklevel=2,
            )

    def _stored_rows(self) -> DataFrame:
        def build_audit_rows(name: str) -> DataFrame:
            masked_expr = "bigint(gateway_id IS NULL)" if name == "uplinks" else "0L"
            count_exprs = (
                "0L AS n_before",
                "1L AS n_after",
                f"{masked_expr} AS n_masked",
            )
            return (
                self.copies[name]
                .read()
                .selectExpr(f"'{name}' table_name", "device_id", *count_exprs)
            )

        return reduce(DataFrame.union, map(build_audit_rows, ERASED_TABLES))


def _erase_devices(df: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    for join_key in ("device_id", "neighbor_id"):
        if join_key in df.columns:
            df = lookup_join(df, deleted_ids.toDF(join_key), join_key, how="left_anti")
    if "gateway_id" not in df.columns:
        return df
    deleted_gateways = deleted_ids.selectExpr(
        "device_id AS gateway_id", "true AS is_gone"
    )
    flagged = lookup_join(df, deleted_gateways, "gateway_id")
    return flagged.withColumn(
        "gateway_id", F.when(F.isnull("is_gone"), F.col("gateway_id"))
    )


def _sum_audit_counts(audit_rows: DataFrame) -> DataFrame:
    return audit_rows.groupBy("table_name", "device_id").agg(
        *(F.sum(c).alias(c) for c in _COUNTS)
    )

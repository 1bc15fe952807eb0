"""Generate a small synthetic fleet dataset with a high rate of edge cases.

Timestamps are aligned to a coarse grid, so ties and gaps of exactly 5 minutes, 30 minutes, 6 hours
and 24 hours are common, as are gaps that are off by one microsecond. The data is skewed: device 1
sends over a third of the rows, many of them with a stuck clock.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetgauge.sources.tables import SCHEMAS

# Central European DST starts on 2024-03-31, skipping the hour from 02:00.
START = datetime(2024, 3, 24)
DAYS = 10
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
NAN, INF = math.nan, math.inf

DEVICE_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, -5, 2**40, 2**63 - 1]
UNKNOWN_DEVICE = 404
MODELS = ["a1", "a1", "b2", "A1 ", "", None]
FIRMWARES = ["1.0", "1.1", "2.0", "", None]
EDGE_CASE_METRICS = [
    " Power ",
    "power\t",
    "",
    "温度",
    "TEMPÉRATURE",
    'a,"b"\n',
    "tilt",
    "door_open",
]

# Synthetic JSON that deliberately includes malformed and edge-case values.
PROPS = [
    None,
    "",
    " ",
    "null",
    "[1,2]",
    '"text"',
    "{}",
    '{"rssi":-71,"quality":"good"}',
    ' {\r\n "rssi" : -2147483648,\t"quality": " Good "}\n',
    '{"rssi":2147483648,"quality":7}',
    '{"rssi":-70.0,"quality":null}',
    '{"rssi":1e2,"quality":["good"]}',
    '{"rssi":"-70","quality":""}',
    '{"rssi":true,"RSSI":-1,"cfg.rev":7,"":0,"a/b~":1.5}',
    '{"rssi":5,"rssi":5,"x":{"y":1,"y":1}}',
    '{"\\u0072ssi":3,"quality":"caf\\u00e9 \\"x\\" \\\\ 🔧"}',
    '{"diag":{"reboots":2,"codes":["E07","","E01"]}}',
    '{"diag":{"reboots":"2","codes":[]}}',
    '{"diag":{"reboots":2.5,"codes":["E07",null]}}',
    '{"diag":{"codes":["E07",7]}}',
    '{"diag":{"codes":[null]}}',
    '{"diag":{"codes":[["E07"]]}}',
    '{"diag":{"codes":"[\\"E07\\"]"}}',
    '{"diag":"{\\"reboots\\":1}","diag.reboots":4}',
    '{"diag":[{"reboots":1}],"big":123456789012345678901234567890}',
    '{"rssi":-71,"quality":"go',
    '{"rssi":-71} trailing',
    '{"rssi":-71}{"rssi":-72}',
    '{"rssi":-71},1',
    '{"rssi":-71}]',
    '{"rssi":-71,}',
    "{'rssi':-71}",
    '{"rssi":071}',
    '{"quality":"raw\ttab"}',
    '{"rssi":-60,"log":"' + "x, " * 11_000 + '"}',
]
SAMPLES = [
    '{"metric":"temperature","value":71.5,"unit":"F"}',
    '{"metric":"temperature","value":-3,"unit":"f"}',
    '{"metric":"caf\\u00e9","value":1e3,"unit":["F"]}',
    '{"metric":"","value":12345678901234567890123}',
    '{"metric":"battery","value":"21.5"}',
    '{"metric":"battery","value":null}',
    '{"metric":"battery","value":true}',
    '{"metric":7,"value":7}',
    '{"Metric":"tilt","value":3}',
    '[{"metric":"tilt","value":3}]',
    "null",
    "17",
]
PAYLOAD_TIMES = ["1711852200001"] * 4 + [
    "0",
    "4102444800000",
    "4102444800001",
    "-1",
    "1.0",
    '"5"',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the schema of the input table ``table_name``."""
    columns = map(str.split, SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_tables(seed: int, n_copies: int = 40) -> dict[str, list[tuple]]:
    """Generate all input tables with shuffled rows. One reading is delivered ``n_copies`` times."""
    rng = random.Random(seed)
    tables = {
        "readings": _readings(rng, n_copies),
        "uplinks": _make_uplinks(rng),
        **_make_registry_tables(rng),
        **_make_operations_tables(rng),
        "metric_specs": [
            ("temperature", "°C", "gauge", -40.0, 125.0),
            ("humidity", "%", "gauge", NAN, 100.0),
            ("power", "W", "gauge", 0.0, NAN),
            ("battery", "%", "Gauge", 0.0, 100.0),
            ("energy", "kWh", "counter", 0.0, None),
            ("door_open", None, "state", 0.0, 1.0),
            ("tilt", "°", "gauge", None, None),
        ],
        "alert_rules": [
            (1, "power", None, True, 200.0, 170.0, "warning"),
            (2, "power", "a1", True, 250.0, None, ""),
            (3, "power", "b2", True, 180.0, 250.0, None),
            (4, "battery", None, False, 30.0, 60.0, "a/b=c"),
            (5, "humidity", None, False, NAN, 50.0, "info"),
            (6, "humidity", "", True, 40.0, NAN, "info"),
            (7, "tilt", "none", True, -INF, None, "critical"),
        ],
    }
    sampled_readings = rng.sample(tables["readings"], 300)
    tables["events"] = [
        (
            reading_id,
            ts,
            rng.choice([device_id, None]),
            rng.choice([metric, None]),
            value,
            props,
        )
        for reading_id, device_id, metric, ts, value, props, _ in sampled_readings
    ]
    tables["readings"] += _make_motor_readings(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random, step: timedelta = 30 * MINUTE) -> datetime:
    return START + step * rng.randrange(timedelta(days=DAYS) // step)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _make_report_times(rng: random.Random, device_id: int) -> list[datetime]:
    if device_id == 1:
        stuck_clock_times = [datetime(2024, 3, 31, 2, 30)] * 150
        return [
            _random_timestamp(rng, 5 * MINUTE) for _ in range(450)
        ] + stuck_clock_times
    gaps = [0 * HOUR, 5 * MINUTE, 30 * MINUTE, HOUR, 6 * HOUR, 24 * HOUR, 30 * HOUR]
    weights = (
        [2, 2, 8, 40, 3, 1, 1] if device_id in (2, 3, 4) else [2, 2, 4, 8, 3, 1, 2]
    )
    times = [START]
    while times[-1] < START + timedelta(days=DAYS - device_id % 3):
        times.append(times[-1] + rng.choices(gaps, weights)[0])
    return times


def _random_value(
    rng: random.Random, device_id: int, metric: str, hours: float
) -> float | None:
    if rng.random() < 0.06:
        return rng.choice([None, NAN, INF, -INF, -999.0, 65535.0])
    if metric == "temperature":
        variation = 0 if device_id == 4 else 8 * math.sin(hours / 4) + rng.random()
        return round(20.1 + device_id % 5 * 1.7 + variation, 2)
    if metric == "humidity":
        return [40.1, 55.0, rng.choice([0.0, -0.0])][int(hours // 20) % 3]
    if metric == "battery":
        return float(round(95 - hours % 130 / 2 + rng.choice([0] * 30 + [-30, -31])))
    if metric == "energy":
        return float(round(hours % 70 * 1.5))
    return rng.choice([0.0, 150.0, 170.0, 180.0, 200.0, 200.5, 250.0, 300.0])


def _readings(rng: random.Random, n_copies: int) -> list[tuple]:
    delay_thresholds = [-5 * MINUTE, 24 * HOUR, timedelta(days=30)]
    delays = [0 * HOUR] * 40 + [
        HOUR,
        7 * HOUR,
        -5 * MINUTE - TICK,
        24 * HOUR + TICK,
        *delay_thresholds[:2],
    ]
    ids = [*rng.sample(range(-3000, 20_000), 20_000), -(2**63), 2**63 - 1]
    rows = []
    for device_id in [*DEVICE_IDS[:-2], DEVICE_IDS[-1], UNKNOWN_DEVICE]:
        for report_time in _make_report_times(rng, device_id):
            metrics = [
                "humidity",
                "battery",
                "energy",
                "power",
                "power",
                rng.choice(EDGE_CASE_METRICS),
            ]
            for metric in ["temperature", *rng.sample(metrics, 2)]:
                ts = report_time + rng.choice([0] * 10 + [1, -1]) * TICK
                received_at = ts + rng.choice(delays) - (device_id == 9) * 3 * MINUTE
                if rng.random() < 0.02:
                    month_old_times = [
                        received_at - delay_thresholds[2],
                        received_at - delay_thresholds[2] - TICK,
                    ]
                    invalid_times = [
                        None,
                        datetime(1969, 12, 31, 23, 30),
                        datetime(2043, 1, 1),
                    ]
                    ts = rng.choice(
                        [*month_old_times, *invalid_times, datetime(1970, 1, 1, 0, 30)]
                    )
                value = _random_value(
                    rng, device_id, metric, (report_time - START) / HOUR
                )
                props = rng.choice(PROPS if rng.random() < 0.3 else PROPS[:-1])
                rows.append(
                    (ids.pop(), device_id, metric, ts, value, props, received_at)
                )
    duplicated_reading = (
        ids.pop(),
        1,
        "power",
        START + 50 * HOUR,
        250.0,
        "{}",
        START + 50 * HOUR,
    )
    return _add_duplicates(rng, rows) + [duplicated_reading] * n_copies


def _make_motor_readings(rng: random.Random) -> list[tuple]:
    values = {
        "running": [0.0, -0.0, 1.0, 1.0, 0.5, None],
        "vibration": [0.0, 3.5, 80.0, 81.0, NAN],
    }
    rows = []
    for reading_id in range(30_000, 30_300):
        device_id = rng.choice([1, 1, 2])
        metric = rng.choice(list(values))
        ts = START + 30 * MINUTE * rng.randrange(40)
        rows.append(
            (reading_id, device_id, metric, ts, rng.choice(values[metric]), None, ts)
        )
    return _add_duplicates(rng, rows)


def _make_uplinks(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(150):
        device_id = rng.choice([1, 1, 2, 3])
        frame_no = rng.choice([0, 1, 2, 1000, 1001, 65535])
        frame_no = rng.choice([frame_no] * 8 + [None, -1, 65536])
        samples = (
            "[" + ",".join(rng.choices(SAMPLES, k=rng.choice([0, 1, 4, 40]))) + "]"
        )
        samples = rng.choice([samples] * 8 + ["null", "{}", '"[]"'])
        payload = f'{{"ts":{rng.choice(PAYLOAD_TIMES)},"samples":{samples}}}'
        payload = rng.choice([payload] * 12 + [None, "", payload[:-1], payload + "}"])
        for _ in range(rng.randint(1, 3)):
            reception_fields = (
                rng.choice([4, 5, 6]),
                _random_timestamp(rng, 6 * HOUR),
                frame_no,
            )
            rssi = rng.choice([-60, -75, -90, None])
            rows.append(
                (len(rows) * 7919 % 1009, device_id, *reception_fields, rssi, payload)
            )
    return _add_duplicates(rng, rows)


def _make_registry_tables(rng: random.Random) -> dict[str, list[tuple]]:
    site_ids = [1, 1, 1, 1, 1, 2, 2, 2, 7, 7, 99, None]
    intervals = [60, 1800, 3600, 7000, 86_400, 2**31 - 1, 0, -5, None]
    devices = [
        (
            device_id,
            site_id,
            rng.choice(MODELS),
            rng.choice(FIRMWARES),
            rng.choice([True, False, False, None]),
            rng.choice(intervals[:4] if device_id == 1 else intervals),
        )
        for device_id, site_id in zip(DEVICE_IDS, site_ids, strict=True)
    ]
    changes = [
        (
            change_id,
            rng.choice([1] * 8 + DEVICE_IDS[:8] + [UNKNOWN_DEVICE]),
            _random_timestamp(rng, 6 * HOUR),
            rng.random() < 0.2,
            rng.choice([1, 1, 1, None]),
            rng.choice(["a1", "a1", "a1", None]),
            rng.choice(FIRMWARES),
            _random_timestamp(rng),
        )
        for change_id in rng.sample(range(-40, 200), 90)
    ]
    parents = {
        1: 3,
        2: 1,
        3: 4,
        4: None,
        5: 98,
        6: 6,
        7: 8,
        8: 9,
        9: 10,
        10: 8,
        11: 7,
        12: 1,
    }
    timezones = [
        "Europe/Berlin",
        "Asia/Kathmandu",
        "europe/berlin",
        "CET",
        "Mars/Base",
        "+02:00",
        None,
    ]
    sites = [
        (
            site_id,
            parent_id,
            "Süd, 二階",
            timezones[0] if site_id == 1 else rng.choice(timezones),
        )
        for site_id, parent_id in parents.items()
    ]
    return {
        "devices": devices,
        "device_changes": _add_duplicates(rng, changes),
        "sites": sites,
    }


def _make_operations_tables(rng: random.Random) -> dict[str, list[tuple]]:
    skewed_device_ids = [1] * 6 + DEVICE_IDS + [UNKNOWN_DEVICE]
    calibrations = [
        (
            calibration_id,
            rng.choice(skewed_device_ids),
            rng.choice(["power", "temperature", "Power"]),
            _random_timestamp(rng, 24 * HOUR),
            rng.choice([1.5, 0.0, -2.0, 1e308, NAN, None]),
            rng.choice([0.25, -3.0, INF, None]),
        )
        for calibration_id in range(60)
    ]
    work_orders = []
    for work_order_id in rng.sample(range(500), 70):
        opened_at = _random_timestamp(rng, 3 * HOUR)
        hours = rng.choice([-1, 0, 3, 3, 6, 12, 12, 48, None])
        closed_at = None if hours is None else opened_at + hours * HOUR
        kind = rng.choice(["failure", "failure", "Failure", "cleaning", None])
        device_id = rng.choice([*skewed_device_ids, None])
        work_orders.append((work_order_id, device_id, kind, opened_at, closed_at, None))
    costs = [10, 10, 20, 30, 31, 60, 90, 2**31 - 1, 0, -3, None]
    links = [
        (
            rng.choice(skewed_device_ids),
            rng.choice(skewed_device_ids),
            _random_timestamp(rng, 120 * HOUR),
            rng.choice(costs),
        )
        for _ in range(45)
    ]
    return {
        "calibrations": calibrations,
        "work_orders": work_orders,
        "radio_links": _add_duplicates(rng, links),
    }

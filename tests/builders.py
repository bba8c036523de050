"""Builders for synthetic test data: individual rows and a small fleet covering the edge cases the schemas allow."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltrail.sources.schemas import STATUS_SCHEMA
from voltrail.sources.tables import TABLE_SCHEMAS, get_table_path

IGNITION_ON = "ignition_on"

PLACES = {
    "A": {
        "latitude": 48.0,
        "longitude": 2.0,
        "altitude": 100.0,
        "city": "A",
        "country": "FR",
    },
    "B": {
        "latitude": 48.3,
        "longitude": 2.3,
        "altitude": 150.0,
        "city": "B",
        "country": "FR",
    },
    "C": {
        "latitude": 48.4,
        "longitude": 2.4,
        "altitude": 120.0,
        "city": "C",
        "country": "FR",
    },
}


def at(time: str | datetime) -> datetime:
    """Parse an ISO timestamp, or a time of day on 2024-03-01, as UTC. Datetimes are returned unchanged."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(
        time if "-" in time else f"2024-03-01T{time}"
    ).replace(tzinfo=UTC)


def snapshot(
    time: str | datetime,
    state: str | None = "parked",
    place: str | None = None,
    **columns,
) -> dict:
    return {
        "vehicle_id": "V",
        "ingestion_timestamp": at(time),
        "state": state,
        **PLACES.get(place, {}),
        **columns,
    }


def charging(time: str | datetime, soc: float | None = None, **columns) -> dict:
    return snapshot(time, is_charging="charging", soc=soc, **columns)


def drive(
    start: str, end: str, km: int = 10, socs: tuple = (None, None), **columns
) -> list[dict]:
    """Build two driving snapshots, followed by a parked snapshot one second later."""
    return [
        snapshot(start, IGNITION_ON, mileage=1000, soc=socs[0], **columns),
        snapshot(end, IGNITION_ON, mileage=1000 + km, soc=socs[1], **columns),
        snapshot(at(end) + timedelta(seconds=1), **columns),
    ]


def combine_vehicle_histories(histories: Mapping[str, Iterable[dict]]) -> list[dict]:
    """Combine several test cases into one list of rows, using each case's name as its `vehicle_id`."""
    return [
        {**row, "vehicle_id": vehicle_id}
        for vehicle_id, rows in histories.items()
        for row in rows
    ]


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str = STATUS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with nulls."""
    return spark.createDataFrame(_build_arrow_table(rows, schema))


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to `data_dir`; omitted tables are written empty. Requires an active SparkSession."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _build_arrow_table(rows_by_table.get(name, []), schema),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def vehicle(vin: str | None = "V", state: str | None = "parked", **fields) -> dict:
    return {"vin": vin, "state": state, **fields}


def poll(*vehicles, polled_at: object = "2024-03-01T08:00:00Z") -> str:
    return json.dumps({"polled_at": polled_at, "vehicles": vehicles})


def deliveries(
    payloads: Iterable[str | None], first_id: int = 0, landed_at: str = "08:00:01"
) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "garage_id": 1,
            "landed_at": at(landed_at),
            "payload": payload,
        }
        for delivery_id, payload in enumerate(payloads, first_id)
    ]


def elevation_batch(
    request_id: int,
    locations: list,
    body: object,
    status_code: int | None = 200,
    time="02:00",
) -> dict:
    """Build an elevation API call record. A list `body` is serialized as the response's elevations."""
    if isinstance(body, list):
        body = json.dumps({"results": [{"elevation": elevation} for elevation in body]})
    return {
        "request_id": request_id,
        "requested_at": at(time),
        "attempt": 1,
        "status_code": status_code,
        "locations": locations,
        "body": body,
    }


def geocoder_response(
    response_id: int,
    body: object,
    coordinates: tuple = (48.0, 2.0),
    status_code: int | None = 200,
    time="02:00",
) -> dict:
    """Build a geocoder API call record. A dict `body` is serialized as the response's address."""
    return {
        "response_id": response_id,
        "requested_at": at(time),
        "latitude": coordinates[0],
        "longitude": coordinates[1],
        "status_code": status_code,
        "body": json.dumps({"address": body}) if isinstance(body, dict) else body,
    }


def generate_edge_case_fleet(seed: int) -> list[dict]:
    """Generate shuffled snapshots with flapping states, nulls, invalid readings, outages and boundary timestamps.

    The data is skewed: one vehicle is polled in dense bursts, and a third of all rows are duplicates of a single
    driving snapshot from another vehicle.
    """
    rng = random.Random(seed)
    rows = [
        row
        for vehicle_id in ("a", "A", "a ", "é")
        for row in _generate_edge_case_history(rng, vehicle_id, 250, dense=False)
    ]
    rows += _generate_edge_case_history(rng, "pool", 900, dense=True)
    rows += [snapshot("2024-02-10T00:00", None, vehicle_id="seen once")]
    rows += rng.sample(rows, 100)
    duplicate_row = next(
        row
        for row in rows[20:]
        if row["state"] == IGNITION_ON
        and row["latitude"]
        and row["external_temperature"]
    )
    rows += [duplicate_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def build_edge_case_chargers() -> list[dict]:
    home_charger = {"latitude": 48.0, "longitude": 2.0, "radius_m": 1_500.0}
    return [
        *(
            {"vehicle_id": vehicle_id, **home_charger}
            for vehicle_id in ("a", "a", "pool", "no such car", None)
        ),
        {"vehicle_id": "pool", **home_charger, "latitude": 48.01},
        {"vehicle_id": "A", **home_charger, "radius_m": None},
        {"vehicle_id": "a ", **home_charger, "radius_m": 0.0},
        {"vehicle_id": "é", **home_charger, "radius_m": 1e9},
    ]


def _generate_edge_case_history(
    rng: random.Random, vehicle_id: str, n_snapshots: int, dense: bool
) -> list[dict]:
    def maybe_corrupt(value: object, *replacements: object) -> object:
        return rng.choice([None, *replacements]) if rng.random() < 0.12 else value

    poll_intervals_s = [
        1,
        60,
        119,
        120,
        300,
        300,
        300,
        300,
        300,
        330,
        1_800,
        7_259,
        7_260,
        10_800,
    ]
    time = at("2024-01-28T22:00")
    state = "parked"
    charging_state = "off"
    mileage = 1_000
    soc = 50.0
    rows = []
    for _ in range(n_snapshots):
        if rng.random() < 0.03:
            time = at(time.date().isoformat()) + timedelta(
                days=rng.choice([1, 1, 1, 2, 12])
            )
        else:
            time += timedelta(
                seconds=rng.choice(
                    [0.25, 2, 45] if dense and rng.random() < 0.95 else poll_intervals_s
                )
            )
        if rng.random() < 0.2:
            state = rng.choice([IGNITION_ON, "parked"])
        if rng.random() < 0.15:
            charging_state = rng.choice(["charging", "off"])
        mileage += rng.choice([0, 0, 1, 7]) if state == IGNITION_ON else 0
        soc = min(
            max(
                soc
                + rng.choice(
                    [-1, 5, 9] if charging_state == "charging" else [0, -0.5, -15]
                ),
                1,
            ),
            100,
        )
        has_location = rng.random() < (0.2 if state == IGNITION_ON else 0.5)
        readings = {
            "mileage": maybe_corrupt(mileage, mileage - 3),
            "soc": maybe_corrupt(soc, 0.0, 127.0),
            "is_charging": maybe_corrupt(
                charging_state, charging_state, charging_state, "Charging"
            ),
            "charging_power": maybe_corrupt(rng.choice([3.85, 11.0, 22.0, 90.5])),
            "charging_type": maybe_corrupt(rng.choice(["ac", "dc"]), "off"),
            "is_online": maybe_corrupt("online", "offline"),
            "external_temperature": maybe_corrupt(rng.randrange(-20, 50) / 2),
            "latitude": (
                maybe_corrupt(48 + rng.randrange(4) / 100, 0.0)
                if has_location
                else None
            ),
            "longitude": (
                maybe_corrupt(2 + rng.randrange(3) / 100, 0.0) if has_location else None
            ),
            "altitude": maybe_corrupt(float(rng.randrange(300))),
            "city": maybe_corrupt(rng.choice("ABC"), "", "Ω, 'x'"),
            "country": maybe_corrupt("XA", ""),
            "address_state": maybe_corrupt("North"),
        }
        rows.append(
            snapshot(
                time,
                maybe_corrupt(state, None, "North", "IGNITION_ON"),
                vehicle_id=vehicle_id,
                **readings,
            )
        )
    return rows


def _build_arrow_table(rows: Iterable[dict], schema: StructType | str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))

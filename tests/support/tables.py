"""Builders for small source tables. All flights, travellers and claims in the tests are synthetic."""

import gzip
import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse.sources.dataset import SCHEMAS

DEFAULT_MODIFIED_AT = datetime(2021, 1, 1)

_FLIGHT_COLUMNS_BY_POSITION = {
    1: "year BIGINT",
    2: "quarter BIGINT",
    3: "month BIGINT",
    4: "day_of_month BIGINT",
    5: "day_of_week BIGINT",
    6: "fl_date DATE",
    9: "op_carrier STRING",
    10: "tail_num STRING",
    11: "op_carrier_fl_num BIGINT",
    15: "origin STRING",
    16: "origin_city_name STRING",
    24: "dest STRING",
    25: "dest_city_name STRING",
    30: "crs_dep_time BIGINT",
    32: "dep_delay BIGINT",
    37: "taxi_out BIGINT",
    43: "arr_delay BIGINT",
    45: "arr_del15 BIGINT",
    48: "cancelled BIGINT",
    50: "diverted BIGINT",
    51: "distance BIGINT",
    52: "remarks STRING",
    53: "loaded_at TIMESTAMP_NTZ",
}
_FLIGHT_COLUMNS = [
    _FLIGHT_COLUMNS_BY_POSITION.get(position, f"other_{position} BIGINT")
    for position in range(1, 54)
]
_FLIGHT_COLUMN_NAMES = [column.split()[0] for column in _FLIGHT_COLUMNS]
_SCHEMAS = {**SCHEMAS, "flights": ", ".join(_FLIGHT_COLUMNS)}

LAKE_HEADER = ",".join(_FLIGHT_COLUMN_NAMES[:51])
FEED_HEADER = "event_id,version,ts,traveller_no,event_type,value,note"


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, given a DDL schema or source table name. Missing keys become null."""
    schema = StructType.fromDDL(_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(spark, data_dir, **tables):
    """Write each source table as Parquet under `data_dir` and return the directory path."""
    for name, rows in tables.items():
        make_df(spark, name, rows).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def flight(day=date(2019, 2, 3), **overrides):
    """Build a flight record. By default, the flight departs from the hub (SEA) and arrives ten minutes late."""
    date_parts = {
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "day_of_month": day.day,
    }
    route = {
        "op_carrier": "XA",
        "op_carrier_fl_num": 1,
        "origin": "SEA",
        "dest": "SFO",
        "origin_city_name": "Town, ST",
    }
    outcome = {
        "arr_delay": 10,
        "cancelled": 0,
        "diverted": 0,
        "loaded_at": datetime(day.year, day.month, day.day, 23),
    }
    return {
        **date_parts,
        "day_of_week": day.isoweekday(),
        "fl_date": day,
        **route,
        **outcome,
        **overrides,
    }


def make_flight_line(day=date(2019, 2, 3), **overrides):
    """Build a flight record as a CSV line for the data lake. Values are not quoted or escaped."""
    record = flight(day, **{"origin_city_name": '"Town, ST"', **overrides})
    return ",".join(str(record.get(name, "")) for name in _FLIGHT_COLUMN_NAMES[:51])


def make_event_line(event_id, **overrides):
    """Build a booking event as a JSON line for the feed."""
    event = {
        "version": 1,
        "ts": "2021-01-05T10:00:00Z",
        "traveller_no": "T1",
        "event_type": "booking",
        "value": 10,
    }
    return json.dumps({"event_id": event_id, **event, **overrides})


def make_line_rows(files, modified_at=DEFAULT_MODIFIED_AT):
    """Build one row per line from a mapping of file paths to lists of lines."""
    return [
        (path, line_no, modified_at, text)
        for path, texts in files.items()
        for line_no, text in enumerate(texts, 1)
    ]


def lines(spark, files, modified_at=DEFAULT_MODIFIED_AT):
    return make_df(spark, "lake_lines", make_line_rows(files, modified_at))


def write_external_files(stage, files, modified_at=DEFAULT_MODIFIED_AT):
    """Simulate an external producer by writing files to a stage with the given names and modification time."""
    for name, texts in files.items():
        path = Path(stage.folder.uri.removeprefix("file:"), name)
        content = "".join(f"{text}\n" for text in texts)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
        os.utime(path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)

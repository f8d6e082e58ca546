"""Source tables, each stored in the data directory as a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.storage.lakehouse import Lakehouse

LINES_SCHEMA = (
    "file_path STRING, line_no BIGINT, modified_at TIMESTAMP_NTZ, line_text STRING"
)

# Flights are exported with whatever columns they have, so their schema is inferred from the files instead.
SCHEMAS = {
    "lake_lines": LINES_SCHEMA,
    "feed_lines": LINES_SCHEMA,
    "stage_files": "change_id BIGINT, file_path STRING, changed_at TIMESTAMP_NTZ, file_bytes BINARY",
    "travellers": (
        "traveller_no STRING, revision BIGINT, updated_at TIMESTAMP_NTZ, full_name STRING, segment STRING, "
        "home_airport STRING"
    ),
    "claims": (
        "claim_ref STRING, parent_ref STRING, traveller_no STRING, filed_at TIMESTAMP_NTZ, fl_date DATE, "
        "op_carrier STRING, op_carrier_fl_num BIGINT, origin STRING, amount DECIMAL(12, 2), claim_status STRING, "
        "category STRING"
    ),
    "airports": "airport_code STRING, airport_id BIGINT, airport_name STRING, city_name STRING, hub_size STRING",
    "carriers": "op_carrier STRING, airline_id BIGINT, carrier_name STRING, carrier_group STRING",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{table}.parquet")


def attach(lakehouse: Lakehouse, data_dir: str, table: str) -> str:
    """Register a source table as ``raw.<table>`` so views can reference it, and return that name."""
    lakehouse.attach(f"raw.{table}", f"{data_dir}/{table}.parquet", SCHEMAS.get(table))
    return f"raw.{table}"

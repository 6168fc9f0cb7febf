"""Row builders for the input tables. All values are synthetic test data."""

import itertools
import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from kilowatch.fields import FEATURES, FLAGS, NUMERIC_COLUMNS, WIRE_NAMES
from kilowatch.sources.tables import stream_parquet

START = datetime(2024, 3, 9, 23, 0)

_ID = pa.int64()
_TIME = pa.timestamp("us")
_TEXT = pa.string()
_NUMBER = pa.float64()
_CLEANING_STATS_TYPE = pa.struct(
    dict.fromkeys(["fill", "low", "high", "center", "spread"], _NUMBER)
)
SCHEMAS = {
    "meter_readings": {
        "reading_id": _ID,
        "meter_id": _ID,
        "read_at": _TIME,
        "loaded_at": _TIME,
    }
    | {name: pa.int32() if name in FLAGS else _NUMBER for name in NUMERIC_COLUMNS},
    "meter_messages": dict.fromkeys(
        ["message_id", "meter_id", "shard_id", "shard_offset"], _ID
    )
    | {"received_at": _TIME, "payload": pa.binary()},
    "csv_exports": {"export_id": _ID, "meter_id": _ID, "file_name": _TEXT}
    | {"uploaded_at": _TIME, "content": _TEXT},
    "prediction_files": {"file_id": _ID, "meter_id": _ID, "file_name": _TEXT}
    | {"entry_type": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "load_models": {
        "model_id": _ID,
        "saved_at": _TIME,
        "feature_names": pa.list_(_TEXT),
    }
    | {
        "coefficients": pa.list_(_NUMBER),
        "intercept": _NUMBER,
        "cleaning": pa.list_(_CLEANING_STATS_TYPE),
    },
    "observed_loads": {"observation_id": _ID, "meter_id": _ID, "read_at": _TIME}
    | {"reported_at": _TIME, "load_kw": _NUMBER},
    "events": {"event_id": _ID, "ts": _TIME, "user_id": _ID, "event_type": _TEXT}
    | {"value": _NUMBER, "props": _TEXT},
    "lineitem": dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], _ID)
    | {"l_linenumber": pa.int32()}
    | dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _NUMBER)
    | {"l_returnflag": _TEXT, "l_linestatus": _TEXT, "l_shipdate": _TIME},
}


def at(minutes):
    """Return the timestamp `minutes` after `START`, or None if `minutes` is None."""
    return None if minutes is None else START + timedelta(minutes=minutes)


def reading(reading_id, meter_id=1, minute=0, loaded=0, **values):
    ids = {"reading_id": reading_id, "meter_id": meter_id}
    timestamps = {"read_at": at(minute), "loaded_at": at(loaded)}
    return ids | timestamps | dict.fromkeys(NUMERIC_COLUMNS, 0) | values


def payload(minute=0, **values):
    fields = {WIRE_NAMES.get(name, name): value for name, value in values.items()}
    return json.dumps({"Timestamp": at(minute).isoformat()} | fields)


def message(message_id, body, meter_id=1, received=0, shard=0, offset=None):
    return {
        "message_id": message_id,
        "meter_id": meter_id,
        "shard_id": shard,
        "shard_offset": message_id if offset is None else offset,
        "received_at": at(received),
        "payload": body.encode() if isinstance(body, str) else body,
    }


def observation(observation_id, load_kw, meter_id=1, minute=0, reported=0):
    ids = {"observation_id": observation_id, "meter_id": meter_id}
    return ids | {
        "read_at": at(minute),
        "reported_at": at(reported),
        "load_kw": load_kw,
    }


def prediction(minute, load_kw):
    return json.dumps(
        {"Timestamp": at(minute).isoformat(), "Predicted Load (kW)": load_kw}
    )


def prediction_file(
    file_id, *lines, meter_id=1, written=0, name="part.json", entry_type="FILE"
):
    return {
        "file_id": file_id,
        "meter_id": meter_id,
        "file_name": name,
        "entry_type": entry_type,
        "modified_at": at(written),
        "content": "\n".join(lines),
    }


def export(export_id, content, meter_id=1):
    ids = {"export_id": export_id, "meter_id": meter_id}
    return ids | {"file_name": "log.csv", "uploaded_at": START, "content": content}


def saved_model(model_id, saved=0, **changes):
    """Build a model row that predicts `power_kw` with no cleaning; `changes` overrides fields."""
    return {
        "model_id": model_id,
        "saved_at": at(saved),
        "feature_names": [WIRE_NAMES[name] for name in FEATURES],
        "coefficients": [float(name == "power_kw") for name in FEATURES],
        "intercept": 0.0,
        "cleaning": None,
    } | changes


def cleaning_entries(**changes):
    defaults = {"fill": 1.0, "low": 0.5, "high": 15.0, "center": 2.0, "spread": 3.0}
    return [defaults | changes] * len(NUMERIC_COLUMNS)


def to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))


def to_spark_df(spark, table, rows):
    arrow_schema = pa.schema(SCHEMAS[table])
    return spark.createDataFrame(
        to_arrow_table(table, rows), from_arrow_schema(arrow_schema, True)
    )


def write_folder(folder: Path, tables) -> str:
    """Write one Parquet file per input table. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class FileStreamFeed:
    """A streaming source directory that tests add Parquet files to, one at a time."""

    def __init__(self, folder: Path, table: str):
        self.folder, self.table = folder, table
        self.path = str(folder)
        self._clock = itertools.count(int(time.time()))
        folder.mkdir()

    def add(self, rows, days_old=0) -> Path:
        timestamp = next(self._clock)
        temp_path = self.folder / f".{timestamp}"
        pq.write_table(to_arrow_table(self.table, rows), temp_path)
        os.utime(temp_path, (timestamp, timestamp - days_old * 24 * 3600))
        return temp_path.rename(self.folder / f"{timestamp}.parquet")

    def stream(self, spark):
        """Read the directory as a stream with one file per micro-batch."""
        schema = from_arrow_schema(pa.schema(SCHEMAS[self.table]), True)
        return stream_parquet(spark, self.path, schema, files_per_batch=1)

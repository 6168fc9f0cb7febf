"""Generate a small data folder with frequent edge cases. All data is synthetic,
including the corrupted payloads and files.

The data is skewed: meter 1 accounts for about half of each meter table. Timestamps often tie, fall
exactly on the boundaries the jobs check, and span midnight and New York's March 2024 DST gap.
"""

import json
import math
from pathlib import Path
from random import Random

from kilowatch.fields import FLAGS, MEASURES, WIRE_NAMES
from tests.support import rows

_METERS = [1, 1, 1, 1, 2, 3, -4, None]
_MISSING = [None, math.nan, math.inf, -math.inf]
_DAY = 24 * 60


def _random_measurements(rng: Random, meter_id):
    power = round(rng.uniform(0.5, 14), 2)
    values = {name: round(rng.uniform(0, 5), 2) for name in MEASURES}
    return values | {
        "voltage_v": round(rng.gauss(230, 4), 1),
        "current_a": round(power / 0.23, 1),
        "power_kw": rng.choice([power] * 40 + [-power, 90.0]),
        "power_factor": 0.1,
        "solar_kw": 0.3 if meter_id == 2 else values["solar_kw"],
        "humidity_pct": None if meter_id == 3 else 50 + values["humidity_pct"],
        "overload": int(rng.random() < 0.7),
        "transformer_fault": int(rng.random() < 0.03),
        "load_kw": rng.choice([round(power + rng.gauss(0, 0.5), 3)] * 20 + [10.0]),
    }


def _generate_readings(rng: Random):
    for reading_id in range(1500):
        meter_id = rng.choice(_METERS)
        day = rng.choice([0, 0, 0, 1, 22, 23, 60, 300])
        minute = day * _DAY + rng.choice([15, 15, 5, 7.5]) * rng.randrange(96)
        values = _random_measurements(rng, meter_id)
        if rng.random() < 0.2:
            name = rng.choice(list(values))
            values[name] = None if name in FLAGS else rng.choice(_MISSING)
        loaded_minute = (day + rng.choice([1, 1, 40])) * _DAY
        minute = None if rng.random() < 0.02 else minute
        row = rows.reading(reading_id, meter_id, minute, loaded_minute, **values)
        yield from [row] * rng.choice([1] * 20 + [2, 9])
    yield rows.reading(2000, 5, **_random_measurements(rng, 5))
    yield rows.reading(2001, 6, **dict.fromkeys(WIRE_NAMES))


def _random_timestamp_text(rng: Random, minute):
    timestamp = rows.at(minute)
    alternate_formats = [
        f" {timestamp} ",
        f"{timestamp.isoformat()}Z",
        f"{rows.at(minute + 330).isoformat()}+05:30",
        f"{rows.at(minute - 18 * 60).isoformat()}-18:00",
    ]
    invalid = [
        "",
        "2024-02-30T00:00:00",
        "2024-03-10",
        f"{timestamp.isoformat()}+18:01",
    ]
    invalid += [None, 1710000000]
    return rng.choice([timestamp.isoformat()] * 30 + alternate_formats + invalid)


def _random_payload(rng: Random, minute):
    values = _random_measurements(rng, None)
    fields = {"Timestamp": _random_timestamp_text(rng, minute)}
    fields |= {WIRE_NAMES[name]: values[name] for name in MEASURES}
    flag_values = [
        1,
        0,
        1.0,
        True,
        False,
        None,
        "1",
        "Yes",
        "yes",
        " Y",
        "",
        [1],
        {"on": 1},
    ]
    fields |= {
        WIRE_NAMES[name]: rng.choice(flag_values)
        for name in FLAGS
        if rng.random() < 0.5
    }
    if rng.random() < 0.3:
        edge_cases = [
            *_MISSING,
            "230.1",
            'a "b": c',
            True,
            [1.5],
            {"Timestamp": "x"},
            7,
        ]
        fields[rng.choice([*list(fields)[1:], "voltage (v)", "Zähler", ""])] = (
            rng.choice(edge_cases)
        )
    text = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        b'{"a": "\xff"}',
        "null",
        f"[{text}]",
        text[:40],
        text + "x",
    ]
    return rng.choice([text] * 60 + ["{}", text + "\r\n", *malformed])


def _generate_messages(rng: Random):
    offsets = {0: 65_500, 1: -3}
    for message_id in rng.sample(range(700), 700):
        received_minute = rng.choice([2.5, 5, 5, 1 / 3]) * rng.randrange(70)
        minute = received_minute - rng.choice(
            [0, 0, 0, 0.25, 5, 10, -10, 10.5, -11, _DAY]
        )
        shard = rng.choice([0, 0, 1])
        offsets[shard] += rng.choice([1] * 30 + [2, 200_000])
        body = _random_payload(rng, minute)
        meter_id = rng.choice(_METERS)
        yield rows.message(
            message_id, body, meter_id, received_minute, shard, offsets[shard]
        )
    # Messages around midnight of 2 March 2025 whose offset order differs from broker time order.
    for index, (shard, offset, minute) in enumerate(
        [(2, 5, -1), (2, 4, 1), (2, 6, 0), (3, 1, 0)]
    ):
        received_minute = 357 * _DAY + 60 + minute
        yield rows.message(
            700 + index,
            rows.payload(received_minute),
            2,
            received_minute,
            shard,
            offset,
        )


def _generate_observed_loads(rng: Random):
    for observation_id in rng.sample(range(400), 400):
        minute = rng.choice([2.5 * rng.randrange(90)] * 30 + [None])
        load = rng.choice([round(rng.uniform(0, 20), 2)] * 12 + _MISSING)
        meter_id = rng.choice(_METERS)
        reported_minute = rng.choice([0, 100, 9 * _DAY])
        yield rows.observation(observation_id, load, meter_id, minute, reported_minute)


def _generate_exports(rng: Random):
    standard_header = ["Timestamp", *WIRE_NAMES.values()]
    headers = [standard_header] * 8 + [
        standard_header[::-1],
        standard_header[1:],
        ["Timestamp", "Note"],
        ["load", *standard_header, "consumption", "Voltage (V)"],
        [f'"{name}"' for name in standard_header],
        [],
    ]
    edge_cases = [
        "",
        " ",
        "ERR",
        "NaN",
        '"4,5"',
        '"4.5"',
        " 7 ",
        "1e2",
        ".5",
        "1d",
        "1e999",
        "3000000000",
    ]

    def generate_cell(name):
        if rng.random() < 0.04:
            return rng.choice(edge_cases)
        if "Timestamp" in name:
            return str(_random_timestamp_text(rng, rng.randrange(90 * _DAY)))
        if name in ("Power Factor", "Wind Power (kW)"):
            return "0.1"
        is_flag = name in (WIRE_NAMES[flag] for flag in FLAGS)
        return str(rng.randrange(2) if is_flag else round(rng.uniform(0, 20), 2))

    for export_id, header in enumerate(headers * 2):
        lines = [",".join(header)]
        for _ in range(rng.choice([0, 1, 3, 30])):
            cells = [*map(generate_cell, header), "extra"]
            lines.append(",".join(cells[: rng.choice([-1] * 10 + [0, 3, None])]))
        line_ending = rng.choice(["\n", "\r\n"])
        content = line_ending.join(lines) + rng.choice(["", line_ending])
        yield rows.export(export_id, content, rng.choice(_METERS))


def _generate_prediction_files(rng: Random):
    file_names = ["a.json"] * 30 + [
        "B.JSON",
        "_a.json",
        ".a.json",
        "a.json.tmp",
        ".json",
    ]
    for file_id in rng.sample(range(600), 600):
        modified_minute = rng.choice([rng.randrange(3000) / 24] * 30 + [None, 60])
        lines = []
        for _ in range(6000 if file_id == 7 else rng.choice([0, 1, 1, 1, 4])):
            minute = round(modified_minute or 0) - rng.choice(
                [0, 0, 1, rng.randrange(6000) / 60]
            )
            load = rng.choice(
                [rng.uniform(5, 15)] * 9 + [10.0, "high", None, -1e-4, 1.0005]
            )
            record = {
                "Timestamp": _random_timestamp_text(rng, minute),
                "Predicted Load (kW)": load,
            }
            line = json.dumps(record)
            lines.append(
                rng.choice([line] * 30 + [line + "\r", line[:20], "", "[1]", "{}"])
            )
        if file_id == 7:
            yield rows.prediction_file(file_id, *lines, written=120)
            continue
        entry_type = rng.choice(["FILE"] * 20 + [None, "", "DIRECTORY"])
        file_kwargs = {
            "meter_id": rng.choice(_METERS) or 1,
            "name": rng.choice(file_names),
        }
        yield rows.prediction_file(
            file_id,
            *lines,
            written=modified_minute,
            entry_type=entry_type,
            **file_kwargs,
        )
    yield rows.prediction_file(1000, meter_id=9) | {"content": None}


def _models():
    coefficients = [0.01 * (index - 5) for index in range(14)]
    yield rows.saved_model(1, 30, intercept=5.0)
    yield rows.saved_model(
        3, 100, coefficients=coefficients, cleaning=rows.cleaning_entries()
    )
    yield rows.saved_model(2, 100)
    yield rows.saved_model(4, 200, intercept=0.123, cleaning=rows.cleaning_entries())
    yield rows.saved_model(5, 250, cleaning=rows.cleaning_entries(spread=0.0))
    yield rows.saved_model(6, 250, cleaning=[])
    yield rows.saved_model(7, 250, coefficients=[None] * 14)
    yield rows.saved_model(8, 250, feature_names=None)


def _generate_line_items(rng: Random):
    for index in range(60):
        yield {
            "l_orderkey": index // 3,
            "l_linenumber": rng.choice([None, -1, -2, -2, -40]),
            "l_quantity": rng.choice([1.0, 2.0, 3.0, *_MISSING]) if index else 500.0,
            "l_extendedprice": rng.choice([0.1, None]),
            "l_discount": rng.choice(_MISSING),
            "l_tax": rng.random(),
            "l_returnflag": rng.choice(["A", None]),
        }


def _generate_events(rng: Random):
    for index in range(60):
        yield {
            "event_id": 2**40 + index,
            "event_type": rng.choice(["", " a", "Z", "é", "😀", "\uffff", None]),
            "value": rng.choice([0.1, *_MISSING]),
            "props": rng.choice([" 7 ", "1e2", "-.5", "1d", "NaN", "1e999", "x", None]),
        }


def write_edge_case_folder(folder: Path) -> str:
    tables = {
        "meter_readings": _generate_readings(Random(1)),
        "meter_messages": _generate_messages(Random(2)),
        "csv_exports": _generate_exports(Random(3)),
        "prediction_files": _generate_prediction_files(Random(4)),
        "load_models": _models(),
        "observed_loads": _generate_observed_loads(Random(6)),
        "events": _generate_events(Random(7)),
        "lineitem": _generate_line_items(Random(5)),
    }
    return rows.write_folder(folder, tables)


def write_empty_folder(folder: Path, *, with_models: bool = True) -> str:
    return rows.write_folder(folder, {"load_models": _models()} if with_models else {})

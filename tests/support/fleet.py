"""Generate a small synthetic meter fleet with learnable patterns and some edge-case rows.

There are four site types, each with its own peak hour. Load tracks power and rises with temperature
above 30 °C. Transformer faults occur mostly when temperature and voltage fluctuation are high.
"""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from kilowatch.fields import MEASURES, NUMERIC_COLUMNS
from kilowatch.sources.csv_files import STANDARD_HEADER
from tests.support import rows

_FIRST_HOUR = datetime(2024, 11, 25)
_HOURS = 9 * 24
_METERS = 8


def _random_measurements(rng: Random, meter_id: int, hour: int):
    power = 6 + 4 * math.cos((hour - 6 * meter_id) * math.pi / 12) + rng.gauss(0, 0.2)
    temperature = rng.uniform(15, 45)
    fluctuation = rng.uniform(0, 5)
    fault_probability = 1 / (1 + math.exp(9 - 0.2 * temperature - 0.5 * fluctuation))
    return {name: rng.uniform(0, 5) for name in MEASURES} | {
        "power_kw": power,
        "wind_kw": 0.0,
        "temperature_c": temperature,
        "volt_fluct_pct": fluctuation,
        "transformer_fault": int(rng.random() < fault_probability),
        "load_kw": power + 0.2 * max(temperature - 30, 0) + rng.gauss(0, 0.1),
    }


def _generate_readings(rng: Random):
    edge_cases = [
        {"meter_id": None},
        {"read_at": None},
        {"load_kw": None},
        {"power_kw": math.nan},
        {"voltage_v": math.inf},
        {"humidity_pct": -99.9},
        {"transformer_fault": None},
    ]
    for reading_id in range(_METERS * _HOURS):
        meter_id, hour = divmod(reading_id, _HOURS)
        row = rows.reading(
            reading_id, meter_id, **_random_measurements(rng, meter_id, hour)
        )
        row |= {"read_at": _FIRST_HOUR + timedelta(hours=hour)} | rng.choice(
            [{}] * 100 + edge_cases
        )
        yield from [row] * rng.choice([1] * 30 + [3])


def _generate_exports(readings):
    def to_csv_line(row):
        cells = (row[name] for name in ("read_at", *NUMERIC_COLUMNS))
        return ",".join("" if cell is None else str(cell) for cell in cells)

    for start in range(0, len(readings), 100):
        lines = map(to_csv_line, readings[start : start + 100])
        yield rows.export(start, "\n".join([STANDARD_HEADER, *lines, "", "short,line"]))


def write_fleet_folder(folder: Path) -> str:
    readings = list(_generate_readings(Random(0)))
    tables = {"meter_readings": readings, "csv_exports": _generate_exports(readings)}
    return rows.write_folder(folder, tables)

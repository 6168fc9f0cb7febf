"""Meter reading columns and their CSV and JSON field names."""

from datetime import timedelta

# Column name -> field name used by meters and loggers, in the order that models expect.
WIRE_NAMES = {
    "voltage_v": "Voltage (V)",
    "current_a": "Current (A)",
    "power_kw": "Power Consumption (kW)",
    "reactive_kvar": "Reactive Power (kVAR)",
    "power_factor": "Power Factor",
    "solar_kw": "Solar Power (kW)",
    "wind_kw": "Wind Power (kW)",
    "grid_kw": "Grid Supply (kW)",
    "volt_fluct_pct": "Voltage Fluctuation (%)",
    "overload": "Overload Condition",
    "transformer_fault": "Transformer Fault",
    "temperature_c": "Temperature (°C)",
    "humidity_pct": "Humidity (%)",
    "price_usd_kwh": "Electricity Price (USD/kWh)",
    "load_kw": "Load (kW)",
}
TIME_FIELD = "Timestamp"
PREDICTION_FIELD = "Predicted Load (kW)"

LABEL = "load_kw"
FLAGS = ("overload", "transformer_fault")
NUMERIC_COLUMNS = tuple(WIRE_NAMES)
FEATURES = tuple(name for name in NUMERIC_COLUMNS if name != LABEL)
MEASURES = tuple(name for name in FEATURES if name not in FLAGS)

# Weather, generation and price columns to correlate with power consumption.
LOAD_FACTORS = ("temperature_c", "solar_kw", "wind_kw", "humidity_pct", "price_usd_kwh")

# Header names that identify the training label column, in priority order.
LABEL_CANDIDATES = (
    "target",
    "Global_active_power",
    "global_active_power",
    "consumption",
    "load",
)

# Flag values parsed as true; any other value is false.
TRUE_FLAG_VALUES = ("1", "Yes", "YES", "True", "true", "Y")

# A load strictly above this raises an overload alert.
ALERT_THRESHOLD_KW = 10.0

# Maximum expected interval between a meter's readings.
READING_INTERVAL = timedelta(minutes=15)

# How often the dashboard polls for new predictions.
REFRESH_INTERVAL = timedelta(seconds=5)

# A message is late if it arrives more than this long after its event time.
MAX_DELAY = timedelta(minutes=10)

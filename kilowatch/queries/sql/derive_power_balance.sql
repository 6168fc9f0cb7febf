WITH exact AS (
    SELECT DISTINCT reading_id, meter_id,
        CASE WHEN abs(COLUMNS('_(v|a|kw)$')) < 1e9
            THEN try_cast(COLUMNS('_(v|a|kw)$')::VARCHAR AS DECIMAL(19, 6)) END
    FROM meter_readings
), derived AS (
    SELECT *, round(voltage_v * current_a * 0.001, 3) AS power,
        round(if(power < solar_kw + wind_kw, 0, power - solar_kw - wind_kw), 2) AS grid
    FROM exact
)
SELECT reading_id, meter_id, power::DOUBLE AS derived_power_kw, grid::DOUBLE AS derived_grid_kw,
    abs(power_kw - power) <= 0.01 AS power_agrees, abs(grid_kw - grid) <= 0.01 AS grid_agrees
FROM derived

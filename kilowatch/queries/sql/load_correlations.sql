SELECT factor, count(x0) AS row_count, count(x) AS pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r_present,
    if(min(x0) < max(x0) AND min(y0) < max(y0), corr(x0, y0), NULL) AS r_zero_filled
FROM unnest(['temperature_c', 'solar_kw', 'wind_kw', 'humidity_pct', 'price_usd_kwh']) AS f(factor)
LEFT JOIN factor_pairs USING (factor) GROUP BY factor

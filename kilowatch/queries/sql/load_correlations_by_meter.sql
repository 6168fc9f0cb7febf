SELECT meter_id, factor, count(x) AS pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r_present,
    if(min(x0) < max(x0) AND min(y0) < max(y0), corr(x0, y0), NULL) AS r_zero_filled
FROM factor_pairs WHERE meter_id IS NOT NULL GROUP BY meter_id, factor

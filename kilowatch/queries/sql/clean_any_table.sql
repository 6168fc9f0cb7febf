WITH item_cells AS (
    SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
    FROM (SELECT row_number() OVER () AS row_no, * FROM lineitem)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax))
), filled_cells AS (
    SELECT *, min(value) OVER own < max(value) OVER own AS varies,
        coalesce(value, if(column_name = 'l_linenumber',
            trunc(avg(value) OVER own), avg(value) OVER own)) AS filled
    FROM item_cells WINDOW own AS (PARTITION BY column_name)
), capped_cells AS (
    SELECT *,
        if(varies, avg(filled) OVER own - 3 * stddev_samp(filled) OVER own, filled) AS low,
        if(varies, avg(filled) OVER own + 3 * stddev_samp(filled) OVER own, filled) AS high,
        least(greatest(filled, low), high) AS capped
    FROM filled_cells WINDOW own AS (PARTITION BY column_name)
), scaled_cells AS (
    SELECT *, avg(capped) OVER own AS center,
        CASE varies WHEN true THEN stddev_samp(capped) OVER own WHEN false THEN 1 END AS spread,
        (capped - center) / spread AS cleaned
    FROM capped_cells WINDOW own AS (PARTITION BY column_name)
)
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount,
    l_tax, l_returnflag, l_linestatus, l_shipdate
FROM (SELECT row_no, COLUMNS('^l_'), column_name, cleaned FROM scaled_cells)
PIVOT (any_value(cleaned) FOR column_name IN (
    'l_linenumber', 'l_quantity', 'l_extendedprice', 'l_discount', 'l_tax'
))

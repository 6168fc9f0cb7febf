-- A row of nulls changes no statistic, and gives the columns of an empty table their rows.
WITH items AS (FROM lineitem UNION ALL BY NAME SELECT NULL AS l_tax),
actions AS (FROM events UNION ALL BY NAME SELECT NULL AS value),
numbers AS (
    SELECT 'lineitem' AS table_name,
        unnest(['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber', 'l_quantity',
            'l_extendedprice', 'l_discount', 'l_tax']) AS column_name,
        unnest([l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity,
            l_extendedprice, l_discount, l_tax]) AS number
    FROM items
    UNION ALL
    SELECT 'events', unnest(['event_id', 'user_id', 'value']), unnest([event_id, user_id, value])
    FROM actions
), texts AS (
    SELECT 'lineitem' AS table_name, unnest(['l_returnflag', 'l_linestatus']) AS column_name,
        unnest([l_returnflag, l_linestatus]) AS text
    FROM items
    UNION ALL
    SELECT 'events', unnest(['event_type', 'props']), unnest([event_type, props]) FROM actions
), cells AS (
    SELECT *, if(isfinite(number), number, NULL) AS finite FROM (
        SELECT *, NULL AS text FROM numbers
        UNION ALL
        SELECT table_name, column_name,
            if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
                try_cast(text AS DOUBLE), NULL), text
        FROM texts
    )
)
SELECT table_name, column_name, greatest(count(finite), count(text)) AS present_values,
    avg(finite) AS mean, stddev_samp(finite) AS stddev,
    min(finite) FILTER (text IS NULL) AS minimum, max(finite) FILTER (text IS NULL) AS maximum,
    min(text) AS min_text, max(text) AS max_text
FROM cells GROUP BY ALL

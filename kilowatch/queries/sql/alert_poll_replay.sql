WITH visible AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, modified_at + INTERVAL 4999999 MICROSECOND) AS polled_at
    FROM prediction_records WHERE read_at IS NOT NULL AND modified_at IS NOT NULL
), polls AS (
    SELECT DISTINCT meter_id, polled_at,
        max({'read_at': read_at, 'written': written, 'load': load_or_zero})
            OVER (PARTITION BY meter_id ORDER BY polled_at) AS shown
    FROM visible
)
SELECT meter_id, polled_at, if(shown.load > 10, 'raised', 'cleared') AS transition,
    shown.read_at AS read_at, shown.load AS load_kw
FROM polls
QUALIFY (shown.load > 10)
    != lag(shown.load > 10, 1, false) OVER (PARTITION BY meter_id ORDER BY polled_at)

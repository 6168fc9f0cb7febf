SELECT shard_id, lag(shard_offset) OVER shard + 1 AS first_lost, shard_offset - 1 AS last_lost,
    last_lost - first_lost + 1 AS lost_messages,
    lag(received_at) OVER shard AS before_at, received_at AS after_at
FROM meter_messages
WINDOW shard AS (PARTITION BY shard_id ORDER BY shard_offset)
QUALIFY lost_messages > 0

"""DuckDB SQL batch queries that reproduce the final tables of the monitoring streams."""

STREAM_HOURLY_MESSAGE_COUNTS = """
SELECT topic, to_timestamp(epoch_us(publish_time) // 3600000000 * 3600) AS hour_start,
       sum(n)::BIGINT AS n_deliveries, count(*) AS n_messages, count(*) FILTER (n > 1) AS n_redelivered
FROM (SELECT topic, publish_time, message_id, count(*) AS n FROM topic_messages GROUP BY ALL) GROUP BY 1, 2
"""

STREAM_LANDING_SESSIONS = """
WITH pauses AS (
    SELECT *, epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (PARTITION BY bucket_name ORDER BY landed_at) AS pause
    FROM landed_files),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY bucket_name ORDER BY landed_at) AS session_no
    FROM pauses)
SELECT bucket_name, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, count(*) AS n_versions,
       count(DISTINCT file_name) AS n_names, sum(strlen(body))::BIGINT AS n_bytes
FROM numbered GROUP BY bucket_name, session_no
"""

"""DuckDB SQL implementations of the landed-file jobs that do not require parsing."""

UNCHANGED_DOWNLOADS = """
WITH versions AS (
    SELECT 'text' AS kind, bucket_name, file_name, landed_at, file_id, encode(body) AS content FROM landed_files
    UNION ALL SELECT 'workbook', bucket_name, file_name, landed_at, file_id, content FROM landed_workbooks),
compared AS (
    SELECT *, content IS NOT DISTINCT FROM lag(content) OVER (
        PARTITION BY kind, bucket_name, file_name ORDER BY landed_at, file_id) AS unchanged
    FROM versions)
SELECT kind, bucket_name, file_name, count(*) AS n_versions, count(DISTINCT content) AS n_contents,
       count(*) FILTER (unchanged) AS n_unchanged,
       sum(if(unchanged, octet_length(content), 0))::BIGINT AS wasted_bytes,
       max(landed_at) FILTER (NOT unchanged) AS last_changed_at
FROM compared GROUP BY 1, 2, 3
"""

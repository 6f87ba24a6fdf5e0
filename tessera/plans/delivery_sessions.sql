-- Runs of lines of one file that arrived at most five minutes after the line before.
WITH lines AS (SELECT DISTINCT line_id, file_name, arrived_at FROM stream_lines),
starts AS (
  SELECT *, coalesce(arrived_at - lag(arrived_at) OVER w > INTERVAL 5 MINUTE, true) AS new
  FROM lines WINDOW w AS (PARTITION BY file_name ORDER BY arrived_at)
),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY file_name ORDER BY arrived_at) AS session FROM starts)
SELECT file_name, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS lines
FROM numbered GROUP BY file_name, session

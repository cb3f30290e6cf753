WITH d AS (
  SELECT time,
         (epoch_us(logged_at) / 1e6 - (epoch(TIMESTAMPTZ '2026-03-02 00:00:00+00') + time * 86400)) / 3600.0 AS delay_hours
  FROM ad_clicks)
SELECT time, count(*) AS rows, count(*) FILTER (WHERE delay_hours > 24.0) AS late_rows, max(delay_hours) AS max_delay_hours
FROM d GROUP BY time

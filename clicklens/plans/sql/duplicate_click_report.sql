WITH per_release AS (
  SELECT release, time, user_id, creative_id, click_times, count(*) AS n
  FROM ad_clicks GROUP BY ALL),
per_content AS (
  SELECT time, user_id, creative_id, click_times, count(*) AS nrel, sum(n) AS total
  FROM per_release GROUP BY ALL)
SELECT r.release, CAST(sum(r.n) AS BIGINT) AS rows, CAST(sum(r.n) - count(*) AS BIGINT) AS surplus_in_release,
       CAST(coalesce(sum(CASE WHEN c.nrel > 1 THEN r.n END), 0) AS BIGINT) AS shared_rows
FROM per_release r
JOIN per_content c
  ON r.time IS NOT DISTINCT FROM c.time AND r.user_id IS NOT DISTINCT FROM c.user_id
 AND r.creative_id IS NOT DISTINCT FROM c.creative_id AND r.click_times IS NOT DISTINCT FROM c.click_times
GROUP BY r.release
UNION ALL
SELECT 'all', CAST(sum(total) AS BIGINT), CAST(sum(total) - count(*) AS BIGINT), CAST(0 AS BIGINT) FROM per_content

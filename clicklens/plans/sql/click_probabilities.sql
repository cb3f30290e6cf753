WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
matched AS (SELECT * FROM merged WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, creative_id DESC, click_times DESC NULLS LAST) AS rn
    FROM matched) WHERE rn <= 80),
w AS (
  SELECT *, CAST(greatest(coalesce(click_times, 0), 0) AS DOUBLE) AS w,
         sum(CAST(greatest(coalesce(click_times, 0), 0) AS DOUBLE)) OVER (PARTITION BY user_id) AS total,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM kept)
SELECT user_id,
       list_resize(list(CASE WHEN total > 0 THEN w / total ELSE 1.0 / n END ORDER BY time, creative_id, click_times NULLS FIRST), 80, 0.0) AS click_times_prob,
       CAST(count(*) AS INTEGER) AS length
FROM w GROUP BY user_id

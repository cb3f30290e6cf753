WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
matched AS (SELECT * FROM merged WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, creative_id DESC, click_times DESC NULLS LAST) AS rn
    FROM matched) WHERE rn <= 80)
SELECT user_id,
       list_resize(list(CAST(CASE WHEN click_times = 1 THEN 1 WHEN click_times = 2 THEN 2
                                  WHEN click_times BETWEEN 3 AND 5 THEN 3 WHEN click_times BETWEEN 6 AND 9 THEN 4
                                  WHEN click_times BETWEEN 10 AND 18 THEN 5 ELSE 6 END AS INTEGER) ORDER BY time, creative_id, click_times NULLS FIRST), 80, 0) AS click_times_buck,
       CAST(count(*) AS INTEGER) AS length
FROM kept GROUP BY user_id

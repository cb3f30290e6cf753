WITH rows_ AS (
  SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks
  WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
seq AS (
  SELECT user_id, creative_id,
         row_number() OVER (PARTITION BY user_id ORDER BY time, creative_id, click_times NULLS FIRST) AS pos
  FROM rows_)
SELECT a.creative_id AS left_token, b.creative_id AS right_token,
       sum(CAST(1 AS DOUBLE) / abs(a.pos - b.pos)) AS weight, count(*) AS pairs
FROM seq a JOIN seq b
  ON a.user_id = b.user_id AND a.pos <> b.pos AND abs(a.pos - b.pos) <= 10
GROUP BY 1, 2

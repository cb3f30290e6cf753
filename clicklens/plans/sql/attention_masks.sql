WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
matched AS (SELECT * FROM merged WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, creative_id DESC, click_times DESC NULLS LAST) AS rn
    FROM matched) WHERE rn <= 80),
masks AS (
  SELECT user_id, list_resize(list(CAST(coalesce(click_times, 0) AS INTEGER) ORDER BY time, creative_id, click_times NULLS FIRST), 80, -10000) AS attention_mask,
         CAST(count(*) AS INTEGER) AS length
  FROM kept GROUP BY user_id),
valid AS (
  SELECT *, list_transform(attention_mask, lambda m: CAST(least(greatest(m, 0), 1) AS INTEGER)) AS valid FROM masks)
SELECT user_id, attention_mask, valid,
       list_transform(valid, lambda v: CAST((1 - v) * -10000 AS INTEGER)) AS offset, length
FROM valid

WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
text AS (
  SELECT creative_id, min(ad_id) AS ad_id, min(product_id) AS product_id, min(product_category) AS product_category,
         min(advertiser_id) AS advertiser_id, min(industry) AS industry
  FROM ad_catalog GROUP BY creative_id),
rows AS (
  SELECT m.user_id, m.time, m.creative_id, m.click_times,
         t.ad_id, t.product_id, t.product_category, t.advertiser_id, t.industry
  FROM merged m JOIN text t USING (creative_id)),
long AS (
  SELECT user_id, time, creative_id, click_times, 'creative_id' AS field, CASE WHEN creative_id IS NULL OR CAST(creative_id AS VARCHAR) = '\N' THEN 'un' ELSE CAST(creative_id AS VARCHAR) END AS token FROM rows
  UNION ALL SELECT user_id, time, creative_id, click_times, 'ad_id' AS field, CASE WHEN ad_id IS NULL OR CAST(ad_id AS VARCHAR) = '\N' THEN 'un' ELSE CAST(ad_id AS VARCHAR) END AS token FROM rows
  UNION ALL SELECT user_id, time, creative_id, click_times, 'product_id' AS field, CASE WHEN product_id IS NULL OR CAST(product_id AS VARCHAR) = '\N' THEN 'un' ELSE CAST(product_id AS VARCHAR) END AS token FROM rows
  UNION ALL SELECT user_id, time, creative_id, click_times, 'product_category' AS field, CASE WHEN product_category IS NULL OR CAST(product_category AS VARCHAR) = '\N' THEN 'un' ELSE CAST(product_category AS VARCHAR) END AS token FROM rows
  UNION ALL SELECT user_id, time, creative_id, click_times, 'advertiser_id' AS field, CASE WHEN advertiser_id IS NULL OR CAST(advertiser_id AS VARCHAR) = '\N' THEN 'un' ELSE CAST(advertiser_id AS VARCHAR) END AS token FROM rows
  UNION ALL SELECT user_id, time, creative_id, click_times, 'industry' AS field, CASE WHEN industry IS NULL OR CAST(industry AS VARCHAR) = '\N' THEN 'un' ELSE CAST(industry AS VARCHAR) END AS token FROM rows
  UNION ALL SELECT user_id, time, creative_id, click_times, 'click_times' AS field, CASE WHEN click_times IS NULL OR CAST(click_times AS VARCHAR) = '\N' THEN 'un' ELSE CAST(click_times AS VARCHAR) END AS token FROM rows
  UNION ALL SELECT user_id, time, creative_id, click_times, 'time' AS field, CASE WHEN time IS NULL OR CAST(time AS VARCHAR) = '\N' THEN 'un' ELSE CAST(time AS VARCHAR) END AS token FROM rows),
vocab AS (
  SELECT field, token, CAST(row_number() OVER (PARTITION BY field ORDER BY freq DESC, token) AS INTEGER) AS idx, freq
  FROM (SELECT field, token, count(*) AS freq FROM long GROUP BY field, token)),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY time DESC, creative_id DESC, click_times DESC NULLS LAST) AS rn
  FROM long)
SELECT l.user_id,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'creative_id'), 80, 0) AS creative_id,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'ad_id'), 80, 0) AS ad_id,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'product_id'), 80, 0) AS product_id,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'product_category'), 80, 0) AS product_category,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'advertiser_id'), 80, 0) AS advertiser_id,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'industry'), 80, 0) AS industry,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'click_times'), 80, 0) AS click_times,
       list_resize(list(v.idx ORDER BY l.time, creative_id, click_times NULLS FIRST) FILTER (WHERE l.field = 'time'), 80, 0) AS time,
       CAST(count(*) FILTER (WHERE l.field = 'creative_id') AS INTEGER) AS length
FROM ranked l JOIN vocab v USING (field, token)
WHERE l.rn <= 80
GROUP BY l.user_id

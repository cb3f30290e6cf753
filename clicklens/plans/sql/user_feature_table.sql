WITH merged AS (
  SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
ads AS (
  SELECT creative_id,
         min(CASE WHEN regexp_matches(product_id, '^ *[0-9]{1,18} *$') THEN CAST(trim(product_id) AS BIGINT) END) AS product_id,
         min(product_category) AS product_category,
         min(advertiser_id) AS advertiser_id,
         min(CASE WHEN regexp_matches(industry, '^ *[0-9]{1,18} *$') THEN CAST(trim(industry) AS BIGINT) END) AS industry
  FROM ad_catalog GROUP BY creative_id),
rows AS (
  SELECT m.*, a.product_category, a.advertiser_id, a.industry
  FROM merged m LEFT JOIN ads a USING (creative_id)),
dimsums AS (
  SELECT user_id, 'advertiser_id' AS dim, sum(click_times) AS s FROM rows WHERE advertiser_id IS NOT NULL GROUP BY user_id, advertiser_id
  UNION ALL
  SELECT user_id, 'product_category', sum(click_times) FROM rows WHERE product_category IS NOT NULL GROUP BY user_id, product_category
  UNION ALL
  SELECT user_id, 'industry', sum(click_times) FROM rows WHERE industry IS NOT NULL GROUP BY user_id, industry),
stats AS (
  SELECT user_id,
         avg(s) FILTER (WHERE dim = 'advertiser_id') AS advertiser_id_click_times_mean,
         CAST(max(s) FILTER (WHERE dim = 'advertiser_id') AS BIGINT) AS advertiser_id_click_times_max,
         stddev_pop(s) FILTER (WHERE dim = 'advertiser_id') AS advertiser_id_click_times_std,
         CAST(min(s) FILTER (WHERE dim = 'advertiser_id') AS BIGINT) AS advertiser_id_click_times_min,
         avg(s) FILTER (WHERE dim = 'product_category') AS product_category_click_times_mean,
         CAST(max(s) FILTER (WHERE dim = 'product_category') AS BIGINT) AS product_category_click_times_max,
         stddev_pop(s) FILTER (WHERE dim = 'product_category') AS product_category_click_times_std,
         CAST(min(s) FILTER (WHERE dim = 'product_category') AS BIGINT) AS product_category_click_times_min,
         avg(s) FILTER (WHERE dim = 'industry') AS industry_click_times_mean,
         CAST(max(s) FILTER (WHERE dim = 'industry') AS BIGINT) AS industry_click_times_max,
         stddev_pop(s) FILTER (WHERE dim = 'industry') AS industry_click_times_std,
         CAST(min(s) FILTER (WHERE dim = 'industry') AS BIGINT) AS industry_click_times_min
  FROM dimsums WHERE s IS NOT NULL GROUP BY user_id),
days AS (SELECT DISTINCT user_id, time FROM merged),
ordered AS (
  SELECT user_id, time,
         time - lag(time) OVER (PARTITION BY user_id ORDER BY time) AS gap,
         time - row_number() OVER (PARTITION BY user_id ORDER BY time) AS island
  FROM days),
dayf AS (
  SELECT user_id, CAST(count(*) AS INTEGER) AS len_active_days,
         avg(gap) AS active_days_gap_mean,
         CAST(max(gap) AS INTEGER) AS active_days_gap_max,
         stddev_pop(gap) AS active_days_gap_std
  FROM ordered GROUP BY user_id),
streak AS (
  SELECT user_id, CAST(max(n) AS INTEGER) AS longest_consecutive_active_days
  FROM (SELECT user_id, island, count(*) AS n FROM ordered GROUP BY user_id, island) GROUP BY user_id),
uniq AS (
  SELECT user_id,
         CAST(count(DISTINCT creative_id) + max(CASE WHEN creative_id IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS num_unique_creative_id,
         CAST(count(DISTINCT advertiser_id) + max(CASE WHEN advertiser_id IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS num_unique_advertiser_id,
         CAST(count(DISTINCT industry) + max(CASE WHEN industry IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS num_unique_industry,
         CAST(count(DISTINCT product_category) + max(CASE WHEN product_category IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS num_unique_product_category
  FROM rows GROUP BY user_id)
SELECT u.user_id,
       s.advertiser_id_click_times_mean, s.advertiser_id_click_times_max, s.advertiser_id_click_times_std, s.advertiser_id_click_times_min,
       s.product_category_click_times_mean, s.product_category_click_times_max, s.product_category_click_times_std, s.product_category_click_times_min,
       s.industry_click_times_mean, s.industry_click_times_max, s.industry_click_times_std, s.industry_click_times_min,
       d.len_active_days, k.longest_consecutive_active_days,
       d.active_days_gap_mean, d.active_days_gap_max, d.active_days_gap_std,
       u.num_unique_creative_id, u.num_unique_advertiser_id, u.num_unique_industry, u.num_unique_product_category
FROM uniq u
JOIN dayf d USING (user_id)
JOIN streak k USING (user_id)
LEFT JOIN stats s USING (user_id)

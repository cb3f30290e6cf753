WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
subsets AS (
  SELECT user_id, CASE WHEN bool_or(release = 'test') THEN 'test' ELSE 'train' END AS subset
  FROM ad_clicks GROUP BY user_id),
parsed AS (
  SELECT creative_id, ad_id, product_category, advertiser_id,
         (product_id IS NOT NULL AND product_id <> '\N' AND NOT regexp_matches(product_id, '^ *[0-9]{1,18} *$'))
         OR (industry IS NOT NULL AND industry <> '\N' AND NOT regexp_matches(industry, '^ *[0-9]{1,18} *$')) AS malformed,
         CASE WHEN regexp_matches(product_id, '^ *[0-9]{1,18} *$') THEN CAST(trim(product_id) AS BIGINT) END AS product_id,
         CASE WHEN regexp_matches(industry, '^ *[0-9]{1,18} *$') THEN CAST(trim(industry) AS BIGINT) END AS industry
  FROM ad_catalog),
clean AS (
  SELECT creative_id, min(ad_id) AS ad_id, min(product_id) AS product_id, min(product_category) AS product_category,
         min(advertiser_id) AS advertiser_id, min(industry) AS industry
  FROM parsed GROUP BY creative_id
  HAVING NOT bool_or(malformed) AND count(DISTINCT (ad_id, product_id, product_category, advertiser_id, industry)) = 1),
labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender,
         CAST((min(gender) - 1) * 10 + min(age) - 1 AS INTEGER) AS y
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1)
SELECT s.subset, m.time, m.user_id, m.creative_id, m.click_times,
       c.ad_id, c.product_id, c.product_category, c.advertiser_id, c.industry,
       l.age, l.gender, l.y
FROM merged m
JOIN subsets s USING (user_id)
LEFT JOIN clean c USING (creative_id)
LEFT JOIN labels l USING (user_id)

WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
ads AS (
  SELECT creative_id, min(ad_id) AS ad_id,
         min(CASE WHEN regexp_matches(product_id, '^ *[0-9]{1,18} *$') THEN CAST(trim(product_id) AS BIGINT) END) AS product_id,
         min(product_category) AS product_category, min(advertiser_id) AS advertiser_id,
         min(CASE WHEN regexp_matches(industry, '^ *[0-9]{1,18} *$') THEN CAST(trim(industry) AS BIGINT) END) AS industry
  FROM ad_catalog GROUP BY creative_id),
labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender, CAST((min(gender) - 1) * 10 + min(age) - 1 AS INTEGER) AS y
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
rows AS (SELECT m.user_id, a.advertiser_id, a.industry, l.age FROM merged m LEFT JOIN ads a USING (creative_id) LEFT JOIN labels l USING (user_id)),
pairs AS (
  SELECT 'advertiser_id' AS column_name, age, advertiser_id AS item, user_id FROM rows WHERE age IS NOT NULL AND advertiser_id IS NOT NULL
  UNION ALL SELECT 'industry', age, industry, user_id FROM rows WHERE age IS NOT NULL AND industry IS NOT NULL),
counts AS (SELECT column_name, age, item, count(DISTINCT user_id) AS users FROM pairs GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name, age ORDER BY users DESC, item) AS rank FROM counts),
kept AS (SELECT column_name, item FROM ranked WHERE rank <= 10 GROUP BY ALL HAVING count(*) < 10),
clicked AS (
  SELECT DISTINCT user_id, 'advertiser_id' AS column_name, advertiser_id AS item FROM rows WHERE advertiser_id IS NOT NULL
  UNION SELECT DISTINCT user_id, 'industry', industry FROM rows WHERE industry IS NOT NULL)
SELECT u.user_id, k.column_name, k.item,
       CAST(CASE WHEN c.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS flag
FROM (SELECT DISTINCT user_id FROM merged) u CROSS JOIN kept k
LEFT JOIN clicked c ON c.user_id = u.user_id AND c.column_name = k.column_name AND c.item = k.item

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
users AS (
  SELECT l.age AS class, a.advertiser_id AS item, count(DISTINCT m.user_id) AS users
  FROM merged m JOIN labels l USING (user_id) LEFT JOIN ads a USING (creative_id)
  WHERE a.advertiser_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY users DESC, item) AS rank FROM users)
SELECT item, CAST(count(*) AS INTEGER) AS classes_in_top, count(*) < 10 AS kept
FROM ranked WHERE rank <= 10 GROUP BY item

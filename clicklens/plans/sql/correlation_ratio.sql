WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
ads AS (
  SELECT creative_id, min(ad_id) AS ad_id,
         min(CASE WHEN regexp_matches(product_id, '^ *[0-9]{1,18} *$') THEN CAST(trim(product_id) AS BIGINT) END) AS product_id,
         min(product_category) AS product_category, min(advertiser_id) AS advertiser_id,
         min(CASE WHEN regexp_matches(industry, '^ *[0-9]{1,18} *$') THEN CAST(trim(industry) AS BIGINT) END) AS industry
  FROM ad_catalog GROUP BY creative_id),
labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender, (min(gender) - 1) * 10 + min(age) - 1 AS y
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
rows AS (
  SELECT coalesce(m.time, 0) AS time, coalesce(m.click_times, 0) AS click_times,
         coalesce(a.product_category, 0) AS product_category, coalesce(a.advertiser_id, 0) AS advertiser_id,
         coalesce(a.industry, 0) AS industry, l.age, l.gender, l.y
  FROM merged m LEFT JOIN ads a USING (creative_id) JOIN labels l USING (user_id)),
pairs AS (
  SELECT 'product_category' AS category_column, 'click_times' AS measure_column, CAST(product_category AS DOUBLE) AS cat, CAST(click_times AS DOUBLE) AS m FROM rows
  UNION ALL SELECT 'industry' AS category_column, 'click_times' AS measure_column, CAST(industry AS DOUBLE) AS cat, CAST(click_times AS DOUBLE) AS m FROM rows
  UNION ALL SELECT 'age' AS category_column, 'click_times' AS measure_column, CAST(age AS DOUBLE) AS cat, CAST(click_times AS DOUBLE) AS m FROM rows
  UNION ALL SELECT 'y' AS category_column, 'time' AS measure_column, CAST(y AS DOUBLE) AS cat, CAST(time AS DOUBLE) AS m FROM rows),
mu AS (SELECT category_column, measure_column, avg(m) AS mu FROM pairs GROUP BY ALL),
groups AS (SELECT category_column, measure_column, cat, count(*) AS nc, avg(m) AS mc FROM pairs GROUP BY ALL),
num AS (
  SELECT g.category_column, g.measure_column, sum(g.nc * pow(g.mc - u.mu, 2)) AS between_ss
  FROM groups g JOIN mu u USING (category_column, measure_column) GROUP BY ALL),
den AS (
  SELECT p.category_column, p.measure_column, sum(pow(p.m - u.mu, 2)) AS total_ss
  FROM pairs p JOIN mu u USING (category_column, measure_column) GROUP BY ALL)
SELECT category_column, measure_column,
       CASE WHEN between_ss = 0 THEN 0.0 ELSE sqrt(between_ss / total_ss) END AS eta
FROM num JOIN den USING (category_column, measure_column)

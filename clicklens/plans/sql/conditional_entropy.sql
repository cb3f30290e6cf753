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
  SELECT 'product_category' AS x_column, 'y' AS y_column, CAST(product_category AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM rows
  UNION ALL SELECT 'industry' AS x_column, 'age' AS y_column, CAST(industry AS DOUBLE) AS x, CAST(age AS DOUBLE) AS y FROM rows
  UNION ALL SELECT 'advertiser_id' AS x_column, 'gender' AS y_column, CAST(advertiser_id AS DOUBLE) AS x, CAST(gender AS DOUBLE) AS y FROM rows
  UNION ALL SELECT 'y' AS x_column, 'product_category' AS y_column, CAST(y AS DOUBLE) AS x, CAST(product_category AS DOUBLE) AS y FROM rows
  UNION ALL SELECT 'gender' AS x_column, 'industry' AS y_column, CAST(gender AS DOUBLE) AS x, CAST(industry AS DOUBLE) AS y FROM rows),
cells AS (SELECT x_column, y_column, x, y, count(*) AS c FROM pairs GROUP BY ALL),
tab AS (
  SELECT *, sum(c) OVER (PARTITION BY x_column, y_column, x) AS cx,
            sum(c) OVER (PARTITION BY x_column, y_column, y) AS cy,
            sum(c) OVER (PARTITION BY x_column, y_column) AS n
  FROM cells),
ent AS (
  SELECT x_column, y_column, sum(c / n * ln(cy / c)) AS h_xy FROM tab GROUP BY x_column, y_column),
hx AS (
  SELECT x_column, y_column, sum(-cx / n * ln(cx / n)) AS h_x
  FROM (SELECT DISTINCT x_column, y_column, x, cx, n FROM tab) GROUP BY x_column, y_column)
SELECT x_column, y_column, h_xy AS entropy FROM ent

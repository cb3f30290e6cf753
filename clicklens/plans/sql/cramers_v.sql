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
xs AS (SELECT x_column, y_column, x, sum(c) AS cx FROM cells GROUP BY ALL),
ys AS (SELECT x_column, y_column, y, sum(c) AS cy FROM cells GROUP BY ALL),
full_grid AS (
  SELECT xs.x_column, xs.y_column, xs.x, ys.y, xs.cx, ys.cy
  FROM xs JOIN ys USING (x_column, y_column)),
dims AS (
  SELECT x_column, y_column, sum(c) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS k FROM cells GROUP BY ALL),
chi AS (
  SELECT g.x_column, g.y_column, d.n, d.r, d.k,
         sum(CASE WHEN d.r = 2 AND d.k = 2
                  THEN pow(greatest(abs(coalesce(c.c, 0) - g.cx * g.cy / d.n) - 0.5, 0), 2) / (g.cx * g.cy / d.n)
                  ELSE pow(coalesce(c.c, 0) - g.cx * g.cy / d.n, 2) / (g.cx * g.cy / d.n) END) AS chi2
  FROM full_grid g JOIN dims d USING (x_column, y_column)
  LEFT JOIN cells c ON c.x_column = g.x_column AND c.y_column = g.y_column AND c.x = g.x AND c.y = g.y
  GROUP BY g.x_column, g.y_column, d.n, d.r, d.k),
v AS (
  SELECT *, greatest(0, chi2 / n - (k - 1) * (r - 1) / (n - 1)) AS phi2,
            least(k - pow(k - 1, 2) / (n - 1) - 1, r - pow(r - 1, 2) / (n - 1) - 1) AS denom
  FROM chi)
SELECT x_column, y_column, chi2,
       CASE WHEN r <= 1 OR k <= 1 OR denom <= 0 THEN NULL ELSE sqrt(phi2 / denom) END AS v
FROM v

WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender, (min(gender) - 1) * 10 + min(age) - 1 AS y
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
rows AS (SELECT l.age, l.gender, l.y FROM merged m JOIN labels l USING (user_id)),
counts AS (
  SELECT 'age' AS label, CAST(age AS INTEGER) AS class, count(*) AS click_rows FROM rows GROUP BY age
  UNION ALL SELECT 'gender', CAST(gender AS INTEGER), count(*) FROM rows GROUP BY gender
  UNION ALL SELECT 'y', CAST(y AS INTEGER), count(*) FROM rows GROUP BY y)
SELECT label, class, click_rows, click_rows / sum(click_rows) OVER (PARTITION BY label) AS share FROM counts

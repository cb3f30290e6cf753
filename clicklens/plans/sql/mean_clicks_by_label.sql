WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
rows AS (SELECT l.age, l.gender, m.click_times FROM merged m JOIN labels l USING (user_id) WHERE m.click_times IS NOT NULL)
SELECT 'age' AS label, CAST(age AS INTEGER) AS class, count(*) AS rows, avg(click_times) AS mean_click_times FROM rows GROUP BY age
UNION ALL
SELECT 'gender', CAST(gender AS INTEGER), count(*), avg(click_times) FROM rows GROUP BY gender

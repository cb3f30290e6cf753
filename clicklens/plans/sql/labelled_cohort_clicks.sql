WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1)
SELECT m.time, m.user_id, m.creative_id, m.click_times, l.age, l.gender,
       CAST((l.gender - 1) * 10 + l.age - 1 AS INTEGER) AS y
FROM merged m JOIN labels l USING (user_id)
WHERE l.age BETWEEN 3 AND 5 AND m.time BETWEEN 30 AND 60

WITH labels AS (
  SELECT user_id FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1)
SELECT c.user_id, CASE WHEN l.user_id IS NOT NULL THEN 'train' ELSE 'score' END AS role
FROM (SELECT DISTINCT user_id FROM ad_clicks) c LEFT JOIN labels l USING (user_id)

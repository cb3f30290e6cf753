WITH checks AS (
  SELECT user_id,
         bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AS ok,
         count(DISTINCT (age, gender)) AS versions,
         min(age) AS age, min(gender) AS gender
  FROM user_labels GROUP BY user_id)
SELECT user_id, age, gender, CAST((gender - 1) * 10 + age - 1 AS INTEGER) AS y
FROM checks WHERE ok AND versions = 1

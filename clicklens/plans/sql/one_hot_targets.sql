WITH labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender, CAST((min(gender) - 1) * 10 + min(age) - 1 AS INTEGER) AS y
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1)
SELECT user_id,
       list_transform(range(1, 11), lambda i: CAST(CASE WHEN i = age THEN 1 ELSE 0 END AS INTEGER)) AS age_onehot,
       list_transform(range(1, 3), lambda i: CAST(CASE WHEN i = gender THEN 1 ELSE 0 END AS INTEGER)) AS gender_onehot,
       list_transform(range(1, 21), lambda i: CAST(CASE WHEN i = y + 1 THEN 1 ELSE 0 END AS INTEGER)) AS y_onehot
FROM labels

WITH labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender, CAST((min(gender) - 1) * 10 + min(age) - 1 AS INTEGER) AS y
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
hashed AS (SELECT user_id, y, CAST(concat('0x', substr(md5(concat_ws(':', 42, user_id)), 1, 8)) AS BIGINT) AS h FROM labels)
SELECT user_id, y, CAST((row_number() OVER (PARTITION BY y ORDER BY h, user_id) - 1) % 5 AS INTEGER) AS fold
FROM hashed

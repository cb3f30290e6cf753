WITH labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender, CAST((min(gender) - 1) * 10 + min(age) - 1 AS INTEGER) AS y
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
per_epoch AS (
  SELECT e.epoch, l.user_id,
         CAST(concat('0x', substr(md5(concat_ws(':', 42, e.epoch, l.user_id)), 1, 8)) AS BIGINT) AS h
  FROM labels l CROSS JOIN (SELECT CAST(range AS INTEGER) AS epoch FROM range(0, 3)) e),
ranked AS (SELECT epoch, user_id, row_number() OVER (PARTITION BY epoch ORDER BY h, user_id) AS rk FROM per_epoch),
n AS (SELECT count(*) AS n FROM labels)
SELECT epoch, user_id, CAST((rk - 1) // 256 AS INTEGER) AS batch
FROM ranked, n WHERE rk <= n.n - n.n % 256

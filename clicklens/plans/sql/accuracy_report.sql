WITH labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender
  FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
valid AS (
  SELECT s.user_id, s.model, s.target, s.fold, CAST(s.prob AS DOUBLE[]) AS prob,
         CASE WHEN s.target = 'age' THEN l.age ELSE l.gender END AS label
  FROM model_scores s JOIN labels l USING (user_id) WHERE s.split = 'valid'),
scored AS (
  SELECT *, list_position(prob, list_max(prob)) AS predicted,
         -ln(least(greatest(prob[label], 1e-7), 1 - 1e-7)) AS loss
  FROM valid),
per AS (
  SELECT model, target, count(*) AS rows, count(*) FILTER (WHERE predicted = label) AS correct,
         count(*) FILTER (WHERE predicted = label) / count(*) AS accuracy
  FROM scored GROUP BY model, target)
SELECT * FROM per
UNION ALL
SELECT model, 'sum', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), sum(accuracy) FROM per
WHERE target IN ('age', 'gender') GROUP BY model

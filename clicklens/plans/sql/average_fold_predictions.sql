WITH test AS (SELECT * FROM model_scores WHERE split = 'test'),
elems AS (
  SELECT user_id, model, target, fold, CAST(unnest(prob) AS DOUBLE) AS p, unnest(range(1, len(prob) + 1)) AS i FROM test),
avg AS (
  SELECT user_id, model, target, list(v ORDER BY i) AS prob, CAST(max(folds) AS INTEGER) AS folds
  FROM (SELECT user_id, model, target, i, sum(p / 5) AS v, count(*) AS folds FROM elems GROUP BY ALL)
  GROUP BY ALL)
SELECT user_id, model, target, prob, folds FROM avg

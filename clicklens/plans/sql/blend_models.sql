WITH test AS (SELECT * FROM model_scores WHERE split = 'test'),
elems AS (
  SELECT user_id, model, target, fold, CAST(unnest(prob) AS DOUBLE) AS p, unnest(range(1, len(prob) + 1)) AS i FROM test),
avg AS (
  SELECT user_id, model, target, list(v ORDER BY i) AS prob, CAST(max(folds) AS INTEGER) AS folds
  FROM (SELECT user_id, model, target, i, sum(p / 5) AS v, count(*) AS folds FROM elems GROUP BY ALL)
  GROUP BY ALL),
models AS (SELECT count(DISTINCT model) AS m FROM model_scores),
eavg AS (
  SELECT a.user_id, a.target, a.model, unnest(a.prob) AS p, unnest(range(1, len(a.prob) + 1)) AS i FROM avg a),
blended AS (
  SELECT user_id, target, list(v ORDER BY i) AS prob
  FROM (SELECT e.user_id, e.target, e.i, sum(e.p / m.m) AS v, count(DISTINCT e.model) AS nm
        FROM eavg e, models m GROUP BY e.user_id, e.target, e.i, m.m HAVING count(DISTINCT e.model) = m.m)
  GROUP BY user_id, target)
SELECT user_id, target, prob, list_position(prob, list_max(prob)) AS predicted FROM blended

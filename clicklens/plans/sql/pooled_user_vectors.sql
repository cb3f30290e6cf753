WITH rows_ AS (
  SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks
  WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
ranked AS (
  SELECT user_id, creative_id,
         row_number() OVER (PARTITION BY user_id ORDER BY time DESC, creative_id DESC, click_times DESC NULLS LAST) AS rn
  FROM rows_),
kept AS (SELECT user_id, creative_id FROM ranked WHERE rn <= 80),
usable AS (
  SELECT TRY_CAST(token AS BIGINT) AS creative_id, vector FROM token_vectors
  WHERE field = 'creative_id' AND len(vector) = 16 AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x)))),
vecs AS (
  SELECT k.user_id, u.vector IS NOT NULL AS has_vector,
         coalesce(u.vector, list_transform(range(16), lambda i: CAST(0 AS FLOAT))) AS vec
  FROM kept k LEFT JOIN usable u USING (creative_id)),
elems AS (
  SELECT user_id, i, max(vec[i]) AS m FROM vecs CROSS JOIN range(1, 17) t(i) GROUP BY 1, 2),
pooled AS (SELECT user_id, list(m ORDER BY i) AS pooled FROM elems GROUP BY 1),
covered AS (SELECT user_id, CAST(count(*) FILTER (WHERE has_vector) AS INTEGER) AS covered FROM vecs GROUP BY 1)
SELECT p.user_id, p.pooled, c.covered FROM pooled p JOIN covered c USING (user_id)

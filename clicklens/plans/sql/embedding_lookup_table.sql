WITH rows_ AS (
  SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks
  WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
ads AS (SELECT creative_id, min(ad_id) AS ad_id FROM ad_catalog GROUP BY 1),
toks AS (
  SELECT 'creative_id' AS field, CAST(creative_id AS VARCHAR) AS token FROM rows_
  UNION ALL
  SELECT 'ad_id' AS field, CAST(a.ad_id AS VARCHAR) AS token FROM rows_ JOIN ads a USING (creative_id)),
vocab AS (
  SELECT field, token,
         CAST(row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, token) AS INTEGER) AS idx
  FROM toks GROUP BY 1, 2),
usable AS (
  SELECT field, token, vector FROM token_vectors
  WHERE len(vector) = 16 AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x)))),
zeros AS (SELECT list_transform(range(16), lambda i: CAST(0 AS FLOAT)) AS z)
SELECT v.field, v.idx, v.token, coalesce(u.vector, (SELECT z FROM zeros)) AS vector,
       u.vector IS NOT NULL AS has_vector
FROM vocab v LEFT JOIN usable u USING (field, token)
UNION ALL
SELECT f.field, 0 AS idx, NULL AS token, (SELECT z FROM zeros) AS vector, false AS has_vector
FROM (VALUES ('creative_id'), ('ad_id')) f(field)

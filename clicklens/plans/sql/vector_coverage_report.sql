WITH rows_ AS (
  SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks
  WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
ads AS (SELECT creative_id, min(ad_id) AS ad_id FROM ad_catalog GROUP BY 1),
toks AS (
  SELECT 'creative_id' AS field, CAST(creative_id AS VARCHAR) AS token FROM rows_
  UNION ALL
  SELECT 'ad_id' AS field, CAST(a.ad_id AS VARCHAR) AS token FROM rows_ JOIN ads a USING (creative_id)),
usable AS (
  SELECT field, token FROM token_vectors
  WHERE len(vector) = 16 AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x)))),
bad AS (
  SELECT field, count(*) AS bad_vectors FROM token_vectors
  WHERE len(vector) <> 16 OR list_bool_or(list_transform(vector, lambda x: isnan(x)))
  GROUP BY 1)
SELECT t.field,
       count(DISTINCT t.token) AS tokens,
       count(DISTINCT CASE WHEN u.token IS NULL THEN t.token END) AS missing_tokens,
       count(*) FILTER (WHERE u.token IS NULL) AS missing_rows,
       coalesce(max(b.bad_vectors), 0) AS bad_vectors
FROM toks t
LEFT JOIN usable u USING (field, token)
LEFT JOIN bad b ON b.field = t.field
GROUP BY t.field

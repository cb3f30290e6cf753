WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
matched AS (SELECT * FROM merged WHERE creative_id IN (SELECT creative_id FROM ad_catalog)),
labels AS (
  SELECT user_id FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
vocab AS (SELECT DISTINCT CAST(creative_id AS VARCHAR) AS token FROM matched WHERE user_id IN (SELECT user_id FROM labels)),
first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time, creative_id, click_times NULLS FIRST) AS rn FROM matched)
  WHERE rn <= 80)
SELECT f.user_id,
       list_resize(list(CASE WHEN v.token IS NULL THEN '<UNK>' ELSE CAST(f.creative_id AS VARCHAR) END
                        ORDER BY f.time, f.creative_id, f.click_times NULLS FIRST), 80, '<PAD>') AS tokens,
       CAST(count(*) AS INTEGER) AS seq_len
FROM first_rows f LEFT JOIN vocab v ON v.token = CAST(f.creative_id AS VARCHAR)
GROUP BY f.user_id

WITH counts AS (
  SELECT 'ad_clicks' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_clicks
  UNION ALL
  SELECT 'ad_clicks' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_clicks
  UNION ALL
  SELECT 'ad_clicks' AS table_name, 'creative_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE creative_id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_clicks
  UNION ALL
  SELECT 'ad_clicks' AS table_name, 'click_times' AS column_name, count(*) AS rows, count(*) FILTER (WHERE click_times IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_clicks
  UNION ALL
  SELECT 'ad_clicks' AS table_name, 'release' AS column_name, count(*) AS rows, count(*) FILTER (WHERE release IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_clicks
  UNION ALL
  SELECT 'ad_clicks' AS table_name, 'logged_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE logged_at IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_clicks
  UNION ALL
  SELECT 'ad_catalog' AS table_name, 'creative_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE creative_id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_catalog
  UNION ALL
  SELECT 'ad_catalog' AS table_name, 'ad_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ad_id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_catalog
  UNION ALL
  SELECT 'ad_catalog' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS null_count, CAST(count(*) FILTER (WHERE product_id = '\N') AS BIGINT) AS sentinel_count FROM ad_catalog
  UNION ALL
  SELECT 'ad_catalog' AS table_name, 'product_category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_category IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_catalog
  UNION ALL
  SELECT 'ad_catalog' AS table_name, 'advertiser_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE advertiser_id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_catalog
  UNION ALL
  SELECT 'ad_catalog' AS table_name, 'industry' AS column_name, count(*) AS rows, count(*) FILTER (WHERE industry IS NULL) AS null_count, CAST(count(*) FILTER (WHERE industry = '\N') AS BIGINT) AS sentinel_count FROM ad_catalog
  UNION ALL
  SELECT 'ad_catalog' AS table_name, 'release' AS column_name, count(*) AS rows, count(*) FILTER (WHERE release IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM ad_catalog
  UNION ALL
  SELECT 'user_labels' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM user_labels
  UNION ALL
  SELECT 'user_labels' AS table_name, 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM user_labels
  UNION ALL
  SELECT 'user_labels' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gender IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM user_labels
  UNION ALL
  SELECT 'user_labels' AS table_name, 'release' AS column_name, count(*) AS rows, count(*) FILTER (WHERE release IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM user_labels
  UNION ALL
  SELECT 'model_scores' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM model_scores
  UNION ALL
  SELECT 'model_scores' AS table_name, 'model' AS column_name, count(*) AS rows, count(*) FILTER (WHERE model IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM model_scores
  UNION ALL
  SELECT 'model_scores' AS table_name, 'target' AS column_name, count(*) AS rows, count(*) FILTER (WHERE target IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM model_scores
  UNION ALL
  SELECT 'model_scores' AS table_name, 'fold' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fold IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM model_scores
  UNION ALL
  SELECT 'model_scores' AS table_name, 'split' AS column_name, count(*) AS rows, count(*) FILTER (WHERE split IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM model_scores
  UNION ALL
  SELECT 'model_scores' AS table_name, 'prob' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prob IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM model_scores
  UNION ALL
  SELECT 'token_vectors' AS table_name, 'field' AS column_name, count(*) AS rows, count(*) FILTER (WHERE field IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM token_vectors
  UNION ALL
  SELECT 'token_vectors' AS table_name, 'token' AS column_name, count(*) AS rows, count(*) FILTER (WHERE token IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM token_vectors
  UNION ALL
  SELECT 'token_vectors' AS table_name, 'vector' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vector IS NULL) AS null_count, CAST(NULL AS BIGINT) AS sentinel_count FROM token_vectors)
SELECT table_name, column_name, rows, null_count,
       round_even(100.0 * null_count / rows, 2) AS null_pct,
       round_even(100.0 * null_count / rows, 2) >= 30 AS flagged,
       sentinel_count,
       round_even(100.0 * sentinel_count / rows, 2) AS sentinel_pct
FROM counts

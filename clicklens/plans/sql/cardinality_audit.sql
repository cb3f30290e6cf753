SELECT 'ad_clicks' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(DISTINCT user_id) AS distinct_values,
       CAST(NULL AS BIGINT) AS expected, CAST(NULL AS BOOLEAN) AS matches FROM ad_clicks
UNION ALL SELECT 'ad_clicks', 'creative_id', count(*), count(DISTINCT creative_id), NULL, NULL FROM ad_clicks
UNION ALL SELECT 'ad_catalog', 'creative_id', count(*), count(DISTINCT creative_id), NULL, NULL FROM ad_catalog
UNION ALL SELECT 'ad_catalog', 'advertiser_id', count(*), count(DISTINCT advertiser_id), NULL, NULL FROM ad_catalog
UNION ALL SELECT 'user_labels', 'user_id', count(*), count(DISTINCT user_id), NULL, NULL FROM user_labels

WITH ranges AS (
  SELECT 'ad_clicks' AS table_name, 'time' AS column_name, CAST(min(time) AS BIGINT) AS lo, CAST(max(time) AS BIGINT) AS hi, 'IntegerType' AS declared FROM ad_clicks
  UNION ALL SELECT 'ad_clicks', 'user_id', min(user_id), max(user_id), 'LongType' FROM ad_clicks
  UNION ALL SELECT 'ad_clicks', 'creative_id', min(creative_id), max(creative_id), 'LongType' FROM ad_clicks
  UNION ALL SELECT 'ad_clicks', 'click_times', min(click_times), max(click_times), 'IntegerType' FROM ad_clicks
  UNION ALL SELECT 'ad_catalog', 'creative_id', min(creative_id), max(creative_id), 'LongType' FROM ad_catalog
  UNION ALL SELECT 'ad_catalog', 'ad_id', min(ad_id), max(ad_id), 'LongType' FROM ad_catalog
  UNION ALL SELECT 'ad_catalog', 'product_category', min(product_category), max(product_category), 'LongType' FROM ad_catalog
  UNION ALL SELECT 'ad_catalog', 'advertiser_id', min(advertiser_id), max(advertiser_id), 'LongType' FROM ad_catalog)
SELECT table_name, column_name, lo AS min_value, hi AS max_value,
       CASE WHEN lo IS NULL THEN declared
            WHEN lo > -128 AND hi < 127 THEN 'ByteType'
            WHEN lo > -32768 AND hi < 32767 THEN 'ShortType'
            WHEN lo > -2147483648 AND hi < 2147483647 THEN 'IntegerType'
            ELSE 'LongType' END AS narrow_type
FROM ranges

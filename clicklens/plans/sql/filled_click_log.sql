WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
ads AS (
  SELECT creative_id, min(ad_id) AS ad_id,
         min(CASE WHEN regexp_matches(product_id, '^ *[0-9]{1,18} *$') THEN CAST(trim(product_id) AS BIGINT) END) AS product_id,
         min(product_category) AS product_category, min(advertiser_id) AS advertiser_id,
         min(CASE WHEN regexp_matches(industry, '^ *[0-9]{1,18} *$') THEN CAST(trim(industry) AS BIGINT) END) AS industry
  FROM ad_catalog GROUP BY creative_id)
SELECT m.time, m.user_id, m.creative_id, m.click_times,
       coalesce(a.ad_id, 0) AS ad_id, coalesce(a.product_id, 0) AS product_id,
       coalesce(a.product_category, 0) AS product_category, coalesce(a.advertiser_id, 0) AS advertiser_id,
       coalesce(a.industry, 0) AS industry
FROM merged m LEFT JOIN ads a USING (creative_id)

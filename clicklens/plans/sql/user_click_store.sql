WITH merged AS (
  SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks
),
listings AS (
  SELECT *,
         product_id = '\N' OR regexp_full_match(product_id, ' *[0-9]{1,18} *') AS product_ok,
         industry = '\N' OR regexp_full_match(industry, ' *[0-9]{1,18} *') AS industry_ok
  FROM ad_catalog
),
ads AS (
  SELECT creative_id, min(ad_id) AS ad_id, min(try_cast(trim(product_id) AS BIGINT)) AS product_id,
         min(product_category) AS product_category, min(advertiser_id) AS advertiser_id,
         min(try_cast(trim(industry) AS BIGINT)) AS industry
  FROM listings
  GROUP BY creative_id
  HAVING bool_and(product_ok AND industry_ok)
     AND count(DISTINCT (ad_id, trim(product_id), product_category, advertiser_id, trim(industry))) = 1
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY time, creative_id, click_times NULLS FIRST) - 1 AS position,
       time, creative_id, click_times, ad_id, product_id, product_category, advertiser_id, industry
FROM merged LEFT JOIN ads USING (creative_id)

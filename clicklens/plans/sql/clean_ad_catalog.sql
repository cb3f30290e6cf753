WITH parsed AS (
  SELECT creative_id, ad_id, product_category, advertiser_id,
         (product_id IS NOT NULL AND product_id <> '\N' AND NOT regexp_matches(product_id, '^ *[0-9]{1,18} *$'))
         OR (industry IS NOT NULL AND industry <> '\N' AND NOT regexp_matches(industry, '^ *[0-9]{1,18} *$')) AS malformed,
         CASE WHEN regexp_matches(product_id, '^ *[0-9]{1,18} *$') THEN CAST(trim(product_id) AS BIGINT) END AS product_id,
         CASE WHEN regexp_matches(industry, '^ *[0-9]{1,18} *$') THEN CAST(trim(industry) AS BIGINT) END AS industry
  FROM ad_catalog),
checks AS (
  SELECT creative_id, bool_or(malformed) AS bad,
         count(DISTINCT (ad_id, product_id, product_category, advertiser_id, industry)) AS versions
  FROM parsed GROUP BY creative_id)
SELECT DISTINCT p.creative_id, p.ad_id, p.product_id, p.product_category, p.advertiser_id, p.industry
FROM parsed p JOIN checks v USING (creative_id)
WHERE NOT v.bad AND v.versions = 1

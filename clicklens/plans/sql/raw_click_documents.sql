WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
text AS (
  SELECT creative_id, min(ad_id) AS ad_id, min(product_id) AS product_id, min(product_category) AS product_category,
         min(advertiser_id) AS advertiser_id, min(industry) AS industry
  FROM ad_catalog GROUP BY creative_id),
rows AS (
  SELECT m.user_id, m.time, m.creative_id, m.click_times,
         t.ad_id, t.product_id, t.product_category, t.advertiser_id, t.industry
  FROM merged m JOIN text t USING (creative_id))
SELECT user_id, CAST(count(*) AS INTEGER) AS token_count,
       string_agg(CASE WHEN creative_id IS NULL OR CAST(creative_id AS VARCHAR) = '\N' THEN 'un' ELSE replace(CAST(creative_id AS VARCHAR), ' ', '_') END, ' ' ORDER BY time, creative_id, click_times NULLS FIRST) AS creative_id_doc,
       string_agg(CASE WHEN ad_id IS NULL OR CAST(ad_id AS VARCHAR) = '\N' THEN 'un' ELSE replace(CAST(ad_id AS VARCHAR), ' ', '_') END, ' ' ORDER BY time, creative_id, click_times NULLS FIRST) AS ad_id_doc,
       string_agg(CASE WHEN product_id IS NULL OR CAST(product_id AS VARCHAR) = '\N' THEN 'un' ELSE replace(CAST(product_id AS VARCHAR), ' ', '_') END, ' ' ORDER BY time, creative_id, click_times NULLS FIRST) AS product_id_doc,
       string_agg(CASE WHEN product_category IS NULL OR CAST(product_category AS VARCHAR) = '\N' THEN 'un' ELSE replace(CAST(product_category AS VARCHAR), ' ', '_') END, ' ' ORDER BY time, creative_id, click_times NULLS FIRST) AS product_category_doc,
       string_agg(CASE WHEN advertiser_id IS NULL OR CAST(advertiser_id AS VARCHAR) = '\N' THEN 'un' ELSE replace(CAST(advertiser_id AS VARCHAR), ' ', '_') END, ' ' ORDER BY time, creative_id, click_times NULLS FIRST) AS advertiser_id_doc,
       string_agg(CASE WHEN industry IS NULL OR CAST(industry AS VARCHAR) = '\N' THEN 'un' ELSE replace(CAST(industry AS VARCHAR), ' ', '_') END, ' ' ORDER BY time, creative_id, click_times NULLS FIRST) AS industry_doc
FROM rows GROUP BY user_id

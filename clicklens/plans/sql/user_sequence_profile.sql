WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
ads AS (SELECT creative_id, min(product_category) AS product_category, min(advertiser_id) AS advertiser_id
        FROM ad_catalog GROUP BY creative_id),
tests AS (SELECT user_id, bool_or(release = 'test') AS is_test FROM ad_clicks GROUP BY user_id)
SELECT m.user_id, t.is_test,
       CAST(count(*) AS INTEGER) AS time_len, CAST(count(DISTINCT m.time) AS INTEGER) AS time_distinct,
       CAST(count(*) AS INTEGER) AS creative_id_len, CAST(count(DISTINCT m.creative_id) AS INTEGER) AS creative_id_distinct,
       CAST(count(*) AS INTEGER) AS product_category_len, CAST(count(DISTINCT a.product_category) AS INTEGER) AS product_category_distinct,
       CAST(count(*) AS INTEGER) AS advertiser_id_len, CAST(count(DISTINCT a.advertiser_id) AS INTEGER) AS advertiser_id_distinct
FROM merged m LEFT JOIN ads a USING (creative_id) JOIN tests t USING (user_id)
GROUP BY m.user_id, t.is_test

SELECT creative_id, count(DISTINCT user_id) AS users_estimate FROM ad_clicks GROUP BY creative_id

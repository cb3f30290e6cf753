SELECT CASE WHEN release = 'test' THEN 'test' WHEN release IN ('round1', 'round2') THEN 'train' END AS subset,
       time, user_id, creative_id, click_times,
       min(logged_at) AS first_logged_at, count(*) AS copies
FROM ad_clicks
GROUP BY ALL

WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks)
SELECT user_id, creative_id, min(time) AS first_day, max(time) AS last_day,
       CAST(count(DISTINCT time) AS INTEGER) AS active_days, CAST(sum(click_times) AS BIGINT) AS total_clicks
FROM merged GROUP BY user_id, creative_id

SELECT CAST(row_number() OVER (ORDER BY time NULLS FIRST, user_id NULLS FIRST, creative_id NULLS FIRST, click_times NULLS FIRST) AS INTEGER) AS position,
       time, user_id, creative_id, click_times
FROM (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks)
ORDER BY position
LIMIT 20

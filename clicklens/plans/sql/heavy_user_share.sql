WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
d AS (SELECT user_id, count(DISTINCT time) AS days FROM merged GROUP BY user_id)
SELECT count(*) AS users, count(*) FILTER (WHERE days >= 52) AS heavy_users,
       count(*) FILTER (WHERE days >= 52) / count(*) AS share
FROM d

WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
users AS (SELECT user_id, count(*) AS clicks_per_user, count(DISTINCT time) AS active_days FROM merged GROUP BY user_id),
series AS (
  SELECT 'time' AS series, CAST(time AS DOUBLE) AS x FROM merged
  UNION ALL SELECT 'click_times', CAST(click_times AS DOUBLE) FROM merged
  UNION ALL SELECT 'clicks_per_user', CAST(clicks_per_user AS DOUBLE) FROM users
  UNION ALL SELECT 'active_days', CAST(active_days AS DOUBLE) FROM users)
SELECT series, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM series GROUP BY series

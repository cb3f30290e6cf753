WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
n AS (SELECT user_id, CAST(count(*) AS DOUBLE) AS n FROM merged GROUP BY user_id),
q AS (SELECT quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3 FROM n)
SELECT q.q1, q.median, q.q3,
       min(n.n) FILTER (WHERE n.n >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(n.n) FILTER (WHERE n.n <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       count(*) FILTER (WHERE n.n < q.q1 - 1.5 * (q.q3 - q.q1) OR n.n > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM n, q GROUP BY q.q1, q.median, q.q3

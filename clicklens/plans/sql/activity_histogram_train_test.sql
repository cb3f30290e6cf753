WITH merged AS (SELECT DISTINCT time, user_id, creative_id, click_times FROM ad_clicks),
days AS (SELECT user_id, count(DISTINCT time) AS d FROM merged GROUP BY user_id),
subsets AS (SELECT user_id, CASE WHEN bool_or(release = 'test') THEN 'test' ELSE 'train' END AS subset FROM ad_clicks GROUP BY user_id),
users AS (SELECT d.user_id, d.d, s.subset FROM days d JOIN subsets s USING (user_id)),
bounds AS (SELECT min(d) AS lo, max(d) AS hi FROM users),
binned AS (
  SELECT u.subset,
         CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST(floor(10 * (u.d - b.lo) / (b.hi - b.lo)) AS INTEGER), 9) + 1 END AS bin
  FROM users u, bounds b),
grid AS (
  SELECT s.subset, g.bin, s.total
  FROM (SELECT subset, count(*) AS total FROM users GROUP BY subset) s,
       (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)) g)
SELECT g.subset, g.bin,
       CAST(b.lo + (g.bin - 1) * (b.hi - b.lo) / 10.0 AS DOUBLE) AS lo,
       CAST(b.lo + g.bin * (b.hi - b.lo) / 10.0 AS DOUBLE) AS hi,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users,
       coalesce(c.users, 0) / g.total AS share
FROM grid g CROSS JOIN bounds b
LEFT JOIN (SELECT subset, bin, count(*) AS users FROM binned GROUP BY subset, bin) c USING (subset, bin)

WITH parsed AS (
  SELECT creative_id, ad_id, product_id, product_category, advertiser_id, industry,
         (product_id IS NOT NULL AND product_id <> '\N' AND NOT regexp_matches(product_id, '^ *[0-9]{1,18} *$'))
         OR (industry IS NOT NULL AND industry <> '\N' AND NOT regexp_matches(industry, '^ *[0-9]{1,18} *$')) AS malformed
  FROM ad_catalog),
clean AS (
  SELECT creative_id, min(advertiser_id) AS advertiser_id FROM parsed GROUP BY creative_id
  HAVING NOT bool_or(malformed) AND count(DISTINCT (ad_id, trim(product_id), product_category, advertiser_id, trim(industry))) = 1),
audience AS (
  SELECT DISTINCT c.advertiser_id, m.user_id FROM ad_clicks m JOIN clean c USING (creative_id)
  WHERE c.advertiser_id IS NOT NULL AND m.user_id IS NOT NULL),
labels AS (
  SELECT user_id, min(age) AS age, min(gender) AS gender FROM user_labels GROUP BY user_id
  HAVING bool_and(coalesce(age BETWEEN 1 AND 10 AND gender BETWEEN 1 AND 2, false)) AND count(DISTINCT (age, gender)) = 1),
classes AS (
  SELECT 'age' AS target, CAST(unnest(range(1, 11)) AS INTEGER) AS class
  UNION ALL SELECT 'gender', CAST(unnest(range(1, 3)) AS INTEGER)),
usable AS (
  SELECT user_id, target, prob FROM model_scores
  WHERE len(prob) = CASE target WHEN 'age' THEN 10 WHEN 'gender' THEN 2 END
    AND len(list_filter(prob, lambda p: p >= 0 AND p < CAST('infinity' AS FLOAT))) = len(prob)),
summed AS (
  SELECT u.user_id, target, k.class, sum(CAST(u.prob[k.class] AS DOUBLE)) AS s
  FROM usable u JOIN classes k USING (target) GROUP BY ALL),
totals AS (SELECT user_id, target, sum(s) AS total FROM summed GROUP BY ALL),
shares AS (
  SELECT l.user_id, k.target, k.class,
         CAST(k.class = CASE k.target WHEN 'age' THEN l.age ELSE l.gender END AS DOUBLE) AS part
  FROM labels l CROSS JOIN classes k
  UNION ALL
  SELECT s.user_id, s.target, s.class, s.s / t.total
  FROM summed s JOIN totals t USING (user_id, target) ANTI JOIN labels USING (user_id) WHERE t.total > 0)
SELECT a.advertiser_id, k.target, k.class, count(*) AS users, count(*) - count(s.part) AS unknown_users,
       coalesce(sum(s.part), 0) AS expected_users, sum(s.part) / count(s.part) AS share
FROM audience a CROSS JOIN classes k
LEFT JOIN shares s ON s.user_id = a.user_id AND s.target = k.target AND s.class = k.class
GROUP BY ALL

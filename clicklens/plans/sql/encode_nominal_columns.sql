WITH ads AS (
  SELECT creative_id, min(CAST(product_category AS VARCHAR)) AS product_category, min(industry) AS industry
  FROM ad_catalog GROUP BY creative_id),
pc AS (SELECT DISTINCT product_category AS v FROM ads WHERE product_category IS NOT NULL),
ind AS (SELECT DISTINCT industry AS v FROM ads WHERE industry IS NOT NULL)
SELECT a.creative_id, 'product_category_' || pc.v AS encoded_name,
       CAST(coalesce(a.product_category = pc.v, false) AS INTEGER) AS encoded
FROM ads a CROSS JOIN pc
UNION ALL
SELECT a.creative_id, 'industry_' || ind.v, CAST(coalesce(a.industry = ind.v, false) AS INTEGER)
FROM ads a CROSS JOIN ind

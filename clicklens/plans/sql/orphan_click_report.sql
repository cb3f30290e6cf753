WITH listed AS (SELECT DISTINCT creative_id FROM ad_catalog)
SELECT c.release, count(*) AS rows,
       count(*) FILTER (WHERE l.creative_id IS NULL) AS orphan_rows,
       count(*) FILTER (WHERE l.creative_id IS NULL) / count(*) AS orphan_share,
       count(DISTINCT c.creative_id) FILTER (WHERE l.creative_id IS NULL) AS orphan_creatives
FROM ad_clicks c LEFT JOIN listed l USING (creative_id)
GROUP BY c.release

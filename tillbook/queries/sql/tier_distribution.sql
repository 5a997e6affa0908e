SELECT tier,
       count(*) AS sellers,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 9), 2) AS share_pct
FROM sellers
GROUP BY tier
ORDER BY count(*) DESC, tier NULLS FIRST

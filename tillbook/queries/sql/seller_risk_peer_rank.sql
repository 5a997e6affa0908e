WITH rated AS (
  SELECT seller_id, category, tier,
         count(*) AS total_txns,
         sum(points)::BIGINT AS risk_points,
         round((100 * avg(points))::DECIMAL(38, 9), 2) AS points_per_100
  FROM ${known_sales}
  GROUP BY ALL
)
SELECT *,
       count(*) OVER alike AS peers,
       round((100 * sum(risk_points) OVER alike / sum(total_txns) OVER alike)::DECIMAL(38, 9), 2)
         AS peer_points_per_100,
       rank() OVER (PARTITION BY category, tier ORDER BY points_per_100 DESC) AS peer_rank
FROM rated
WINDOW alike AS (PARTITION BY category, tier)

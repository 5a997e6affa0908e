SELECT seller_id, seller_name, tier, sum(points)::BIGINT AS risk_score, count(*) AS total_txns
FROM ${known_sales}
GROUP BY ALL
HAVING sum(points) > 10
ORDER BY risk_score DESC, seller_id

-- Registered sellers whose status points pass the watchlist limit, worst first.
WITH scores AS (
  SELECT seller_id,
         sum(discrepancies * :discrepancy_points
             + holds * :on_hold_points
             + pending * :pending_points) AS risk_score,
         sum(sales) AS total_txns
  FROM seller_months
  GROUP BY seller_id
)
SELECT seller_id, seller_name, tier, risk_score, total_txns
FROM scores JOIN sellers USING (seller_id)
WHERE risk_score > :watchlist_points
ORDER BY risk_score DESC, seller_id

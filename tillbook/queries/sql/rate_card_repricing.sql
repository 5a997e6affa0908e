WITH offered AS (
  SELECT l.*, s.tier, unnest((SELECT list(DISTINCT card_name) FROM rate_cards)) AS card_name
  FROM payout_ledger l LEFT JOIN sellers s USING (seller_id)
),
priced AS (
  SELECT o.*,
         CASE o.tier WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12
                     ELSE 0.15 END AS in_force,
         round_even(gmv::DECIMAL(28, 2) * coalesce(c.commission_rate, in_force), 2)::DECIMAL(18, 2)
           AS charged
  FROM offered o LEFT JOIN (SELECT DISTINCT * FROM rate_cards) c USING (card_name, tier)
)
SELECT card_name, tier,
       count(*) AS transactions,
       sum(commission_amount) AS booked_commission,
       sum(charged) AS new_commission,
       sum(charged - commission_amount) AS commission_change,
       count(*) FILTER (net_payout >= 0 AND net_payout + commission_amount - charged < 0)
         AS newly_held
FROM priced
GROUP BY ALL

WITH quarters AS (
  SELECT 4 * year(transaction_date) + quarter(transaction_date) - 1 AS q FROM payout_ledger
),
scored AS (
  SELECT seller_id,
         4 * year(transaction_date) + quarter(transaction_date) - 1 AS q,
         round((100 * sum(refund_amount) / nullif(sum(gmv), 0))::DECIMAL(38, 9), 2) AS refund_pct,
         sum(points) + if(refund_pct > 8, 5, 0) AS score,
         CASE WHEN score <= 3 THEN 'Low' WHEN score <= 8 THEN 'Medium' WHEN score <= 15 THEN 'High'
              WHEN score <= 999 THEN 'Critical' ELSE 'Unrated' END AS band
  FROM ${known_sales}
  GROUP BY seller_id, q
)
SELECT (q // 4) || '-Q' || (q % 4 + 1) AS to_quarter,
       coalesce(earlier.band, 'Inactive') AS from_tier,
       coalesce(scored.band, 'Inactive') AS to_tier,
       count(*) AS sellers
FROM scored FULL JOIN (SELECT seller_id, q + 1 AS q, band FROM scored) earlier USING (seller_id, q)
WHERE q > (SELECT min(q) FROM quarters) AND q <= (SELECT max(q) FROM quarters)
GROUP BY ALL

WITH segments AS (
  SELECT category, tier, region, payment_method,
         count(*) AS transactions,
         count(*) FILTER (status = 'Discrepancy') AS discrepancies,
         4 - bit_count(grouping(category, tier, region, payment_method)) AS fixed
  FROM ${known_sales}
  GROUP BY CUBE (category, tier, region, payment_method)
),
judged AS (
  SELECT *,
         (SELECT transactions FROM segments WHERE fixed = 0)::HUGEINT AS all_sales,
         (SELECT discrepancies FROM segments WHERE fixed = 0)::HUGEINT AS all_found
  FROM segments
  WHERE fixed BETWEEN 1 AND 3 AND fixed = list_count([category, tier, region, payment_method])
)
SELECT category, tier, region, payment_method, transactions, discrepancies,
       (discrepancies * all_sales)::DOUBLE / (transactions * all_found)::DOUBLE AS lift
FROM judged
WHERE all_found > 0
  AND 100 * discrepancies >= all_found
  AND 4 * discrepancies * all_sales >= 5 * transactions * all_found

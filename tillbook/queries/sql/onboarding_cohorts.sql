WITH joined AS (
  SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_sellers
  FROM (SELECT seller_id, year(onboarding_date) || '-Q' || quarter(onboarding_date) AS cohort
        FROM sellers)
)
SELECT cohort, month, cohort_sellers,
       count(DISTINCT seller_id) AS active_sellers,
       round((100 * active_sellers / cohort_sellers)::DECIMAL(38, 9), 2) AS active_pct,
       count(*) AS transactions,
       sum(gmv) AS total_gmv,
       round((100 * avg((status = 'Discrepancy')::INT))::DECIMAL(38, 9), 2) AS discrepancy_pct
FROM payout_ledger JOIN joined USING (seller_id)
GROUP BY cohort, month, cohort_sellers

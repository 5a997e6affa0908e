-- Each table gets one extra row that is not counted, so that an empty one lists its columns too.
WITH measured AS (
  SELECT 'payout_ledger' AS table_name, counted,
         unnest(map_entries(MAP {
           'transaction_id': nullif(length(transaction_id), 0),
           'seller_id': nullif(length(seller_id), 0),
           'transaction_date': transaction_date - DATE '1970-01-01',
           'month': nullif(length(month), 0),
           'gmv': gmv,
           'commission_rate': commission_rate,
           'commission_amount': commission_amount,
           'shipping_fee': shipping_fee,
           'refund_amount': refund_amount,
           'discrepancy_amount': discrepancy_amount,
           'net_payout': net_payout,
           'status': nullif(length(status), 0),
           'payment_method': nullif(length(payment_method), 0)})) AS cell
  FROM (SELECT *, true AS counted FROM payout_ledger UNION ALL BY NAME SELECT NULL AS counted)
  UNION ALL
  SELECT 'sellers', counted,
         unnest(map_entries(MAP {
           'seller_id': nullif(length(seller_id), 0),
           'seller_name': nullif(length(seller_name), 0),
           'category': nullif(length(category), 0),
           'tier': nullif(length(tier), 0),
           'region': nullif(length(region), 0),
           'onboarding_date': onboarding_date - DATE '1970-01-01'}))
  FROM (SELECT *, true AS counted FROM sellers UNION ALL BY NAME SELECT NULL AS counted)
)
SELECT table_name,
       cell.key AS column_name,
       count(counted) AS row_count,
       count(counted) - count(cell.value) AS blank_count,
       coalesce(sum(cell.value), 0)::DECIMAL(32, 4) AS checksum
FROM measured
GROUP BY ALL

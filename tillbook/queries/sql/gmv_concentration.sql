SELECT seller_id,
       row_number() OVER ranking AS gmv_rank,
       total_gmv,
       sum(total_gmv) OVER ranking AS cumulative_gmv,
       round((100 * cumulative_gmv / nullif(sum(total_gmv) OVER (), 0))::DECIMAL(38, 9), 2)
         AS cumulative_pct
FROM ${seller_reconciliation}
WINDOW ranking AS (ORDER BY total_gmv DESC, seller_id)

SELECT category, total_gmv,
       round((100 * total_gmv / nullif(sum(total_gmv) OVER (), 0))::DECIMAL(38, 9), 2) AS share_pct
FROM ${category_performance}
ORDER BY total_gmv DESC, category

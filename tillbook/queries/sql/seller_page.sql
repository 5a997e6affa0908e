SELECT row_number() OVER (ORDER BY total_gmv DESC, seller_id) AS row_no, *
FROM ${seller_profiles}
QUALIFY row_no BETWEEN 6 AND 10
ORDER BY row_no

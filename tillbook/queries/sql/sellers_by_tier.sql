SELECT * FROM ${seller_profiles} WHERE tier = 'Gold'
ORDER BY total_gmv DESC, seller_id

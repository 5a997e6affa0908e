SELECT *
FROM (SELECT unnest(['slr0000', '& co.', '100%']) AS search_text, * FROM ${seller_profiles})
WHERE contains(lower(seller_name), search_text) OR contains(lower(seller_id), search_text)

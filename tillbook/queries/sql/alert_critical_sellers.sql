SELECT * FROM ${generate_alerts} WHERE type = 'Seller Risk'

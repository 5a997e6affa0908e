SELECT * FROM ${generate_alerts} WHERE type = 'Large Discrepancy'

SELECT * FROM ${generate_alerts} WHERE type = 'High Refund Rate'

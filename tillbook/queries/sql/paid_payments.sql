-- Each successful payment once.
SELECT DISTINCT * FROM bank_payments WHERE outcome = 'Paid'

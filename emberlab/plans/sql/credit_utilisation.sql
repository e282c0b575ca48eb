SELECT least(greatest(bill_amt1 / limit_bal, 0), 1) AS score, default_next_month = 1 AS positive
FROM credit_accounts
WHERE limit_bal > 0 AND bill_amt1 IS NOT NULL AND default_next_month IN (0, 1)

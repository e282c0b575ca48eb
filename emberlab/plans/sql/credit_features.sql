SELECT account_id,
       CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS gender,
       CASE education WHEN 1 THEN 'graduate school' WHEN 2 THEN 'university' WHEN 3 THEN 'high school'
                      ELSE 'other' END AS education_level,
       CASE marriage WHEN 1 THEN 'married' WHEN 2 THEN 'single' ELSE 'other' END AS marital_status,
       pay_0 + pay_2 + pay_3 + pay_4 + pay_5 + pay_6 AS delay_sum,
       bill_amt1 + bill_amt2 + bill_amt3 + bill_amt4 + bill_amt5 + bill_amt6 AS bill_sum,
       pay_amt1 + pay_amt2 + pay_amt3 + pay_amt4 + pay_amt5 + pay_amt6 AS paid_sum,
       bill_sum - paid_sum AS not_paid,
       limit_bal - paid_sum AS remaining,
       (default_next_month = 0)::INTEGER AS target
FROM credit_accounts

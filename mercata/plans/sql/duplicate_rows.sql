-- Every copy of raw ledger rows that occur more than once.
SELECT transaction_id, transaction_date, transaction_type, amount, payment_method, entity, region, account_code
FROM (
  SELECT *, count(*) OVER (PARTITION BY transaction_id, transaction_date, transaction_type, amount,
                                        payment_method, entity, region, account_code) AS n
  FROM financial_transactions
) WHERE n > 1

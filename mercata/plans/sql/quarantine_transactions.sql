-- Raw ledger rows that cleaning drops, with the reason.
SELECT *, CASE WHEN transaction_id IS NULL THEN 'NULL_ID' ELSE 'BAD_AMOUNT' END AS REASON
FROM financial_transactions
WHERE NOT coalesce(transaction_id IS NOT NULL AND SN(amount) > 0, FALSE)

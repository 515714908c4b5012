-- Distinct whole rows of the raw ledger.
SELECT DISTINCT * FROM financial_transactions

-- One clean transaction per ID: latest date, largest amount, then smallest values.
SELECT TRANSACTION_ID, TRANSACTION_DATE, TRANSACTION_TYPE, AMOUNT, PAYMENT_METHOD, ENTITY, REGION, ACCOUNT_CODE
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY TRANSACTION_ID
    ORDER BY TRANSACTION_DATE DESC NULLS LAST, AMOUNT DESC NULLS LAST, TRANSACTION_TYPE ASC NULLS LAST,
             PAYMENT_METHOD ASC NULLS LAST, ENTITY ASC NULLS LAST, REGION ASC NULLS LAST,
             ACCOUNT_CODE ASC NULLS LAST) AS rn
  FROM clean_transactions
) WHERE rn = 1

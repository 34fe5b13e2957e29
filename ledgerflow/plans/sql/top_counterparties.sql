-- The five counterparties each account pays most to, by debit sum ascending, ties by name.
WITH g AS (
    SELECT branch, account_no, sub_account, counterparty,
           CAST(sum(debit) AS DECIMAL(28,2)) AS spend, count(*) AS bookings
    FROM ledger WHERE counterparty IS NOT NULL AND debit IS NOT NULL
    GROUP BY branch, account_no, sub_account, counterparty
)
SELECT branch, account_no, sub_account, CAST(rank AS INTEGER) AS rank, counterparty, spend, bookings
FROM (
    SELECT *, row_number() OVER (PARTITION BY branch, account_no, sub_account
                                 ORDER BY spend ASC, counterparty COLLATE "C" ASC) AS rank
    FROM g
) WHERE rank <= 5

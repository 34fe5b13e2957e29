-- Counterparties an account deals with under two or more IBANs: per IBAN its first and last day and bookings.
WITH per_iban AS (
    SELECT branch, account_no, sub_account, counterparty, iban,
           min(booking_date) AS first_date, max(booking_date) AS last_date, count(*) AS bookings
    FROM ledger WHERE counterparty IS NOT NULL AND iban IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY branch, account_no, sub_account, counterparty) AS ibans
FROM per_iban
QUALIFY count(*) OVER (PARTITION BY branch, account_no, sub_account, counterparty) >= 2

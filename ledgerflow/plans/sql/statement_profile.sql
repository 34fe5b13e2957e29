-- Bookings, debit and credit sums, first and last booking day per account.
SELECT branch, account_no, sub_account,
       count(*) AS row_count,
       CAST(coalesce(sum(debit), 0) AS DECIMAL(28,2)) AS debit_sum,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(28,2)) AS credit_sum,
       min(booking_date) AS first_date,
       max(booking_date) AS last_date
FROM ledger
GROUP BY branch, account_no, sub_account

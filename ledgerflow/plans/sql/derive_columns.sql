-- Direction, match text, month bucket and signed amount of every stored booking.
SELECT branch, account_no, sub_account, batch_seq, line_no,
       CASE WHEN debit IS NOT NULL THEN 'Ausgabe' ELSE 'Einnahme' END AS direction,
       coalesce(booking_type, 'nan') || ' | ' || coalesce(counterparty, 'nan') || ' | ' || coalesce(purpose, 'nan') AS match_text,
       strftime(booking_date, '%Y/%m') AS year_month,
       coalesce(debit, credit) AS amount
FROM ledger

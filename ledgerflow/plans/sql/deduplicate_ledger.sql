-- The stored ledger with one row per booking group: the copy with the smallest batch_seq, then line_no,
-- then the remaining carried columns (nulls first) to settle rows that tie on both.
SELECT branch, account_no, sub_account, booking_date, value_date, booking_type, counterparty, purpose,
       iban, bic, customer_ref, mandate_ref, creditor_id, foreign_fees, source_amount, alt_recipient,
       order_count, cheque_count, debit, credit, currency, batch_seq, line_no
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY branch, account_no, sub_account, booking_date, value_date, booking_type, counterparty,
                     purpose, iban, bic, creditor_id, debit, credit, currency
        ORDER BY batch_seq, line_no, customer_ref NULLS FIRST, mandate_ref NULLS FIRST, foreign_fees NULLS FIRST,
                 source_amount NULLS FIRST, alt_recipient NULLS FIRST, order_count NULLS FIRST, cheque_count NULLS FIRST) AS rn
    FROM ledger
) WHERE rn = 1

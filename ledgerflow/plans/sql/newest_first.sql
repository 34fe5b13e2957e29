-- Position of every stored booking in its account: newest booking day first, then batch_seq, line_no and the other columns.
SELECT branch, account_no, sub_account,
       row_number() OVER (PARTITION BY branch, account_no, sub_account
                          ORDER BY booking_date DESC, batch_seq, line_no, customer_ref NULLS FIRST, mandate_ref NULLS FIRST,
                                   foreign_fees NULLS FIRST, source_amount NULLS FIRST, alt_recipient NULLS FIRST,
                                   order_count NULLS FIRST, cheque_count NULLS FIRST, value_date NULLS FIRST,
                                   booking_type NULLS FIRST, counterparty NULLS FIRST, purpose NULLS FIRST, iban NULLS FIRST,
                                   bic NULLS FIRST, creditor_id NULLS FIRST, debit NULLS FIRST, credit NULLS FIRST,
                                   currency NULLS FIRST) AS position,
       booking_date, batch_seq, line_no
FROM ledger

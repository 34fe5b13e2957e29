-- Stored rows with a character above code point 255: the first such text column and its first such character.
WITH cols AS (
    SELECT branch, account_no, sub_account, batch_seq, line_no,
           [('branch', branch), ('account_no', account_no), ('sub_account', sub_account), ('booking_type', booking_type),
            ('counterparty', counterparty), ('purpose', purpose), ('iban', iban), ('bic', bic),
            ('customer_ref', customer_ref), ('mandate_ref', mandate_ref), ('creditor_id', creditor_id),
            ('foreign_fees', foreign_fees), ('source_amount', source_amount), ('alt_recipient', alt_recipient),
            ('currency', currency)] AS texts
    FROM ledger
), bad AS (
    SELECT *, list_filter(texts, lambda t: regexp_matches(coalesce(t[2], ''), '[^\x{00}-\x{FF}]')) AS hits FROM cols
)
SELECT branch, account_no, sub_account, batch_seq, line_no,
       hits[1][1] AS column_name,
       regexp_extract(hits[1][2], '([^\x{00}-\x{FF}])', 1) AS bad_char
FROM bad WHERE len(hits) > 0

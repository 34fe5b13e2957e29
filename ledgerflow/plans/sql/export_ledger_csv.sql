-- Lines of every account's history export: header, then stored rows newest day first, Latin-1 rows only.
WITH rows AS (
    SELECT * FROM ledger WHERE NOT regexp_matches(coalesce(branch, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(account_no, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(sub_account, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(booking_type, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(counterparty, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(purpose, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(iban, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(bic, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(customer_ref, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(mandate_ref, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(creditor_id, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(foreign_fees, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(source_amount, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(alt_recipient, ''), '[^\x{00}-\x{FF}]') AND NOT regexp_matches(coalesce(currency, ''), '[^\x{00}-\x{FF}]')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY branch, account_no, sub_account
                                 ORDER BY booking_date DESC, batch_seq, line_no, customer_ref NULLS FIRST, mandate_ref NULLS FIRST, foreign_fees NULLS FIRST, source_amount NULLS FIRST, alt_recipient NULLS FIRST, order_count NULLS FIRST, cheque_count NULLS FIRST, value_date NULLS FIRST, booking_type NULLS FIRST, counterparty NULLS FIRST, purpose NULLS FIRST, iban NULLS FIRST, bic NULLS FIRST, creditor_id NULLS FIRST, debit NULLS FIRST, credit NULLS FIRST, currency NULLS FIRST) AS pos
    FROM rows
)
SELECT DISTINCT branch, account_no, sub_account, CAST(1 AS BIGINT) AS line_no, 'Buchungstag;Wert;Umsatzart;Begünstigter / Auftraggeber;Verwendungszweck;IBAN;BIC;Kundenreferenz;Mandatsreferenz ;Gläubiger ID;Fremde Gebühren;Betrag;Abweichender Empfänger;Anzahl der Aufträge;Anzahl der Schecks;Soll;Haben;Währung' AS line FROM ledger
UNION ALL
SELECT branch, account_no, sub_account, CAST(pos + 1 AS BIGINT), coalesce(strftime(booking_date, '%d.%m.%Y'), '') || ';' || coalesce(strftime(value_date, '%d.%m.%Y'), '') || ';' || coalesce(CASE WHEN regexp_matches(booking_type, '[;"\r\n]') THEN '"' || replace(booking_type, '"', '""') || '"' ELSE booking_type END, '') || ';' || coalesce(CASE WHEN regexp_matches(counterparty, '[;"\r\n]') THEN '"' || replace(counterparty, '"', '""') || '"' ELSE counterparty END, '') || ';' || coalesce(CASE WHEN regexp_matches(purpose, '[;"\r\n]') THEN '"' || replace(purpose, '"', '""') || '"' ELSE purpose END, '') || ';' || coalesce(CASE WHEN regexp_matches(iban, '[;"\r\n]') THEN '"' || replace(iban, '"', '""') || '"' ELSE iban END, '') || ';' || coalesce(CASE WHEN regexp_matches(bic, '[;"\r\n]') THEN '"' || replace(bic, '"', '""') || '"' ELSE bic END, '') || ';' || coalesce(CASE WHEN regexp_matches(customer_ref, '[;"\r\n]') THEN '"' || replace(customer_ref, '"', '""') || '"' ELSE customer_ref END, '') || ';' || coalesce(CASE WHEN regexp_matches(mandate_ref, '[;"\r\n]') THEN '"' || replace(mandate_ref, '"', '""') || '"' ELSE mandate_ref END, '') || ';' || coalesce(CASE WHEN regexp_matches(creditor_id, '[;"\r\n]') THEN '"' || replace(creditor_id, '"', '""') || '"' ELSE creditor_id END, '') || ';' || coalesce(CASE WHEN regexp_matches(foreign_fees, '[;"\r\n]') THEN '"' || replace(foreign_fees, '"', '""') || '"' ELSE foreign_fees END, '') || ';' || coalesce(CASE WHEN regexp_matches(source_amount, '[;"\r\n]') THEN '"' || replace(source_amount, '"', '""') || '"' ELSE source_amount END, '') || ';' || coalesce(CASE WHEN regexp_matches(alt_recipient, '[;"\r\n]') THEN '"' || replace(alt_recipient, '"', '""') || '"' ELSE alt_recipient END, '') || ';' || coalesce(CAST(order_count AS VARCHAR), '') || ';' || coalesce(CAST(cheque_count AS VARCHAR), '') || ';' || coalesce(replace(CAST(CAST(debit AS DECIMAL(38,2)) AS VARCHAR), '.', ','), '') || ';' || coalesce(replace(CAST(CAST(credit AS DECIMAL(38,2)) AS VARCHAR), '.', ','), '') || ';' || coalesce(CASE WHEN regexp_matches(currency, '[;"\r\n]') THEN '"' || replace(currency, '"', '""') || '"' ELSE currency END, '') FROM numbered

-- Every stored booking categorized with rules_06.json alone, whatever its sub-account.
WITH cur AS (
    SELECT file_name, arg_max(content, saved_at) AS content, CAST(count(*) AS INTEGER) AS versions
    FROM rule_files GROUP BY file_name
), shaped AS (
    SELECT file_name, content, versions,
           CASE WHEN json_valid(content)
                THEN json_type(content) = 'OBJECT' AND NOT regexp_matches(content, ',\s*[\]}]')
                ELSE false END AS shape_ok
    FROM cur
), keyed AS (
    SELECT *, CASE WHEN shape_ok THEN json_keys(content) END AS keys FROM shaped
), files AS (
    SELECT file_name, content, versions, keys,
           regexp_extract(file_name, '^rules_(.+)\.json$', 1) AS rule_set,
           CASE WHEN shape_ok THEN len(keys) = len(list_distinct(keys)) AND coalesce(list_bool_and(list_transform(keys, lambda k:
               json_type(content, '$."' || k || '"') = 'OBJECT'
               AND json_type(content, '$."' || k || '".Einnahme') = 'BOOLEAN'
               AND json_type(content, '$."' || k || '".Stichworte') = 'ARRAY'
               AND len(list_filter(CAST(json_extract(content, '$."' || k || '".Stichworte') AS JSON[]),
                                   lambda e: json_type(e) <> 'VARCHAR')) = 0)), true) ELSE false END AS valid
    FROM keyed
), cats AS (
    SELECT rule_set, CAST(p AS INTEGER) AS priority, keys[p + 1] AS category,
           CAST(json_extract(content, '$."' || keys[p + 1] || '".Einnahme') AS BOOLEAN) AS is_income,
           CAST(json_extract(content, '$."' || keys[p + 1] || '".Stichworte') AS VARCHAR[]) AS kws
    FROM (SELECT *, unnest(range(len(keys))) AS p FROM files WHERE valid AND rule_set <> '')
), rules AS (
    SELECT rule_set, priority, category, is_income, kws[q + 1] AS keyword, CAST(q AS INTEGER) AS keyword_pos
    FROM (SELECT *, unnest(range(len(kws))) AS q FROM cats WHERE len(kws) > 0)
    UNION ALL
    SELECT rule_set, priority, category, is_income, NULL, NULL FROM cats WHERE len(kws) = 0
), packed AS (
    SELECT list(struct_pack(keyword := keyword, category := category) ORDER BY priority, keyword_pos) AS rl
    FROM rules WHERE rule_set = '06' AND keyword IS NOT NULL
)
SELECT branch, account_no, sub_account, batch_seq, line_no,
       coalesce(list_filter((SELECT rl FROM packed), lambda r: contains(
           coalesce(booking_type, 'nan') || ' | ' || coalesce(counterparty, 'nan') || ' | ' || coalesce(purpose, 'nan'), r.keyword))[1].category,
           'no cat.') AS category
FROM ledger

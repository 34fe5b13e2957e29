-- Per sub-account: rule status and bookings categorized, left as no cat. and without rules.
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
), dir AS (
    SELECT rule_set AS sub_account, CASE WHEN valid THEN 'own' ELSE 'malformed' END AS status,
           CASE WHEN valid THEN rule_set END AS rule_set
    FROM files WHERE rule_set NOT IN ('default', '')
    UNION ALL
    SELECT '00', 'default', 'default' FROM files
    WHERE rule_set = 'default' AND valid AND NOT EXISTS (SELECT 1 FROM files f WHERE f.rule_set = '00')
), packed AS (
    SELECT rule_set, list(struct_pack(priority := priority, keyword := keyword, category := category)
                          ORDER BY priority, keyword_pos) AS rl
    FROM rules WHERE keyword IS NOT NULL GROUP BY rule_set
), cat AS (
    SELECT l.*, d.status, d.rule_set,
           CASE WHEN l.debit IS NOT NULL THEN 'Ausgabe' ELSE 'Einnahme' END AS direction,
           strftime(l.booking_date, '%Y/%m') AS year_month,
           coalesce(l.debit, l.credit) AS amount,
           CASE WHEN d.status = 'malformed' THEN NULL
                WHEN d.rule_set IS NULL THEN 'no cat.'
                ELSE coalesce(list_filter(p.rl, lambda r: contains(l.match_text, r.keyword))[1].category, 'no cat.') END AS category,
           list_distinct(list_transform(list_filter(p.rl, lambda r: contains(l.match_text, r.keyword)), lambda r: r.priority)) AS matched
    FROM (SELECT *, coalesce(booking_type, 'nan') || ' | ' || coalesce(counterparty, 'nan') || ' | ' || coalesce(purpose, 'nan') AS match_text
          FROM ledger) l
    LEFT JOIN dir d ON d.sub_account = l.sub_account
    LEFT JOIN packed p ON p.rule_set = d.rule_set
), res AS (
    SELECT s.sub_account,
           CASE WHEN o.file_name IS NOT NULL AND o.valid THEN 'own'
                WHEN o.file_name IS NOT NULL THEN 'malformed'
                WHEN s.sub_account = '00' AND coalesce(d.valid, false) THEN 'default'
                ELSE 'none' END AS status
    FROM (SELECT DISTINCT sub_account FROM ledger) s
    LEFT JOIN files o ON o.rule_set = s.sub_account
    LEFT JOIN files d ON d.rule_set = 'default'
)
SELECT c.sub_account, r.status, count(*) AS bookings,
       count(*) FILTER (WHERE category IS NOT NULL AND category <> 'no cat.') AS categorized,
       count(*) FILTER (WHERE category = 'no cat.') AS uncategorized,
       count(*) FILTER (WHERE category IS NULL) AS unruled,
       CAST(count(*) FILTER (WHERE category IS NOT NULL AND category <> 'no cat.') AS DOUBLE) / count(*) AS share
FROM cat c JOIN res r USING (sub_account)
GROUP BY c.sub_account, r.status

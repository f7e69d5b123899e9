-- The raw rows that cleaning discards, with their reasons.
-- uses: broken_rules
SELECT feed, row_id, if(is_repeat, ['repeated_id'], rules) AS reasons
FROM broken_rules WHERE is_repeat OR len(rules) > 0

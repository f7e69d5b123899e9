-- The fields of each archived line that is not blank; null where the quoting is broken.
SELECT line_id, feed, file_name, line_no,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: nullif(
                   CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END,
                   ''))
       END AS fields
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '')
                   ELSE line_text END AS line
    FROM feed_lines
)
WHERE trim(line, ' ') <> ''

-- Lines, good lines and keyword matches per file and UTC day of export.
WITH checked AS (
  -- json_valid lets NaN, Infinity and trailing commas pass, so they are sought outside strings.
  SELECT *,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
      AND NOT regexp_matches(
        regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN line::JSON END AS record
  FROM article_lines
),
judged AS (
  SELECT *,
    CASE
      WHEN NOT regexp_matches(line, '[^ \t\r\n]') THEN 'blank'
      WHEN record IS NULL THEN 'malformed'
      WHEN list_has_all(['ARRAY', 'NULL'],
          json_type(record, ['$.article_text', '$.abstract_text', '$.section_names', '$.sections'])
          || json_type(record, '$.sections[*]'))
        AND list_has_all(['VARCHAR', 'NULL'],
          [json_type(record, '$.article_id')]
          || json_type(record, '$.article_text[*]') || json_type(record, '$.abstract_text[*]')
          || json_type(record, '$.section_names[*]') || json_type(record, '$.sections[*][*]'))
        THEN 'good'
      ELSE 'wrong_type'
    END AS status
  FROM checked
),
headed AS (
  SELECT file_name, status, make_timestamp(epoch_us(exported_at))::DATE AS export_day,
    CASE status WHEN 'good' THEN record ->> '$.section_names[*]' END AS names
  FROM judged
)
SELECT file_name, export_day, count(*) AS line_count,
  count(*) FILTER (status = 'good') AS good_lines,
  count(*) FILTER (list_has_any(
    regexp_extract_all(
      lower(replace(coalesce(array_to_string(names, ' '), ''), 'İ', 'i' || chr(775))),
      '[^\s\x0b\x1c-\x1f\x85\p{Z}.,;:!?*&()\[\]{}|"]+'),
    (SELECT coalesce(list(keyword), []) FROM section_keywords WHERE enabled))) AS matched_lines
FROM headed
GROUP BY file_name, export_day

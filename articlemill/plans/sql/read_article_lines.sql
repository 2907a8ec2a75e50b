-- Every raw line with its status, and the fields of the good ones.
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
)
SELECT line_id, file_name, status, unnest(json_transform(
  CASE status WHEN 'good' THEN record END,
  '{"article_id": "VARCHAR", "article_text": ["VARCHAR"], "abstract_text": ["VARCHAR"],
    "section_names": ["VARCHAR"], "sections": [["VARCHAR"]]}'))
FROM judged

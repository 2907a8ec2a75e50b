-- The top-level fields of the raw lines, by file and JSON kind.
WITH checked AS (
  -- json_valid lets NaN, Infinity and trailing commas pass, so they are sought outside strings.
  SELECT *,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
      AND NOT regexp_matches(
        regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN line::JSON END AS record
  FROM article_lines
),
fields AS (
  SELECT file_name, line_id, unnest(json_keys(record)) AS field_name,
    unnest(json_type(record, '$.*')) AS type_name
  FROM checked
)
SELECT file_name, field_name,
  CASE
    WHEN type_name = 'VARCHAR' THEN 'string'
    WHEN type_name IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(type_name)
    ELSE 'number'
  END AS json_kind,
  count(*) AS line_count, min(line_id) AS first_line_id
FROM fields
GROUP BY ALL

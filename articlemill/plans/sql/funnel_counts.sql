-- The rows in each stage of the selection.
WITH flagged AS (
  SELECT *,
    coalesce(led_text_tokens <= 16384 AND px_text_tokens <= 16384, false) AS fits,
    list_has_any(
      regexp_extract_all(
        lower(replace(coalesce(array_to_string(section_names, ' '), ''), 'İ', 'i' || chr(775))),
        '[^\s\x0b\x1c-\x1f\x85\p{Z}]+'),
      (SELECT coalesce(list(keyword), []) FROM section_keywords WHERE enabled)) AS known
  FROM counted_articles
)
SELECT 1 AS stage_no, 'total' AS stage, count(*) AS row_count FROM flagged
UNION ALL SELECT 2, 'within_budget', count(*) FROM flagged WHERE fits
UNION ALL SELECT 3, 'section_match', count(*) FROM flagged WHERE fits AND known

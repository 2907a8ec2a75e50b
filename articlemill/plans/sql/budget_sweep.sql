-- The rows that fit, and that are eligible, at each common budget.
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
SELECT budget,
  (SELECT count(*) FROM flagged WHERE led_text_tokens <= budget) AS led_fits,
  (SELECT count(*) FROM flagged WHERE px_text_tokens <= budget) AS px_fits,
  (SELECT count(*) FROM flagged
    WHERE led_text_tokens <= budget AND px_text_tokens <= budget) AS both_fit,
  (SELECT count(*) FROM flagged
    WHERE led_text_tokens <= budget AND px_text_tokens <= budget AND known) AS eligible
FROM (VALUES (1024), (2048), (4096), (8192), (16384), (32768)) AS budgets(budget)

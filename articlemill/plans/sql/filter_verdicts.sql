-- The first rule that removes each counted article.
WITH flagged AS (
  SELECT *,
    coalesce(led_text_tokens <= 16384 AND px_text_tokens <= 16384, false) AS fits,
    list_has_any(
      regexp_extract_all(
        lower(replace(coalesce(array_to_string(section_names, ' '), ''), 'İ', 'i' || chr(775))),
        '[^\s\x0b\x1c-\x1f\x85\p{Z}]+'),
      (SELECT coalesce(list(keyword), []) FROM section_keywords WHERE enabled)) AS known
  FROM counted_articles
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY fits AND known
    ORDER BY led_text_tokens DESC, px_text_tokens DESC, article_id NULLS LAST) AS place
  FROM flagged
)
SELECT article_id, led_text_tokens, px_text_tokens,
  CASE
    WHEN led_text_tokens IS NULL OR px_text_tokens IS NULL THEN 'no_count'
    WHEN NOT fits THEN 'over_budget'
    WHEN NOT known THEN 'no_section'
    WHEN place <= 5000 THEN 'selected'
    ELSE 'below_cut'
  END AS verdict
FROM placed

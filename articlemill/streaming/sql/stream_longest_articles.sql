-- The ranking of the 5000 longest eligible articles.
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
SELECT row_number() OVER (
    ORDER BY led_text_tokens DESC, px_text_tokens DESC, article_id NULLS LAST)::INT AS rank_no,
  article_id, led_text_tokens, px_text_tokens
FROM flagged
WHERE fits AND known
QUALIFY rank_no <= 5000

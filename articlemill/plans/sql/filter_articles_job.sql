-- The 5000 longest eligible articles with clean abstracts.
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
SELECT article_id, article_text,
  list_transform(abstract_text, lambda sentence: list_reduce(
    ['<S> ', ' </S>', ' @xcite', ' @xmath\p{Nd}+', '<S>', '</S>', '@xcite', '@xmath\p{Nd}+'],
    lambda rest, markup: regexp_replace(rest, markup, '', 'g'), sentence)) AS abstract_text,
  section_names, sections
FROM flagged
WHERE fits AND known
ORDER BY led_text_tokens DESC, px_text_tokens DESC, article_id NULLS LAST
LIMIT 5000

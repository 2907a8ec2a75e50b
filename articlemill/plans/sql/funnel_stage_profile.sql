-- Token statistics of each stage of the selection.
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
),
members AS (
  SELECT 'total' AS stage, * FROM placed
  UNION ALL SELECT 'within_budget', * FROM placed WHERE fits
  UNION ALL SELECT 'section_match', * FROM placed WHERE fits AND known
  UNION ALL SELECT 'selected', * FROM placed WHERE fits AND known AND place <= 5000
  UNION ALL BY NAME SELECT unnest(['total', 'within_budget', 'section_match', 'selected']) AS stage
),
counts AS (
  SELECT stage, 'led' AS tokenizer, led_text_tokens AS tokens FROM members
  UNION ALL SELECT stage, 'px', px_text_tokens FROM members
)
SELECT stage, tokenizer, count(tokens) AS counted_rows, avg(tokens) AS mean_tokens,
  median(tokens)::DOUBLE AS median_tokens, stddev_samp(tokens) AS std_tokens,
  min(tokens) AS min_tokens, max(tokens) AS max_tokens
FROM counts
GROUP BY stage, tokenizer

-- The 100 commonest heading words of articles without a keyword.
-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are spelt out.
WITH lowered AS (
  SELECT regexp_replace(
    regexp_replace(
      replace(array_to_string(section_names, ' '), 'İ', 'i' || chr(775)),
      'Σ([\p{Mn}\p{Cf}\p{Lm}\p{Sk}''.:]*[\p{Lu}\p{Ll}\p{Lt}])', 'σ\1', 'g'),
    '([\p{Lu}\p{Ll}\p{Lt}][\p{Mn}\p{Cf}\p{Lm}\p{Sk}''.:]*)Σ', '\1ς', 'g').lower() AS headings
  FROM articles
),
worded AS (
  SELECT list_distinct(
    regexp_extract_all(headings, '[^\s\x0b\x1c-\x1f\x85\p{Z}.,;:!?*&()\[\]{}|"]+')) AS words
  FROM lowered
),
rejected AS (
  SELECT unnest(words) AS word
  FROM worded
  WHERE NOT list_has_any(
    words, (SELECT coalesce(list(keyword), []) FROM section_keywords WHERE enabled))
)
SELECT word, count(*) AS row_count,
  row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank_no
FROM rejected
GROUP BY word
QUALIFY rank_no <= 100

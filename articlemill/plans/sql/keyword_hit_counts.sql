-- The rows that have each keyword, and those that have no other enabled one.
WITH worded AS (
  SELECT row_number() OVER () AS row_no,
    regexp_extract_all(
      lower(replace(coalesce(array_to_string(section_names, ' '), ''), 'İ', 'i' || chr(775))),
      '[^\s\x0b\x1c-\x1f\x85\p{Z}.,;:!?*&()\[\]{}|"]+') AS words
  FROM articles
),
hits AS (
  SELECT DISTINCT row_no, keyword, enabled
  FROM (SELECT row_no, unnest(words) AS keyword FROM worded) JOIN section_keywords USING (keyword)
),
weighed AS (
  SELECT keyword, NOT EXISTS (
    SELECT 1 FROM hits AS other
    WHERE other.row_no = hits.row_no AND other.enabled AND other.keyword <> hits.keyword) AS decides
  FROM hits
)
SELECT keyword, section_id, enabled,
  count(decides) AS hit_rows, count(*) FILTER (decides) AS deciding_rows
FROM section_keywords LEFT JOIN weighed USING (keyword)
GROUP BY keyword, section_id, enabled

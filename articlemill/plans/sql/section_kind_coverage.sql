-- Rows by the section kinds that their headings match.
WITH worded AS (
  SELECT row_number() OVER () AS row_no,
    regexp_extract_all(
      lower(replace(coalesce(array_to_string(section_names, ' '), ''), 'İ', 'i' || chr(775))),
      '[^\s\x0b\x1c-\x1f\x85\p{Z}.,;:!?*&()\[\]{}|"]+') AS words
  FROM articles
),
matched AS (
  SELECT row_no, string_agg(DISTINCT section_id, ',' ORDER BY section_id) AS found
  FROM (SELECT row_no, unnest(words) AS keyword FROM worded) JOIN section_keywords USING (keyword)
  WHERE enabled
  GROUP BY row_no
)
SELECT coalesce(found, '') AS kinds, count(*) AS row_count,
  count(*) / (SELECT count(*) FROM articles) AS row_share
FROM worded LEFT JOIN matched USING (row_no)
GROUP BY kinds

-- Articles with a keyword in their cleaned headings.
WITH cleaned AS (
  SELECT article_id, article_text, abstract_text,
    list_transform(section_names, lambda name: regexp_replace(name, '[.,;:!?*&()\[\]{}|"]', ' ', 'g'))
      AS section_names,
    sections
  FROM articles
)
SELECT * FROM cleaned
WHERE list_has_any(
  regexp_extract_all(
    lower(replace(coalesce(array_to_string(section_names, ' '), ''), 'İ', 'i' || chr(775))),
    '[^\s\x0b\x1c-\x1f\x85\p{Z}]+'),
  (SELECT coalesce(list(keyword), []) FROM section_keywords WHERE enabled))

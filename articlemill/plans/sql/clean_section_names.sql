-- Headings with their punctuation blanked.
SELECT article_id,
  list_transform(section_names, lambda name: regexp_replace(name, '[.,;:!?*&()\[\]{}|"]', ' ', 'g'))
    AS section_names
FROM articles

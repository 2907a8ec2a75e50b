-- Sections with their summary as one string without sentence tags.
SELECT article_id, split, section_id, section_text,
  regexp_replace(coalesce(array_to_string(section_summary, ' '), ''), '</?S>', '', 'g')
    AS section_summary
FROM article_sections

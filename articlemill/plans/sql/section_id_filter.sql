-- The sections that their split may use.
SELECT article_id, split, section_id, section_text, section_summary
FROM article_sections
WHERE section_id IN ('i', 'm', 'r', 'c') OR (section_id = 'l' AND split <> 'test')

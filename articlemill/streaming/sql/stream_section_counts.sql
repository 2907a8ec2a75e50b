-- Each article's usable sections: their number, kinds and characters.
SELECT split, article_id, count(*) AS section_count,
  string_agg(DISTINCT section_id, ',' ORDER BY section_id) AS kinds,
  sum(coalesce(length(section_text), 0))::BIGINT AS char_count
FROM article_sections
WHERE article_id IS NOT NULL
  AND (section_id IN ('i', 'm', 'r', 'c') OR (section_id = 'l' AND split <> 'test'))
GROUP BY split, article_id

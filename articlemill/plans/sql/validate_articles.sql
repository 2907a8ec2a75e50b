-- The number of articles that fail each check.
WITH failures AS (
  SELECT 'null_id' AS check_name, count(*) AS failing_rows FROM articles WHERE article_id IS NULL
  UNION ALL
  SELECT 'repeated_id', count(*) FROM articles
  WHERE article_id IN (SELECT article_id FROM articles GROUP BY article_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'null_section_name', count(*) FROM articles
  WHERE section_names IS NULL OR list_count(section_names) < len(section_names)
  UNION ALL
  SELECT 'null_abstract_sentence', count(*) FROM articles
  WHERE abstract_text IS NULL OR list_count(abstract_text) < len(abstract_text)
  UNION ALL
  SELECT 'empty_body', count(*) FROM articles
  WHERE coalesce(array_to_string(article_text, ''), '') = ''
)
SELECT *, (SELECT count(*) FROM articles) AS total_rows FROM failures

-- Articles whose id is not in the released training split.
SELECT article_id, article_text, abstract_text, section_names, sections
FROM articles
WHERE article_id IS NOT NULL
  AND article_id NOT IN (
    SELECT article_id FROM split_articles WHERE split = 'train' AND article_id IS NOT NULL)

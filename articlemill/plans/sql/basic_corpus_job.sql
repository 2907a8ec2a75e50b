-- The released splits as plain text.
SELECT CASE split WHEN 'val' THEN 'validation' ELSE split END AS split, article_id,
  coalesce(array_to_string(article_text, ' '), '') AS article_text,
  coalesce(array_to_string(abstract_text, ' '), '') AS abstract_text
FROM split_articles

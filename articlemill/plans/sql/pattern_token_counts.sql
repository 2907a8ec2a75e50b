-- The length of each body under three token patterns.
SELECT article_id,
  len(regexp_extract_all(body, '[A-Za-z0-9]+|[^A-Za-z0-9 \t\r\n]'))::INT AS wordpunct_tokens,
  len(regexp_extract_all(body, '[^ \t\r\n]+'))::INT AS space_tokens,
  len(regexp_extract_all(body, '[A-Za-z]+'))::INT AS word_tokens
FROM (SELECT article_id, coalesce(array_to_string(article_text, ' '), '') AS body FROM articles)

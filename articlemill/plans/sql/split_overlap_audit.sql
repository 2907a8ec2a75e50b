-- Ids that lie in more than one split.
SELECT article_id, list(DISTINCT split ORDER BY split) AS splits, count(*) AS row_count,
  count(*) FILTER (split <> 'train') AS heldout_rows
FROM article_sections
WHERE article_id IS NOT NULL
GROUP BY article_id
HAVING count(DISTINCT split) > 1

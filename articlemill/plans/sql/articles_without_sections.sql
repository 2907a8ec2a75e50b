-- Released articles without a usable section in their split.
WITH released AS (
  SELECT DISTINCT CASE split WHEN 'val' THEN 'validation' ELSE split END AS split, article_id
  FROM split_articles
  WHERE article_id IS NOT NULL
),
judged AS (
  SELECT split, article_id, coalesce(
    section_id IN ('i', 'm', 'r', 'c') OR (section_id = 'l' AND split <> 'test'), false) AS usable
  FROM article_sections
)
SELECT split, article_id, count(usable) AS unusable_rows
FROM released LEFT JOIN judged USING (split, article_id)
GROUP BY split, article_id
HAVING count(*) FILTER (usable) = 0

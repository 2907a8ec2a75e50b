-- Entries, articles and sections per article in each split.
WITH sizes AS (
  SELECT split, avg(size) AS mean_sections, stddev_samp(size) AS std_sections,
    min(size) AS min_sections, max(size) AS max_sections
  FROM (
    SELECT split, count(*) AS size FROM article_sections
    WHERE article_id IS NOT NULL GROUP BY split, article_id)
  GROUP BY split
),
totals AS (
  SELECT split, count(*) AS row_count, count(article_id) AS entries,
    count(DISTINCT article_id) AS distinct_ids
  FROM article_sections
  GROUP BY split
)
SELECT * FROM totals LEFT JOIN sizes USING (split)

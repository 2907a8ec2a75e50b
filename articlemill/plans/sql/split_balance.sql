-- Each split's size and mean length, and the greatest gap between its lengths and train's.
WITH lengths AS (
  SELECT split, coalesce(length(section_text), 0) AS len FROM article_sections
),
points AS (
  SELECT split, unnest((SELECT list(DISTINCT len) FROM lengths)) AS x
  FROM (SELECT DISTINCT split FROM lengths)
),
gaps AS (
  SELECT split, max(abs(
    (SELECT avg((len <= x)::INT) FROM lengths WHERE lengths.split = points.split)
    - (SELECT avg((len <= x)::INT) FROM lengths WHERE lengths.split = 'train'))) AS gap
  FROM points
  GROUP BY split
)
SELECT split, count(*) AS row_count, count(*) / (SELECT count(*) FROM lengths) AS row_share,
  avg(len) AS mean_length, any_value(gap) AS distance_to_train
FROM lengths JOIN gaps USING (split)
GROUP BY split

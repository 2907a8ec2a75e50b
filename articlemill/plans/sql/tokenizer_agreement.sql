-- Articles by which of their counts fit, with the gap between the counts.
WITH gaps AS (
  SELECT led_text_tokens <= 16384 AS led, px_text_tokens <= 16384 AS px,
    px_text_tokens::BIGINT - led_text_tokens AS gap
  FROM counted_articles
)
SELECT
  CASE WHEN led AND px THEN 'both' WHEN led THEN 'led_only' WHEN px THEN 'px_only'
    ELSE 'neither' END AS fits,
  count(*) AS row_count, avg(gap) AS mean_gap, median(gap)::DOUBLE AS median_gap,
  min(gap) AS min_gap, max(gap) AS max_gap
FROM gaps
WHERE gap IS NOT NULL
GROUP BY fits

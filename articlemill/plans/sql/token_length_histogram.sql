-- Articles per tokenizer and bin of 1024 tokens.
WITH counts AS (
  SELECT 'led' AS tokenizer, led_text_tokens::BIGINT AS tokens FROM counted_articles
  UNION ALL SELECT 'px', px_text_tokens FROM counted_articles
),
bins AS (
  SELECT tokenizer, greatest((tokens + 1023) // 1024, 1) * 1024 AS bin_end, count(*) AS row_count
  FROM counts
  WHERE tokens IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY tokenizer ORDER BY bin_end)
  / sum(row_count) OVER (PARTITION BY tokenizer) AS cumulative_share
FROM bins

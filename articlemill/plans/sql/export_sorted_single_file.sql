-- The lines of the sorted file.
SELECT row_number() OVER (ORDER BY
    led_text_tokens DESC NULLS LAST, px_text_tokens DESC NULLS LAST, article_id NULLS LAST)
    AS line_no,
  article_id, led_text_tokens, px_text_tokens
FROM counted_articles

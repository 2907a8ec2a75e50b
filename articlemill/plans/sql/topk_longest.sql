-- The 500 longest articles within the budget.
SELECT row_number() OVER (
    ORDER BY led_text_tokens DESC, px_text_tokens DESC, article_id NULLS LAST)::INT AS rank_no,
  article_id, led_text_tokens, px_text_tokens
FROM counted_articles
WHERE led_text_tokens <= 16384 AND px_text_tokens <= 16384
QUALIFY rank_no <= 500

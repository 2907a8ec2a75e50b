-- Abstracts cleaned for as long as they hold markup.
WITH RECURSIVE versions AS (
  SELECT row_number() OVER () AS row_no, article_id, abstract_text, 0 AS rounds FROM articles
  UNION ALL
  SELECT row_no, article_id,
    list_transform(abstract_text, lambda sentence: list_reduce(
      ['<S> ', ' </S>', ' @xcite', ' @xmath\p{Nd}+', '<S>', '</S>', '@xcite', '@xmath\p{Nd}+'],
      lambda rest, markup: regexp_replace(rest, markup, '', 'g'), sentence)),
    rounds + 1
  FROM versions
  WHERE regexp_matches(array_to_string(abstract_text, ' '), '</?S>|@xcite|@xmath\p{Nd}')
)
SELECT article_id, abstract_text, rounds
FROM versions
QUALIFY rounds = max(rounds) OVER (PARTITION BY row_no)

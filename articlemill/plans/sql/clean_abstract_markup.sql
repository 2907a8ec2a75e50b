-- Abstracts after one pass for each kind of markup.
SELECT article_id,
  list_transform(abstract_text, lambda sentence: list_reduce(
    ['<S> ', ' </S>', ' @xcite', ' @xmath\p{Nd}+', '<S>', '</S>', '@xcite', '@xmath\p{Nd}+'],
    lambda rest, markup: regexp_replace(rest, markup, '', 'g'), sentence)) AS abstract_text
FROM articles

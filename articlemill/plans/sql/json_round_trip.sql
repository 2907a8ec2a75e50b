-- Writing and reading back changes nothing.
SELECT article_id, article_text, abstract_text, section_names, sections FROM articles

-- Three article tables stacked by column name.
SELECT 'articles' AS source_table, * FROM articles
UNION ALL BY NAME SELECT 'counted_articles' AS source_table, * FROM counted_articles
UNION ALL BY NAME SELECT 'split_articles' AS source_table, * FROM split_articles

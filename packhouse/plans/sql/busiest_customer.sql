-- The name with the most responses.
SELECT nome FROM {cleaned_responses} WHERE nome IS NOT NULL GROUP BY nome ORDER BY count(*) DESC, nome LIMIT 1

-- Two texts are one edit apart if their common start and common end cover all but one character.
WITH names AS (
    SELECT hub_id, nome, count(*) AS n,
        regexp_replace(translate(lower(nome), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), ' +', ' ', 'g') AS folded
    FROM {cleaned_responses} JOIN form_rounds USING (round_id)
    WHERE nome IS NOT NULL
    GROUP BY hub_id, nome
), near AS MATERIALIZED (
    SELECT a.hub_id, a.nome AS nome_a, b.nome AS nome_b, a.n AS n_a, b.n AS n_b, a.folded AS x, b.folded AS y,
        greatest(length(x), length(y)) AS size
    FROM names AS a JOIN names AS b ON a.hub_id = b.hub_id AND a.nome < b.nome
    WHERE CASE WHEN abs(length(x) - length(y)) <= 1 THEN levenshtein(x, y) <= 4 END
)
SELECT hub_id, nome_a, nome_b, (x <> y)::INTEGER AS distance, n_a, n_b
FROM near
WHERE list_bool_or([left(x, i) = left(y, i) AND right(x, size - 1 - i) = right(y, size - 1 - i) FOR i IN range(size)])

WITH heads AS (SELECT *, response_id AS slip_id FROM {slip_summaries}),
bodies AS (
    SELECT l.*, slip_id
    FROM {price_lines} AS l JOIN heads AS h ON l.round_id = h.round_id AND l.nome IS NOT DISTINCT FROM h.nome
)
SELECT round_id, nome, line_no, section, c1, c2, c3, c4, c5 FROM {slip_grid} JOIN heads USING (round_id, slip_id)

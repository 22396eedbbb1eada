SELECT round_id, nome, (row_number() OVER (PARTITION BY round_id, nome ORDER BY line_no))::INTEGER AS row_no,
    c1, c2, c3, c4, c5
FROM {stack_sections}
WHERE section = 3

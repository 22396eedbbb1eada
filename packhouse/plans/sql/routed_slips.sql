-- The slips of all layouts, stacked in delivery order.
SELECT s.round_id, row_number() OVER (PARTITION BY s.round_id ORDER BY stop_no, line_no) AS row_no,
    s.nome, c1, c2, c3, c4, c5
FROM {stack_sections} AS s JOIN {route_order} AS o ON s.round_id = o.round_id AND s.nome IS NOT DISTINCT FROM o.nome

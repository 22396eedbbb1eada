WITH picks AS (
    SELECT l.round_id, item_no, produto, stop_no, l.nome, sum(qt)::DECIMAL(22, 1) AS qt
    FROM {price_lines} AS l JOIN {route_order} AS o ON l.round_id = o.round_id AND l.nome IS NOT DISTINCT FROM o.nome
    WHERE qt > 0
    GROUP BY ALL
)
SELECT *, (sum(qt) OVER route)::DECIMAL(22, 1) AS running_qt,
    coalesce(sum(qt) OVER (route ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)::DECIMAL(22, 1) AS remaining_qt
FROM picks
WINDOW route AS (PARTITION BY round_id, item_no, produto ORDER BY stop_no)

WITH RECURSIVE stops AS MATERIALIZED (
    SELECT s.round_id, stop_no, n_packed, row_number() OVER (PARTITION BY s.round_id ORDER BY stop_no) AS step
    FROM {slip_summaries} AS s JOIN {route_order} AS o ON s.round_id = o.round_id AND s.nome IS NOT DISTINCT FROM o.nome
    WHERE n_packed > 0
), walked AS (
    SELECT *, 1::BIGINT AS run_no, n_packed AS carried FROM stops WHERE step = 1
    UNION ALL
    SELECT s.*,
        CASE WHEN carried + s.n_packed <= 250 THEN run_no ELSE run_no + 1 END,
        CASE WHEN carried + s.n_packed <= 250 THEN carried + s.n_packed ELSE s.n_packed END
    FROM walked AS w JOIN stops AS s ON s.round_id = w.round_id AND s.step = w.step + 1
)
SELECT round_id, run_no, min(stop_no) AS first_stop, max(stop_no) AS last_stop, count(*) AS n_stops,
    sum(n_packed)::BIGINT AS n_lines
FROM walked
GROUP BY ALL

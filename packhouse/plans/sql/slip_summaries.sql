-- One row per round and customer: the source response of the contact details, and the sums of the lines.
WITH lines AS {price_lines}
SELECT r.*,
    count(item_no) OVER slip AS n_lines,
    count(*) FILTER (l.qt > 0) OVER slip AS n_packed,
    CASE WHEN count(l.qt) OVER slip = n_lines THEN coalesce(sum(l.qt) OVER slip, 0) END AS qt,
    CASE WHEN count(l.total) OVER slip = n_lines THEN coalesce(sum(l.total) OVER slip, 0) END AS total
FROM (SELECT * EXCLUDE (answers) FROM {printed_contacts}) AS r LEFT JOIN lines AS l USING (round_id, response_id)
WINDOW slip AS (PARTITION BY round_id, r.nome)
QUALIFY row_number() OVER (PARTITION BY round_id, r.nome ORDER BY item_no NULLS LAST, response_id) = 1

WITH demand AS {product_demand},
steps AS (
    SELECT *, lag(round_id) OVER (PARTITION BY hub_id ORDER BY round_no) AS previous_id
    FROM (SELECT DISTINCT round_id, hub_id, round_no FROM demand)
), links AS (
    SELECT s.round_id, s.hub_id, s.round_no, count(old.qt) AS n_matched,
        coalesce(sum(new.preco * old.qt)::DOUBLE / nullif(sum(old.preco * old.qt), 0)::DOUBLE, 1) AS link
    FROM steps AS s
    JOIN demand AS new USING (round_id)
    LEFT JOIN demand AS old ON old.round_id = previous_id AND old.product = new.product AND old.unit = new.unit
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY hub_id ORDER BY round_no) AS price_level FROM links

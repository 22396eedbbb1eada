WITH lines AS (
    SELECT round_id, count(*) AS n_lines, count(*) - count(total) AS n_unpriced,
        coalesce(sum(total), 0)::DECIMAL(35, 3) AS exact_total,
        coalesce(sum(round(total, 2)), 0)::DECIMAL(35, 2) AS printed_lines
    FROM {price_lines} GROUP BY round_id
), customers AS (
    SELECT round_id, coalesce(sum(round(total, 2)), 0)::DECIMAL(35, 2) AS printed_customers,
        count(*) - count(total) AS void_customers
    FROM {customer_sums} GROUP BY round_id
), products AS (
    SELECT round_id, coalesce(sum(round(total, 2)), 0)::DECIMAL(35, 2) AS printed_products,
        count(*) - count(total) AS void_products
    FROM {product_sums} GROUP BY round_id
)
SELECT lines.*, printed_customers, printed_products, void_customers, void_products
FROM lines JOIN customers USING (round_id) JOIN products USING (round_id)

-- The purchases with the first day of their month of delivery.
SELECT *, date_trunc('month', delivery_date)::DATE AS delivery_month FROM {purchase_facts}

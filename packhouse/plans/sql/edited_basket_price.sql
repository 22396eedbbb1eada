-- The price that reprice_reports gives the small basket.
SELECT '74,90'

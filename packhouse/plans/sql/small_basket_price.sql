-- The standard price of the small basket.
SELECT '70,65'

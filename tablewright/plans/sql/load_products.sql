SELECT product_id, list_sort(list_filter([
        CASE WHEN name IS NULL THEN 'name_required' END,
        CASE WHEN price IS NULL THEN 'price_required' END,
        CASE WHEN stock_quantity IS NULL THEN 'stock_required' END,
        CASE WHEN price < 0 THEN 'price_minimum' END,
        CASE WHEN stock_quantity < 0 THEN 'stock_minimum' END], lambda x: x IS NOT NULL)) AS rules
FROM products
WHERE name IS NULL OR price IS NULL OR stock_quantity IS NULL OR price < 0 OR stock_quantity < 0

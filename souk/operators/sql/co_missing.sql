-- Products missing whole groups of attributes.
SELECT 'descriptive' AS column_group, count(*) FILTER (WHERE product_category_name IS NULL AND product_name_lenght IS NULL
       AND product_description_lenght IS NULL AND product_photos_qty IS NULL) AS rows_all_missing FROM products
UNION ALL
SELECT 'physical', count(*) FILTER (WHERE product_weight_g IS NULL AND product_length_cm IS NULL
       AND product_height_cm IS NULL AND product_width_cm IS NULL) FROM products

-- Products with their English category, else their local one, and with null in place of NaN.
SELECT
    product_id,
    if(isnan(product_weight_g), NULL, product_weight_g) AS product_weight_g,
    if(isnan(product_length_cm), NULL, product_length_cm) AS product_length_cm,
    if(isnan(product_height_cm), NULL, product_height_cm) AS product_height_cm,
    if(isnan(product_width_cm), NULL, product_width_cm) AS product_width_cm,
    product_photo_count,
    product_warranty_months,
    coalesce(product_category_name_english, product_category_name) AS category
FROM products LEFT JOIN category_translations USING (product_category_name)

-- The product table before cleaning.
-- uses: translated_products, product_sales, product_review_scores
SELECT *
FROM translated_products
JOIN product_sales USING (product_id)
LEFT JOIN product_review_scores USING (product_id)

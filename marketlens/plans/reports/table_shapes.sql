-- The number of rows and columns of each source table.
SELECT *
FROM (
    VALUES
        ('market_orders',
            (SELECT count(*) FROM market_orders), (SELECT count(*) FROM (DESCRIBE market_orders))),
        ('customers',
            (SELECT count(*) FROM customers), (SELECT count(*) FROM (DESCRIBE customers))),
        ('order_items',
            (SELECT count(*) FROM order_items), (SELECT count(*) FROM (DESCRIBE order_items))),
        ('order_payments',
            (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (DESCRIBE order_payments))),
        ('order_reviews',
            (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM (DESCRIBE order_reviews))),
        ('products',
            (SELECT count(*) FROM products), (SELECT count(*) FROM (DESCRIBE products))),
        ('category_translations',
            (SELECT count(*) FROM category_translations), (SELECT count(*) FROM (DESCRIBE category_translations))),
        ('sellers',
            (SELECT count(*) FROM sellers), (SELECT count(*) FROM (DESCRIBE sellers))),
        ('geolocation',
            (SELECT count(*) FROM geolocation), (SELECT count(*) FROM (DESCRIBE geolocation)))
) AS shapes (table_name, row_count, column_count)

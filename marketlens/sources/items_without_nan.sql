-- Order items with null in place of NaN.
SELECT * REPLACE (
    if(isnan(price), NULL, price) AS price,
    if(isnan(freight_value), NULL, freight_value) AS freight_value
)
FROM order_items

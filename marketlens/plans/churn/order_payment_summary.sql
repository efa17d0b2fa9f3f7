-- Each order's total payment, mean instalments and the type of its single largest payment.
SELECT
    order_id,
    coalesce(sum(amount), 0) AS order_payment,
    avg(payment_installments) AS order_installments,
    first(payment_type ORDER BY amount DESC NULLS LAST, payment_type NULLS LAST) AS payment_type
FROM (SELECT *, if(isnan(payment_value), NULL, payment_value) AS amount FROM order_payments)
GROUP BY order_id

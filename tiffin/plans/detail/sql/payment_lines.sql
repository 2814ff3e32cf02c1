-- uses: payment_elements
SELECT event_id, line_no, order_id AS order_key, product_id, quantity AS count, price,
       product_cost AS total_sum, bonus_payment, bonus_grant
FROM payment_elements
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity >= 0 AND price >= 0
  AND product_cost >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0

-- uses: payment_lines
SELECT *
FROM payment_lines
QUALIFY row_number() OVER (
    PARTITION BY order_key, product_id ORDER BY event_id DESC, line_no DESC
) = 1

WITH totals AS (
    SELECT product_id, sum(quantity)::BIGINT AS total FROM stock_levels GROUP BY product_id
), product_labels AS (
    SELECT product_id, substring(
        concat(product_name, ': ', if(length(total::VARCHAR) > 5, '*', total::VARCHAR)), 1, 5)
            AS label
    FROM totals JOIN products USING (product_id)
), ends AS (
    SELECT employee_id, max(end_ts) AS end_ts
    FROM shift_assignments JOIN employees USING (employee_id) JOIN shifts USING (shift_id)
    GROUP BY employee_id
)
SELECT DISTINCT request_id, object_name,
       CASE WHEN object_name = 'product_total' THEN total END AS total,
       CASE WHEN object_name = 'product_label' THEN label END AS label,
       CASE WHEN object_name = 'latest_shift_end' THEN end_ts END AS end_ts
FROM access_requests
LEFT JOIN totals USING (product_id)
LEFT JOIN product_labels USING (product_id)
LEFT JOIN ends USING (employee_id)
WHERE object_name IN ('product_total', 'product_label', 'latest_shift_end')

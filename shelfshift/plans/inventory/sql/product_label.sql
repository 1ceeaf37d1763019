WITH totals AS (
    SELECT product_id, sum(quantity)::VARCHAR AS total, true AS stocked FROM stock_levels GROUP BY 1
)
SELECT product_id, CASE WHEN stocked THEN
    substring(concat(product_name, ': ', if(length(total) > 5, '*', total)), 1, 5) END AS label
FROM products LEFT JOIN totals USING (product_id)

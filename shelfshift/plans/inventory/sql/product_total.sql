SELECT product_id, sum(quantity)::BIGINT AS total
FROM products LEFT JOIN stock_levels USING (product_id)
GROUP BY product_id

WITH items AS (
    SELECT tenant_id, coalesce(properties ->> 'hs_product_id', '') AS product_id, properties ->> 'name' AS name,
           as_money(properties ->> 'quantity') AS quantity, as_money(properties ->> 'price') AS price,
           as_money(properties ->> 'amount') AS amount
    FROM live_rows
    WHERE resource = 'line_items'
)
SELECT tenant_id, product_id, first(name ORDER BY uses DESC, name) FILTER (name <> '') AS product_name,
       count(*) AS n_lines, sum(quantity) AS total_quantity, sum(amount) AS total_amount,
       count(*) FILTER (abs(amount - quantity::DECIMAL(19, 2) * price) > 0.01) AS n_mismatched
FROM (SELECT *, count(*) OVER (PARTITION BY tenant_id, product_id, name) AS uses FROM items)
GROUP BY tenant_id, product_id

-- uses: labelled_sales, sales_cost_as_of
SELECT order_month, type_code, sum(s.sale_price) AS revenue,
    sum(s.sale_price) FILTER (line_cost IS NOT NULL) AS costed_revenue, sum(line_cost) AS cost,
    costed_revenue - cost AS margin
FROM labelled_sales s JOIN sales_cost_as_of USING (id)
GROUP BY order_month, type_code

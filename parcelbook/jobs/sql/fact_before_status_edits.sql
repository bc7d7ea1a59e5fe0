-- uses: dim_order_type=built_in_types, fact_orders
FROM fact_orders

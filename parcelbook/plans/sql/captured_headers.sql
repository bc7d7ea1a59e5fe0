SELECT 'WB' AS marketplace, wb_status AS status_name, wb_customer_status AS customer_status,
    wb_customer_status AS buyer_status, * EXCLUDE (wb_status, wb_customer_status)
FROM wb_order
UNION ALL
SELECT 'OZON', ozon_status, NULL, ozon_status, * EXCLUDE (ozon_status)
FROM ozon_order

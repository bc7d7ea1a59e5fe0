SELECT * FROM ozon_order
QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC) = 1

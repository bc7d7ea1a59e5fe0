-- uses: replayed_feeds
SELECT 'erp_' || kind AS table_name, * EXCLUDE (kind)
FROM replayed_feeds
QUALIFY update_date = max(update_date) OVER (PARTITION BY kind, id)

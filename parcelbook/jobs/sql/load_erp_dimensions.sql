-- uses: replayed_feeds, replayed_runs
WITH staged AS (
    SELECT * FROM replayed_feeds JOIN replayed_runs ON update_date <= load_time
    QUALIFY update_date = max(update_date) OVER (PARTITION BY load_time, kind, id)
)
SELECT kind AS table_name, id, last_date, total_price, weight, load_time AS update_date
FROM staged
WHERE last_date >= since
QUALIFY load_time = max(load_time) OVER (PARTITION BY kind, id)

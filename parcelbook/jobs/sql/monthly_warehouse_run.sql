-- uses: replayed_fact
SELECT * FROM replayed_fact
QUALIFY update_date = max(update_date) OVER (PARTITION BY id)

-- Every monthly run of the history.
SELECT due AS sees_before, greatest(due - INTERVAL 2 MONTH, TIMESTAMP '2020-01-01') AS since, due AS load_time
FROM generate_series(TIMESTAMP '2020-02-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH) runs(due)

SELECT * FROM (VALUES
    (TIMESTAMP '2021-07-01', TIMESTAMP '2020-01-01', TIMESTAMP '2021-07-01'),
    (TIMESTAMP 'infinity', TIMESTAMP '2021-06-01', TIMESTAMP '2022-01-01')
) runs(sees_before, since, load_time)

SELECT timezone('UTC', started_at)::DATE AS run_date, stage, resource, count(*) AS attempts,
       count(*) FILTER (status = 'success') AS successes, count(*) FILTER (status = 'failed') AS failures,
       count(*) - count(finished_at) AS unfinished, count(*) FILTER (try_number > 1) AS retries,
       coalesce(sum(rows_loaded) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
       coalesce(sum(rows_rejected) FILTER (status = 'success'), 0)::BIGINT AS rows_rejected,
       avg(epoch_us(finished_at) - epoch_us(started_at)) FILTER (status = 'success') / 1e6 AS mean_seconds,
       max(epoch_us(finished_at) - epoch_us(started_at)) FILTER (status = 'success') / 1e6 AS max_seconds
FROM run_ledger
GROUP BY run_date, stage, resource

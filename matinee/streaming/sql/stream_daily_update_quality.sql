-- Per export day, the records received, late, rejected, or with revenue turned into 0.
-- uses: clean_updates
SELECT
    exported_at::DATE AS export_day,
    count(*) AS records,
    count(*) FILTER (arrived_at > exported_at + INTERVAL 24 HOURS) AS late_records,
    count(*) FILTER (NOT is_kept) AS rejected_records,
    count(*) FILTER (is_kept AND nullif(TRY_CAST(global_box_office AS DOUBLE), 'NaN') IS NULL) AS zero_filled_records,
    floor(max(epoch_us(arrived_at) - epoch_us(exported_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT *, update_id IN (SELECT update_id FROM clean_updates) AS is_kept FROM movie_updates)
GROUP BY export_day

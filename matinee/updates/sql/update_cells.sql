-- The raw update records, with empty text as null and a mark on the first of each set of resends.
SELECT *, update_id = min(update_id) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (update_id)))) AS is_original
FROM (
    SELECT update_id, exported_at, nullif(COLUMNS(* EXCLUDE (update_id, exported_at, arrived_at)), '')
    FROM movie_updates
)

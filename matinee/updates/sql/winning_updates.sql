-- The newest update of each title and year.
-- uses: clean_updates
SELECT * EXCLUDE (exported_at, is_original)
FROM clean_updates
QUALIFY row_number() OVER (PARTITION BY title, release_year ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1

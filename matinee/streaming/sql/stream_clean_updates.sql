-- The cleaned records of the later exports, without resends.
-- uses: clean_updates
SELECT * EXCLUDE (update_id, is_original) FROM clean_updates WHERE is_original

-- The films after each title and year's newest update has replaced its stored rows.
-- uses: clean_movies, winning_updates
SELECT * FROM clean_movies ANTI JOIN winning_updates USING (title, release_year)
UNION ALL BY NAME
SELECT * FROM winning_updates

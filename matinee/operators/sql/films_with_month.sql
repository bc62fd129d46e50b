-- The films with their release month.
-- uses: films_with_day
SELECT * EXCLUDE (release_day), month(release_day)::INTEGER AS mes FROM films_with_day

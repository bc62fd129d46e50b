-- The raw movie rows that have a readable year, with their decade.
-- uses: movies_with_year
SELECT *, (release_year // 10 * 10) || 's' AS release_decade FROM movies_with_year

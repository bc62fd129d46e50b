-- Every listing with the earliest listing that chains of links connect it to.
-- uses: keyed_films
WITH RECURSIVE listed AS (SELECT *, {'year': year, 'title': title} AS listing FROM keyed_films),
links AS (
    SELECT a.listing AS origin, b.listing AS target
    FROM listed AS a JOIN listed AS b USING (director, match_key)
    WHERE abs(a.year::BIGINT - b.year) <= 1
    UNION
    SELECT a.listing, b.listing
    FROM listed AS a JOIN listed AS b USING (director, year, production_budget, us_box_office)
    WHERE production_budget > 0 AND us_box_office > 0
),
reached AS (
    SELECT listing, listing AS member FROM listed
    UNION
    SELECT listing, target FROM reached JOIN links ON origin = member
)
SELECT listing.title AS title, listing.year AS release_year,
    min(member).title AS cluster_title, min(member).year AS cluster_year, count(*) AS cluster_size
FROM reached
GROUP BY listing

-- Mean return per genre after values beyond three standard deviations are removed again and again.
-- uses: films_with_roi
WITH RECURSIVE remaining AS (
    SELECT genre, roi, 0 AS rounds FROM films_with_roi
    UNION ALL
    SELECT genre, roi, rounds + 1
    FROM (
        SELECT *,
            abs(roi - avg(roi) OVER peers) > 3 * stddev_samp(roi) OVER peers
                AND min(roi) OVER peers < max(roi) OVER peers AS is_freak
        FROM remaining
        WINDOW peers AS (PARTITION BY genre)
    )
    QUALIFY bool_or(is_freak) OVER (PARTITION BY genre) AND NOT is_freak
)
SELECT genre, max(count(*)) OVER (PARTITION BY genre) AS peliculas, count(*) AS kept, rounds,
    avg(roi) AS roi_promedio, min(roi) AS roi_min, max(roi) AS roi_max
FROM remaining
GROUP BY genre, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY genre)

-- The films whose opening is known, with its share of all US revenue.
-- uses: clean_movies
SELECT *, opening_day_sales / us_box_office AS ratio_arranque
FROM clean_movies
WHERE opening_day_sales > 0 AND us_box_office > 0

-- For each movies file and each table of the lake, whether the file can feed it.
-- uses: delivered_headers
WITH targets (target, needs) AS (
    VALUES
        ('raw', []),
        ('ventas_por_temporada', ['global_box_office']),
        ('top_peliculas', ['global_box_office', 'release_year']),
        ('ranking_directores', ['global_box_office', 'director']),
        ('roi_por_genero', ['global_box_office', 'production_budget']),
        ('revenue_por_pelicula', ['global_box_office', 'production_budget', 'us_box_office', 'release_year']),
        ('arranque_por_genero', ['opening_day_sales', 'us_box_office']),
        ('arranque_por_pelicula', ['opening_day_sales', 'us_box_office', 'release_year'])
),
checked AS (
    SELECT file_id, coalesce(column_names, []) AS present, coalesce(header_clash, false) AS header_clash,
        unnest((SELECT list(targets) FROM targets), max_depth := 2)
    FROM landing_files LEFT JOIN delivered_headers USING (file_id)
    WHERE landing_files.source_name = 'movies'
)
SELECT file_id, target,
    nullif(
        array_to_string(list_sort([n FOR n IN ['title', 'genre'] || needs IF NOT list_contains(present, n)]), ','), ''
    ) AS missing_columns,
    header_clash,
    missing_columns IS NULL AND NOT header_clash AS buildable,
    if(buildable, 0, coalesce(line_count, 0)) AS blocked_lines
FROM checked LEFT JOIN (SELECT file_id, count(*) AS line_count FROM landing_lines GROUP BY file_id) USING (file_id)

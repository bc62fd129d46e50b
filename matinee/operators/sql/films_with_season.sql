-- The films with their release month and its season in the southern hemisphere.
-- uses: films_with_month
SELECT *, coalesce(['verano_uy', 'otono', 'invierno', 'primavera'][mes % 12 // 3 + 1], 'sin_fecha') AS temporada
FROM films_with_month

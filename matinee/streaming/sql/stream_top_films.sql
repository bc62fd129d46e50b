-- The 100 highest-grossing films by their newest update.
-- uses: winning_updates
SELECT row_number() OVER (ORDER BY global_box_office DESC, title, genre, release_year)::INTEGER AS place,
    update_id, title, genre, release_year, global_box_office
FROM winning_updates
QUALIFY place <= 100

-- The true five nearest vectors by cosine, against which the recall of the approximate search is measured.
SELECT query_id, rank, vec_id, score
FROM (
    SELECT asked.vec_id AS query_id, stored.vec_id,
           list_cosine_similarity(asked.embedding::DOUBLE[], stored.embedding::DOUBLE[]) AS score,
           row_number() OVER (PARTITION BY asked.vec_id ORDER BY score DESC, stored.vec_id)::INTEGER AS rank
    FROM embeddings AS asked
    JOIN embeddings AS stored ON asked.vec_id != stored.vec_id
    WHERE asked.vec_id % 50 = 0
)
WHERE rank <= 5

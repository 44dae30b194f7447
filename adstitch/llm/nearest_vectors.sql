WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT q.vec_id AS query_id, (row_number() OVER best_first)::INT AS rank, v.vec_id,
       list_inner_product(q.vector, v.vector)::BIGINT AS score
FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
WINDOW best_first AS (PARTITION BY q.vec_id ORDER BY list_inner_product(q.vector, v.vector) DESC, v.vec_id)
QUALIFY rank <= 5

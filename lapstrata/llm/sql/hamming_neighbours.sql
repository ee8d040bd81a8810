WITH coded AS (
    SELECT vec_id, array_to_string(
        list_transform(embedding, lambda x: if(x > 0 AND NOT isnan(x), '1', '0')), '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, r.vec_id, bit_count(xor(q.code, r.code))::INT AS distance
    FROM coded q, coded r WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
       vec_id, distance
FROM distances QUALIFY rank <= 10

WITH v AS (SELECT vec_id, CAST(label AS VARCHAR) AS grp, len(embedding) AS dim, CAST(embedding AS DOUBLE[]) AS e
           FROM embeddings WHERE embedding IS NOT NULL AND label IS NOT NULL
             AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
p AS (SELECT a.vec_id AS query_id, b.vec_id,
             list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS similarity
      FROM v a JOIN v b ON a.grp = b.grp AND a.dim = b.dim AND a.vec_id <> b.vec_id),
r AS (SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, vec_id) AS INT) AS hit_rank,
             vec_id, similarity FROM p)
SELECT * FROM r WHERE hit_rank <= 5

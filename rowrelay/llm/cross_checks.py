"""DuckDB reference queries for testing plan output, written independently of the Spark implementation."""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.row_no <> b.row_no
    WHERE list_cosine_similarity(a.v, b.v) >= 0.9
), reached AS (
    SELECT row_no, vec_id FROM vectors
    UNION SELECT other, vec_id FROM reached JOIN links USING (row_no)
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.row_no = v.row_no) AS n_links, component_id,
    coalesce(vec_id = component_id, false) AS kept
FROM vectors v JOIN (SELECT row_no, min(vec_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

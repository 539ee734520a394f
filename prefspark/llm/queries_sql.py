"""Reference DuckDB SQL for the corpus queries whose results are fully specified."""

EXACT_COPIES = """
WITH normalized AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(content) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY content)
"""

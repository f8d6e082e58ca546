"""DuckDB reference SQL for the document queries that don't require PDF parsing."""


def _stage_snapshot_sql(cutoff: str) -> str:
    return f"""(
        SELECT file_path, octet_length(file_bytes) AS size_bytes, changed_at
        FROM stage_files WHERE changed_at < '{cutoff}'
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
            AND file_bytes IS NOT NULL
    )"""


STREAM_NEW_FILES = """
SELECT file_path, change_id, changed_at, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM stage_files WHERE file_bytes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY change_id) = 1
"""

DIRECTORY_TABLE = f"""
SELECT file_path, split_part(file_path, '/', -1) AS file_name, size_bytes, changed_at AS last_modified,
       file_path ILIKE '%.pdf' AS is_pdf
FROM {_stage_snapshot_sql("infinity")}
"""

STAGE_CHANGES = f"""
SELECT file_path,
       CASE WHEN earlier.changed_at IS NULL THEN 'added' WHEN later.changed_at IS NULL THEN 'removed'
            ELSE 'modified' END AS change_kind,
       earlier.size_bytes AS old_size, earlier.changed_at AS old_modified,
       later.size_bytes AS new_size, later.changed_at AS new_modified
FROM {_stage_snapshot_sql("2020-01-01")} AS earlier FULL JOIN {_stage_snapshot_sql("infinity")} AS later USING (file_path)
WHERE old_size IS DISTINCT FROM new_size OR old_modified IS DISTINCT FROM new_modified
"""

CLAIM_CASE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT claim_ref AS here, parent_ref AS there FROM claims WHERE parent_ref IN (SELECT claim_ref FROM claims)
), related AS (
    SELECT claim_ref, claim_ref AS other FROM claims
    UNION
    SELECT claim_ref, there FROM related JOIN (FROM links UNION SELECT there, here FROM links) ON here = other
)
SELECT related.claim_ref, first(other ORDER BY filed_at, other) AS case_ref, count(*) AS case_size,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS case_amount
FROM related JOIN claims ON claims.claim_ref = other GROUP BY related.claim_ref
"""

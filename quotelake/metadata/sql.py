"""DuckDB reference queries that produce the expected results for the metadata report tests."""


def _json_integer(json_expr: str, pointer: str) -> str:
    return f"""CASE WHEN json_type({json_expr}, '{pointer}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({json_expr}, '{pointer}') AS BIGINT) END"""


def _json_text(json_expr: str, pointer: str, expected_type: str = "VARCHAR") -> str:
    return f"CASE WHEN json_type({json_expr}, '{pointer}') = '{expected_type}' THEN json_extract_string({json_expr}, '{pointer}') END"


def _unnest_json_array(json_expr: str, field_name: str) -> str:
    return f"""unnest(json_extract({json_expr}, '$."{field_name}"[*]')) WITH ORDINALITY AS listed(item, place)"""


def _sum_summary_metric(name: str) -> str:
    metric_expr = _json_text("snapshot", f"/summary/{name}")
    return f"sum(if(regexp_full_match({metric_expr}, '[0-9]{{1,18}}'), try_cast({metric_expr} AS BIGINT), 0))::BIGINT"


_DOCUMENT_CTES = f"""
files AS (
    SELECT file_path, split_part(file_path, '/metadata/', 1) AS table_dir,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
    FROM metadata_files
), newest AS (
    SELECT * FROM files WHERE doc IS NOT NULL QUALIFY file_path = max(file_path) OVER (PARTITION BY table_dir)
), schemas AS (
    SELECT table_dir, {_json_integer("item", "/schema-id")} AS schema_id, item AS schema,
           schema_id = {_json_integer("doc", "/current-schema-id")} AS is_current
    FROM newest, {_unnest_json_array("doc", "schemas")}
    WHERE schema_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY table_dir, schema_id)
), fields AS (
    SELECT table_dir, schema_id, is_current, {_json_integer("item", "/id")} AS field_id,
           {_json_text("item", "/name")} AS name, {_json_text("item", "/doc")} AS description,
           {_json_text("item", "/required", "BOOLEAN")} AS required,
           if(json_type(item, '/type') = 'OBJECT', 'nested', {_json_text("item", "/type")}) AS type
    FROM schemas, {_unnest_json_array("schema", "fields")}
    WHERE field_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY table_dir, schema_id, field_id)
), snapshots AS (
    SELECT table_dir, file_path, item AS snapshot, {_json_integer("item", "/snapshot-id")} AS snapshot_id,
           {_json_integer("item", "/parent-snapshot-id")} AS parent_snapshot_id,
           epoch_ms({_json_integer("item", "/timestamp-ms")}) AS committed_at
    FROM files, {_unnest_json_array("doc", "snapshots")}
    WHERE snapshot_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY file_path, snapshot_id)
)"""

LAKE_TABLE_INVENTORY_SQL = f"""
WITH {_DOCUMENT_CTES}, specs AS (
    SELECT table_dir, coalesce(list_aggregate(list_transform(json_extract(item, '$.fields[*]'),
               lambda field: {_json_text("field", "/name")}), 'string_agg', ','), '') AS partitioning
    FROM newest, {_unnest_json_array("doc", "partition-specs")}
    WHERE {_json_integer("item", "/spec-id")} = {_json_integer("doc", "/default-spec-id")}
    QUALIFY place = min(place) OVER (PARTITION BY table_dir)
), widths AS (
    SELECT table_dir, count(field_id)::INT AS column_count
    FROM schemas LEFT JOIN fields USING (table_dir, schema_id)
    WHERE schemas.is_current
    GROUP BY table_dir
), facts AS (
    SELECT table_dir, file_path AS current_file, {_json_integer("doc", "/format-version")} AS format_version,
           epoch_ms({_json_integer("doc", "/last-updated-ms")}) AS last_updated,
           coalesce({_json_text("doc", "/properties/write.format.default")}, 'parquet') AS file_format,
           column_count, partitioning,
           (SELECT count(*)::INT FROM snapshots s WHERE s.file_path = newest.file_path) AS snapshot_count,
           nullif({_json_integer("doc", "/current-snapshot-id")}, -1) AS current_snapshot_id
    FROM newest LEFT JOIN widths USING (table_dir) LEFT JOIN specs USING (table_dir)
)
SELECT *
FROM (SELECT table_dir, count(*) AS files, count(*) - count(doc) AS unreadable_files FROM files GROUP BY table_dir)
LEFT JOIN facts USING (table_dir)
"""

LAKE_VERSION_FAULTS_SQL = """
WITH versions AS (
    SELECT split_part(file_path, '/metadata/', 1) AS table_dir,
           try_cast(regexp_extract(file_path, '/metadata/([0-9]+)[^/]*$', 1) AS INT) AS version, count(*) AS files
    FROM metadata_files
    WHERE version IS NOT NULL
    GROUP BY ALL
)
SELECT table_dir, 'forked' AS fault, version AS first_version, version AS last_version, files
FROM versions
WHERE files > 1
UNION ALL
SELECT v.table_dir, 'missing', v.version + 1, min(later.version) - 1, 0
FROM versions v JOIN versions later ON later.table_dir = v.table_dir AND later.version > v.version
GROUP BY v.table_dir, v.version
HAVING min(later.version) > v.version + 1
"""

LAKE_SNAPSHOTS_AS_OF_SQL = f"""
WITH {_DOCUMENT_CTES}, shown AS (
    SELECT table_dir, file_path, {_json_integer("item", "/snapshot-id")} AS snapshot_id,
           epoch_ms({_json_integer("item", "/timestamp-ms")}) AS shown_since
    FROM newest, {_unnest_json_array("doc", "snapshot-log")}
    WHERE snapshot_id IS NOT NULL AND shown_since <= '2025-10-01'
    QUALIFY place = max(place) OVER (PARTITION BY table_dir)
)
SELECT table_dir, snapshot_id, shown_since,
       EXISTS (FROM snapshots s WHERE s.file_path = shown.file_path AND s.snapshot_id = shown.snapshot_id) AS is_kept
FROM shown
"""

LAKE_SNAPSHOT_ACTIVITY_SQL = f"""
WITH {_DOCUMENT_CTES}, once AS (
    SELECT * FROM snapshots QUALIFY file_path = max(file_path) OVER (PARTITION BY table_dir, snapshot_id)
)
SELECT table_dir, date_trunc('month', committed_at)::DATE AS month_start,
       coalesce({_json_text("snapshot", "/summary/operation")}, 'unknown') AS operation, count(*) AS snapshots,
       {_sum_summary_metric("added-records")} AS added_records, {_sum_summary_metric("deleted-records")} AS deleted_records,
       {_sum_summary_metric("added-data-files")} AS added_files, {_sum_summary_metric("added-files-size")} AS added_bytes,
       added_bytes / nullif(added_files, 0) AS bytes_per_file
FROM once
WHERE committed_at IS NOT NULL
GROUP BY table_dir, month_start, operation
"""

LAKE_SNAPSHOT_ANCESTRY_SQL = f"""
WITH RECURSIVE {_DOCUMENT_CTES}, listed_now AS MATERIALIZED (
    SELECT table_dir, snapshot_id, parent_snapshot_id, committed_at FROM snapshots SEMI JOIN newest USING (file_path)
), walk AS (
    SELECT table_dir, {_json_integer("doc", "/current-snapshot-id")} AS snapshot_id, []::BIGINT[] AS visited FROM newest
    UNION ALL
    SELECT table_dir, parent_snapshot_id, list_append(visited, snapshot_id)
    FROM walk JOIN listed_now USING (table_dir, snapshot_id)
    WHERE NOT list_contains(list_append(visited, snapshot_id), parent_snapshot_id)
)
SELECT listed_now.*, visited IS NOT NULL AS is_ancestor, len(visited)::INT AS steps_back
FROM listed_now LEFT JOIN walk USING (table_dir, snapshot_id)
"""

LAKE_SCHEMA_CHANGES_SQL = f"""
WITH {_DOCUMENT_CTES}, steps AS (
    SELECT table_dir, schema_id AS later, lag(schema_id) OVER (PARTITION BY table_dir ORDER BY schema_id) AS earlier
    FROM schemas
    QUALIFY earlier IS NOT NULL
), changes AS (
    SELECT table_dir, later AS schema_id, field_id,
           unnest(CASE WHEN o.schema_id IS NULL THEN ['added'] WHEN n.schema_id IS NULL THEN ['dropped']
                       ELSE [if(o.name IS DISTINCT FROM n.name, 'renamed', NULL),
                             if(o.type IS DISTINCT FROM n.type, 'retyped', NULL),
                             if(o.required IS DISTINCT FROM n.required, 'nullability', NULL)] END) AS change,
           o.name AS old_name, n.name AS new_name, o.type AS old_type, n.type AS new_type
    FROM (FROM steps JOIN fields USING (table_dir) WHERE schema_id = earlier) o
    FULL JOIN (FROM steps JOIN fields USING (table_dir) WHERE schema_id = later) n USING (table_dir, later, field_id)
)
SELECT * FROM changes WHERE change IS NOT NULL
"""

LAKE_COLUMN_SEARCH_SQL = f"""
WITH {_DOCUMENT_CTES}, named AS (
    SELECT *, bool_or(name ILIKE '%close%') OVER (PARTITION BY table_dir, field_id) AS ever_named FROM fields
)
SELECT table_dir, field_id, name AS column_name, type AS column_type,
       CASE WHEN name ILIKE 'close' THEN 'exact_name' WHEN name ILIKE '%close%' THEN 'name'
            WHEN ever_named THEN 'former_name' WHEN description ILIKE '%close%' THEN 'doc' END AS matched_on
FROM named
WHERE is_current AND matched_on IS NOT NULL
"""

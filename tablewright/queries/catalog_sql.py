"""DuckDB SQL equivalents of the column catalog maintenance and search queries."""

from __future__ import annotations

from tablewright.queries.shared_sql import render_per_column

_IS_VALID_EMBEDDING = """coalesce(
    len(embedding) = 768 AND len(list_filter(embedding, lambda x: isfinite(x))) = 768
    AND len(list_filter(embedding, lambda x: x != 0)) > 0, false)"""

_LATEST_RECORDS = f"""(
    SELECT * FROM catalog_writes WHERE {_IS_VALID_EMBEDDING}
    QUALIFY row_number() OVER (PARTITION BY index_kind, record_id ORDER BY written_at DESC, write_id DESC) = 1)"""

_MATCHES = f"""(
    SELECT *, (row_number() OVER (PARTITION BY lookup_id ORDER BY score DESC, index_kind, record_id))::INT AS rank
    FROM (
        SELECT lookup_id, r.* EXCLUDE (embedding),
            list_cosine_similarity(l.embedding::DOUBLE[], r.embedding::DOUBLE[]) AS score,
            (row_number() OVER (PARTITION BY lookup_id, index_kind ORDER BY score DESC, record_id))::INT AS place
        FROM (SELECT * FROM column_lookups WHERE {_IS_VALID_EMBEDDING}) l JOIN {_LATEST_RECORDS} r USING (table_name)
        QUALIFY place <= 5))"""

_RECORD_ID_EXPR = "regexp_replace(replace(table_name || '-' || column_name, '.csv', ''), '[./]', '_', 'g')"
_STATISTICAL_COLUMNS = (
    "null_count",
    "is_null",
    "duplicate_count",
    "is_duplicate",
    "outlier_count",
    "is_outlier",
)
_FIRST_NON_NULL = "first({0} ORDER BY rank) FILTER ({0} IS NOT NULL)"
_LAST_NON_NULL = "last({0} ORDER BY rank) FILTER ({0} IS NOT NULL)"

UPSERT_CATALOG = f"""
    SELECT index_kind, record_id, write_id, table_name, column_name, description, special, datatype, is_target,
        typeofdata, {", ".join(_STATISTICAL_COLUMNS)}, written_at
    FROM {_LATEST_RECORDS}"""

CATALOG_STATS = f"""
    SELECT index_kind, writes, skipped, writes - skipped - coalesce(records, 0) AS replaced,
        coalesce(records, 0) AS record_count, coalesce(tables, 0) AS table_count, dimension
    FROM (SELECT index_kind, count(*) AS writes, count(*) FILTER (NOT {_IS_VALID_EMBEDDING}) AS skipped FROM catalog_writes
        GROUP BY 1)
    LEFT JOIN (
        SELECT index_kind, count(*) AS records, count(DISTINCT table_name) AS tables,
            max(len(embedding))::INT AS dimension
        FROM {_LATEST_RECORDS} GROUP BY 1) USING (index_kind)"""

CATALOG_IDS = f"""
    SELECT index_kind, record_id, {_RECORD_ID_EXPR} || if(index_kind = 'statistical', '-stats', '') AS expected_id,
        expected_id IS DISTINCT FROM record_id AS misfiled
    FROM {_LATEST_RECORDS}"""

_BOOL_TO_STRING = "CASE {0} WHEN true THEN 'True' WHEN false THEN 'False' END AS {0}"

CATALOG_TEXT = f"""
    SELECT index_kind, record_id, if(
        index_kind = 'descriptive',
        'Table: ' || table_name || '. Column: ' || column_name || '. Description: ' || coalesce(description, 'nan')
            || '. Special Notes: ' || coalesce(special, '') || '. Datatype: ' || datatype
            || '. Is Target Column: ' || is_target,
        'Statistics for Table: ' || table_name || ', Column: ' || column_name || '. Type of Data: ' || typeofdata
            || '. Nulls: ' || null_count || ' (Presence: ' || is_null || '). Duplicates: ' || duplicate_count
            || ' (Presence: ' || is_duplicate || '). Outliers: ' || outlier_count
            || ' (Presence: ' || is_outlier || ').'
        ) AS sentence
    FROM (
        SELECT * REPLACE ({render_per_column(_BOOL_TO_STRING, ("is_target", "is_null", "is_duplicate", "is_outlier"))})
        FROM {_LATEST_RECORDS})"""

LOOKUP_BY_ID = f"""
    SELECT lookup_id, l.record_id, r.record_id IS NOT NULL AS found, typeofdata
    FROM (SELECT lookup_id, {_RECORD_ID_EXPR} || '-stats' AS record_id FROM column_lookups) l
    LEFT JOIN {_LATEST_RECORDS} r ON r.index_kind = 'statistical' AND r.record_id = l.record_id"""

SIMILARITY_SEARCH = f"""
    SELECT lookup_id, place AS rank, record_id, column_name AS matched_column, score
    FROM {_MATCHES} WHERE index_kind = 'descriptive'"""

SEARCH_CATALOGS = f"SELECT lookup_id, rank, index_kind, record_id, column_name AS matched_column, score FROM {_MATCHES}"

MERGE_METADATA = f"""
    WITH matches AS MATERIALIZED {_MATCHES}
    SELECT lookup_id, {render_per_column(_FIRST_NON_NULL + " AS {0}", ("record_id", "table_name", "column_name", "description", "special"))},
        coalesce(nullif({_LAST_NON_NULL.format("typeofdata")}, ''), {_FIRST_NON_NULL.format("datatype")}) AS datatype,
        {_FIRST_NON_NULL.format("is_target")} AS is_target, {render_per_column(_LAST_NON_NULL + " AS {0}", ("typeofdata", *_STATISTICAL_COLUMNS))}
    FROM matches
    SEMI JOIN (SELECT * FROM matches WHERE rank = 1 AND table_name != '' AND column_name != '')
        USING (lookup_id, column_name)
    GROUP BY lookup_id"""

MATCH_COLUMNS = f"""
    SELECT lookup_id,
        CASE WHEN name IS NULL OR name = '' THEN 'empty_name'
             WHEN best.rank IS NULL THEN 'no_match'
             WHEN best.column_name IS DISTINCT FROM name THEN 'other_column'
             WHEN NOT EXISTS (FROM column_lookups o WHERE o.table_name = l.table_name AND o.column_name = name)
                THEN 'not_in_table'
             ELSE 'admitted' END AS status,
        EXISTS (FROM {_LATEST_RECORDS} r WHERE r.table_name = l.table_name AND r.column_name = nullif(name, '')) AS in_catalog
    FROM (SELECT lookup_id, table_name, trim(column_name, ' ' || chr(9) || chr(10) || chr(13)) AS name
        FROM column_lookups) l
    LEFT JOIN (SELECT * FROM {_MATCHES} WHERE rank = 1) best USING (lookup_id)"""

TYPE_FROM_NAME = """
    SELECT lookup_id,
        CASE WHEN starts_with(column_name, 'FLAG_') THEN 'boolean_like_categorical'
             WHEN regexp_matches(column_name, '^(AMT|CNT|DAYS|HOUR|RATE|SCORE|INDEX)_') THEN 'numerical'
             WHEN regexp_matches(column_name, '_(TYPE|STATUS|MODE|CAT)') THEN 'categorical'
             ELSE 'unknown' END AS name_type
    FROM column_lookups"""

RESOLVE_FEATURE_TYPES = f"""
    SELECT lookup_id, coalesce(own, nearest, name_type) AS typeofdata,
        CASE WHEN own IS NOT NULL THEN 'id' WHEN nearest IS NOT NULL THEN 'nearest' ELSE 'name' END AS source, name_type
    FROM (SELECT lookup_id FROM column_lookups WHERE column_name != 'TARGET')
    JOIN ({TYPE_FROM_NAME}) USING (lookup_id)
    JOIN (SELECT lookup_id, nullif(typeofdata, '') AS own FROM ({LOOKUP_BY_ID})) USING (lookup_id)
    LEFT JOIN (
        SELECT lookup_id, nullif(typeofdata, '') AS nearest FROM {_MATCHES}
        WHERE index_kind = 'statistical' AND place = 1) USING (lookup_id)"""

"""DuckDB reference SQL for the file ingestion queries."""


def _file_texts_sql(folder: str) -> str:
    return f"(SELECT * EXCLUDE (content), try(decode(content)) AS text FROM raw_files WHERE folder = '{folder}')"


def _json_elements_sql(folder: str, json_path: str) -> str:
    """Build a subquery that unnests the JSON array at ``json_path`` in each file of a folder."""
    return f"""(
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS n
    FROM (SELECT * EXCLUDE (text), json_extract(try_cast(text AS JSON), '{json_path}[*]') AS items FROM {_file_texts_sql(folder)}))"""


def _file_lines_sql(folder: str) -> str:
    return rf"""(
    SELECT * EXCLUDE (lines), string_split(regexp_replace(unnest(lines), '\r$', ''), chr(9)) AS fields,
           generate_subscripts(lines, 1) AS n
    FROM (SELECT * EXCLUDE (text), string_split(text, chr(10)) AS lines FROM {_file_texts_sql(folder)}))"""


def _is_text_sql(value: str) -> str:
    return f"coalesce(json_type({value}), 'NULL') IN ('NULL', 'VARCHAR')"


def _is_integer_sql(value: str) -> str:
    return f"""(coalesce(json_type({value}), 'NULL') = 'NULL'
        OR json_type({value}) IN ('BIGINT', 'UBIGINT') AND try_cast({value} AS INT) IS NOT NULL)"""


def _binding_value_sql(variable: str) -> str:
    return f"""coalesce(if((item ->> '$.{variable}.type') IN ('uri', 'literal'),
        replace(item ->> '$.{variable}.value', 'http://kb.example.org/entity/', ''), NULL), '')"""


FILE_MENTIONS_CTE = f"""
json_mentions AS (
    SELECT file_path, written_at, item ->> 'entity_name' AS entity, try_cast(item -> 'span_start' AS INT) AS estart,
           try_cast(item -> 'span_end' AS INT) AS eend, item ->> 'entity_type' AS enttype,
           item ->> 'wikipedia' AS wikipedia, file_name AS file
    FROM {_json_elements_sql("ner_json", "$")}
    QUALIFY bool_and(coalesce(json_type(item), '') = 'OBJECT' AND {_is_text_sql("item -> 'entity_name'")}
        AND {_is_text_sql("item -> 'entity_type'")} AND {_is_text_sql("item -> 'wikipedia'")}
        AND {_is_integer_sql("item -> 'span_start'")} AND {_is_integer_sql("item -> 'span_end'")}) OVER (PARTITION BY file_path)
),
tsv_mentions AS (
    SELECT file_path, written_at, nullif(fields[1], '') AS entity, try_cast(fields[2] AS INT) AS estart,
           try_cast(fields[3] AS INT) AS eend, nullif(fields[4], '') AS enttype, nullif(fields[5], '') AS wikipedia,
           file_name AS file
    FROM {_file_lines_sql("ner_tsv")}
    WHERE len(fields) = 5 AND regexp_full_match(fields[2], '[0-9]{{1,9}}')
      AND regexp_full_match(fields[3], '[0-9]{{1,9}}')
)"""

_SELECT_LABELED_MENTIONS = (
    "SELECT m.* EXCLUDE (file_path, written_at), e.label AS item_label"
)
AGGREGATE_JSON_MENTIONS = f"""
WITH {FILE_MENTIONS_CTE} {_SELECT_LABELED_MENTIONS} FROM json_mentions m LEFT JOIN kb_entities e ON qid = wikipedia"""
AGGREGATE_TSV_MENTIONS = f"WITH {FILE_MENTIONS_CTE} {_SELECT_LABELED_MENTIONS} FROM tsv_mentions m LEFT JOIN kb_entities e ON qid = wikipedia"

ANNOTATION_FILES_INGEST = f"""
WITH examples AS (SELECT *, json_extract(item, '$.entities[*]') AS entries FROM {_json_elements_sql("annotation_json", "$")}),
numbered AS (
    SELECT *, unnest(if(len(entries) > 0, generate_series(1, len(entries)), [0]))::INT AS entry_no FROM examples
)
SELECT file_name, n AS example_no, entry_no, item ->> 'content' AS content, item ->> 'wiki' AS wiki,
       entry ->> 0 AS text, try_cast(entry -> 1 AS INT) AS span_start, try_cast(entry -> 2 AS INT) AS span_end,
       entry ->> 3 AS label
FROM (SELECT *, entries[entry_no] AS entry FROM numbered)
QUALIFY bool_and(coalesce(json_type(item), '') = 'OBJECT'
    AND {_is_text_sql("item -> 'content'")} AND {_is_text_sql("item -> 'wiki'")}
    AND coalesce(json_type(item -> 'entities'), 'NULL') IN ('NULL', 'ARRAY')
    AND coalesce(json_type(entry), 'NULL') IN ('NULL', 'ARRAY')
    AND {_is_text_sql("entry -> 0")} AND {_is_integer_sql("entry -> 1")} AND {_is_integer_sql("entry -> 2")}
    AND {_is_text_sql("entry -> 3")}) OVER (PARTITION BY file_path)"""

LOOKUP_RESULTS_INGEST = f"""
SELECT file_name, n AS binding_no, {_binding_value_sql("item")} AS qid, {_binding_value_sql("itemLabel")} AS label,
       {_binding_value_sql("itemDescription")} AS description, {_binding_value_sql("sitelinks")} AS sitelinks
FROM {_json_elements_sql("lookup_json", "$.results.bindings")}
QUALIFY bool_and(coalesce(json_type(item), '') = 'OBJECT') OVER (PARTITION BY file_path)"""

FIRST_LINK_LINES_CTE = rf"""
usable AS (
    SELECT try_cast(fields[1] AS BIGINT) AS head, try_cast(try_cast(fields[2] AS JSON) AS BIGINT[]) AS tails
    FROM {_file_lines_sql("adjacency_tsv")}
    WHERE len(fields) = 3 AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
      AND regexp_full_match(fields[2], ' *\[([-0-9, ]*[0-9])? *\] *') AND json_valid(fields[2])
    QUALIFY row_number() OVER (PARTITION BY head ORDER BY file_name, n) = 1
)"""

ADJACENCY_FILE_LOOKUP = f"""
WITH {FIRST_LINK_LINES_CTE}
SELECT qid, tails FROM kb_entities
LEFT JOIN usable ON head = try_cast(regexp_extract(qid, '^Q([0-9]{{1,18}})$', 1) AS BIGINT)"""

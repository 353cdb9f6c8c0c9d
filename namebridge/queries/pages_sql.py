"""DuckDB reference SQL for the page queries."""

from namebridge.queries.inputs_sql import (
    CANDIDATES_CTE,
    PAGE_KEY_EXPR,
    READY_PAGES_CTE,
    SENTENCES_CTE,
    SNAPSHOT_CTE,
    candidates,
    dictionary_matches_cte,
    scored_spans_cte,
)
from namebridge.queries.knowledge_base_sql import (
    BASE_TABLES_CTE,
    KB_FORMAT_LIST,
    merged_tables_cte,
)

WITH_LINKED_PAGES = f"WITH RECURSIVE {READY_PAGES_CTE}, {CANDIDATES_CTE}, {dictionary_matches_cte()}, {scored_spans_cte()}"

COLLECTION_SOURCES_UNION = f"""
SELECT origin, collection, doc_id, pg, {PAGE_KEY_EXPR} AS page_key, body
FROM (SELECT 'doc_pages' AS origin, collection, doc_id, pg::BIGINT AS pg, body FROM doc_pages
      UNION ALL SELECT 'documents', source, doc_id::VARCHAR, NULL, text FROM documents
      UNION ALL SELECT 'conversations', 'conversations', conv_id::VARCHAR, turn, text FROM conversations)"""

EMAIL_CORPUS_EXTRACT = """
SELECT page_id AS id, file_id, body FROM doc_pages WHERE collection = 'emails' AND file_id <> 1000"""

DOC_PREPARE = rf"""
WITH {READY_PAGES_CTE}
SELECT page_id, collection, {PAGE_KEY_EXPR} AS page_key,
       CASE WHEN body IS NULL THEN 'no_body' WHEN length(replace(body, '\n', ' ')) >= 1000000 THEN 'too_long'
            WHEN text IS NULL THEN 'repeat' ELSE 'ready' END AS status, text
FROM doc_pages LEFT JOIN (SELECT page_id, text FROM ready) USING (page_id)"""

PAGE_SENTENCES = f"WITH {READY_PAGES_CTE}, {SENTENCES_CTE} FROM sentences"

MENTIONS_PATTERN = rf"""
WITH {READY_PAGES_CTE},
pieces AS (
    SELECT page_key, ltrim(piece, '(<[') AS opened, sum(length(piece)) OVER (PARTITION BY page_key ORDER BY n) AS stop
    FROM (SELECT page_key, unnest(cut) AS piece, generate_subscripts(cut, 1) AS n
          FROM (SELECT page_key, regexp_extract_all(text, '[ \t\r\n]+|[^ \t\r\n]+') AS cut FROM ready))
)
SELECT page_key, (stop - length(opened))::INT AS span_start, (span_start + length(name))::INT AS span_end,
       name AS entity_name,
       CASE WHEN regexp_matches(name, '^([hH][tT][tT][pP][sS]?://|[wW]{{3}}[.]).') THEN 'URL'
            WHEN regexp_full_match(name, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+') THEN 'EMAIL'
       END AS entity_type
FROM (SELECT *, rtrim(opened, '.,;:!?)>]') AS name FROM pieces) WHERE entity_type IS NOT NULL"""

MENTIONS_DICTIONARY = f"WITH RECURSIVE {READY_PAGES_CTE}, {CANDIDATES_CTE}, {dictionary_matches_cte()} FROM spans"

CONTEXT_SCORES = f"{WITH_LINKED_PAGES} SELECT page_key, span_start, entity_name, qid, prior, score, chosen FROM scored"

LINK_BACKLOG = f"""
WITH {READY_PAGES_CTE}
SELECT collection, count(*) AS ready, count(*) FILTER (is_done) AS done,
       sum(if(is_done, 0, length(text)))::BIGINT AS characters_left
FROM (SELECT *, page_key || '.json' IN (SELECT file_name FROM raw_files WHERE folder = 'ner_json') AS is_done
      FROM ready)
GROUP BY collection"""

LINK_COLLECTION = f"""{WITH_LINKED_PAGES}
FROM (SELECT page_key FROM ready) LEFT JOIN links USING (page_key)
WHERE page_key || '.json' NOT IN (SELECT file_name FROM raw_files WHERE folder = 'ner_json')"""

LINK_OTHER_COLLECTIONS = rf"""
WITH RECURSIVE ready AS (
    SELECT origin || '/' || {PAGE_KEY_EXPR} AS page_key, min(text) AS text
    FROM (SELECT *, replace(body, '\n', ' ') AS text
          FROM (SELECT 'documents' AS origin, doc_id::VARCHAR AS doc_id, NULL AS pg, text AS body FROM documents
                UNION ALL SELECT 'conversations', conv_id::VARCHAR, turn, text FROM conversations
                UNION ALL SELECT 'annotations', example_id::VARCHAR, NULL, content FROM annotations))
    WHERE length(text) < 1000000 GROUP BY ALL
), {CANDIDATES_CTE}, {dictionary_matches_cte()}, {scored_spans_cte()}
SELECT split_part(page_key, '/', 1) AS origin, * REPLACE (split_part(page_key, '/', 2) AS page_key)
FROM (SELECT page_key FROM ready) LEFT JOIN links USING (page_key)"""

REVIEW_TO_LINK_CHANGES = f"""
WITH formatted AS MATERIALIZED (
    SELECT 0 AS row_id, if(table_name = 'entities', 'entity', 'alias') AS kind, qid AS item, label, description
    FROM ({KB_FORMAT_LIST})
),
old_links AS ({WITH_LINKED_PAGES} FROM links),
new_links AS (
    WITH RECURSIVE list_rows AS (FROM formatted), {SNAPSHOT_CTE}, {merged_tables_cte("kb_entities", "kb_aliases")},
    merged AS (SELECT qid, description, instance_of FROM new_entities LEFT JOIN new_names USING (qid)),
    placed AS (
        SELECT qid, label, row_number() OVER (ORDER BY alias_id NULLS LAST, qid) AS alias_id
        FROM new_aliases LEFT JOIN kb_aliases USING (qid, label)
    ),
    {READY_PAGES_CTE}, {candidates("merged", "placed")}, {dictionary_matches_cte()}, {scored_spans_cte("merged")}
    FROM links
)
SELECT page_key, span_start, span_end, entity_name, o.qid AS old_qid, n.qid AS new_qid,
       CASE WHEN o.qid IS NULL THEN 'gained' WHEN n.qid IS NULL THEN 'lost' ELSE 'moved' END AS change
FROM old_links o FULL JOIN new_links n USING (page_key, span_start, span_end, entity_name)
WHERE o.qid IS DISTINCT FROM n.qid"""

LISTS_TO_LINKED_REPORT = f"""
WITH RECURSIVE {BASE_TABLES_CTE}, {merged_tables_cte("base_entities", "base_aliases")},
merged AS (SELECT qid, description, instance_of FROM new_entities LEFT JOIN new_names USING (qid)),
{READY_PAGES_CTE}, {candidates("merged", "new_aliases", order="qid")}, {dictionary_matches_cte()}, {scored_spans_cte("merged")}
SELECT collection, qid, label, count(*) AS mentions, count(DISTINCT page_key) AS pages
FROM links JOIN ready USING (page_key) LEFT JOIN new_names USING (qid) GROUP BY ALL"""

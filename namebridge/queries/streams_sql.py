"""DuckDB reference SQL for the final output of each streaming query, computed over its full input."""

from namebridge.queries.files_sql import FILE_MENTIONS_CTE
from namebridge.queries.graph_sql import KG_ADJACENCY
from namebridge.queries.inputs_sql import IS_PUBLISHABLE, IS_UNLINKED
from namebridge.queries.pages_sql import WITH_LINKED_PAGES

STREAM_LINK_PAGES = f"{WITH_LINKED_PAGES} FROM (SELECT page_key, page_id FROM ready) LEFT JOIN links USING (page_key)"

STREAM_AGGREGATE_FILES = f"""
WITH {FILE_MENTIONS_CTE}
SELECT qid, label, count(*) AS mentions, count(DISTINCT file_path) AS files, max(written_at) AS last_written
FROM (SELECT *, coalesce(nullif(wikipedia, ''), 'NIL') AS qid FROM (FROM json_mentions UNION ALL FROM tsv_mentions))
LEFT JOIN kb_entities USING (qid) GROUP BY qid, label"""

STREAM_KB_UPSERT = """
WITH latest AS (
    SELECT item AS qid, label, description, row_id FROM list_rows WHERE kind = 'entity' AND item IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY item)
)
SELECT qid, l.label, l.description, instance_of, row_id FROM latest l LEFT JOIN kb_entities USING (qid)
UNION ALL
SELECT *, NULL FROM kb_entities ANTI JOIN latest USING (qid)"""

STREAM_UNLINKED_WATCH = f"""
SELECT entity_name, entity_type, count(*) AS sightings, min(seen) AS first_seen,
       list(seen ORDER BY seen)[20] AS reached_at
FROM (SELECT entity_name, entity_type, min(tagged_at) AS seen FROM mentions WHERE {IS_UNLINKED} AND {IS_PUBLISHABLE}
      GROUP BY entity_name, entity_type, page_key, span_start, span_end)
GROUP BY ALL HAVING count(*) >= 20"""

STREAM_DAILY_LINK_RATE = f"""
SELECT collection, make_timestamp(epoch_us(tagged_at))::DATE AS run_date, count(*) AS mentions,
       count(*) FILTER (NOT {IS_UNLINKED}) AS linked, linked / count(*) AS link_rate
FROM (SELECT DISTINCT * FROM mentions) GROUP BY collection, run_date"""

STREAM_KG_ADJACENCY = KG_ADJACENCY

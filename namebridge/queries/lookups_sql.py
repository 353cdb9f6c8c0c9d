"""DuckDB reference SQL for the lookup queries."""

from namebridge.queries.files_sql import FILE_MENTIONS_CTE
from namebridge.queries.inputs_sql import IS_PUBLISHABLE, SNAPSHOT_CTE, IS_UNLINKED
from namebridge.queries.mentions_sql import MENTION_JSON_EXPORT

_TITLE_CASE_EXPR = r"""
    coalesce(array_to_string(list_transform(
        regexp_extract_all(entity_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), '')"""

_SEARCH_HITS_CTE = f"""{SNAPSHOT_CTE},
item_texts AS (
    SELECT qid, label AS text FROM source_items UNION SELECT qid, description FROM source_items
    UNION SELECT qid, label FROM english
),
hits AS (
    SELECT entity_name, person, cards.*, count(*) OVER (PARTITION BY entity_name, person) AS hits
    FROM (SELECT DISTINCT entity_name, entity_type = 'PERSON' AS person FROM mentions)
    JOIN item_texts ON text = if(person, {_TITLE_CASE_EXPR}, entity_name)
    JOIN classes USING (qid) JOIN cards USING (qid)
    WHERE human OR NOT person
)"""

_RESOLVED_TITLES_CTE = """
walk AS (
    SELECT title, title AS reached, redirect_to, qid, [title] AS path FROM page_titles
    UNION ALL
    SELECT w.title, t.title, t.redirect_to, t.qid, list_append(path, t.title)
    FROM walk w JOIN page_titles t ON t.title = w.redirect_to WHERE NOT list_contains(path, t.title)
),
title_ends AS (
    SELECT title,
           CASE WHEN redirect_to IS NULL THEN if(qid IS NULL, 'no_item', 'linked')
                WHEN list_contains(path, redirect_to) THEN 'loop' ELSE 'dead_end' END AS status,
           if(redirect_to IS NULL, reached, NULL) AS final_title,
           if(redirect_to IS NULL, len(path) - 1, NULL)::INT AS hops, if(status = 'linked', qid, 'NIL') AS qid
    FROM walk QUALIFY len(path) = max(len(path)) OVER (PARTITION BY title)
)"""

ENTITY_DESCRIBE = f"""
WITH {SNAPSHOT_CTE}
SELECT qid, label, description, instance_of FROM cards JOIN classes USING (qid) SEMI JOIN mentions USING (qid)"""

ENTITY_DESCRIBE_SITELINKS = f"""
WITH {SNAPSHOT_CTE}
SELECT c.*, coalesce((SELECT list(label ORDER BY label) FROM english a WHERE a.qid = c.qid), []) AS aliases
FROM cards c SEMI JOIN kb_entities USING (qid)"""

ALIAS_LOOKUP = f"WITH {SNAPSHOT_CTE} FROM english SEMI JOIN kb_entities USING (qid)"

LOOKUP_BY_ID = f"""
WITH {SNAPSHOT_CTE},
french AS (
    SELECT qid, min(t.text) AS text FROM (SELECT qid, unnest(translations) AS t FROM source_items)
    WHERE t.lang = 'fr' GROUP BY qid
)
SELECT DISTINCT entity_name AS name, qid, coalesce(text, label) AS label, description, sitelinks, 'w' AS tag
FROM mentions JOIN cards USING (qid) JOIN classes USING (qid) LEFT JOIN french USING (qid)"""

LOOKUP_PERSON_BY_ID = f"""
WITH {SNAPSHOT_CTE}
SELECT DISTINCT entity_name AS name, qid, label, description, sitelinks, 'w' AS tag
FROM mentions JOIN cards USING (qid) JOIN classes USING (qid) WHERE human AND entity_type = 'PERSON'"""

_SEARCH_RESULTS_SQL = f"WITH {_SEARCH_HITS_CTE} SELECT entity_name AS name, qid, label, description, sitelinks, 's' AS tag FROM hits"
LOOKUP_BY_NAME = f"{_SEARCH_RESULTS_SQL} WHERE hits <= 10 AND NOT person"
LOOKUP_PERSON_BY_NAME = f"{_SEARCH_RESULTS_SQL} WHERE hits <= 10 AND person"

UNLINKED_SEARCH = f"""
WITH {_SEARCH_HITS_CTE},
counted AS (
    SELECT entity_name, entity_type, entity_type = 'PERSON' AS person, count(*) AS mentions
    FROM mentions WHERE {IS_UNLINKED} AND {IS_PUBLISHABLE} GROUP BY ALL HAVING count(*) BETWEEN 20 AND 50
)
SELECT if(person, 'person', 'location') AS worklist, entity_name, entity_type, mentions, coalesce(n.hits, 0) AS hits,
       qid, label, description, sitelinks
FROM counted
LEFT JOIN (SELECT DISTINCT entity_name, person, hits FROM hits) n USING (entity_name, person)
LEFT JOIN (FROM hits WHERE hits <= 10) USING (entity_name, person)"""

GATHER_TO_WORKLISTS = f"""
WITH {FILE_MENTIONS_CTE},
gathered AS (
    SELECT entity AS entity_name, enttype AS entity_type, wikipedia AS qid FROM json_mentions
    UNION ALL SELECT entity, enttype, wikipedia FROM tsv_mentions
    UNION ALL
    SELECT m.entity_name, m.entity_type, m.wikipedia FROM (SELECT unnest(mentions) AS m FROM ({MENTION_JSON_EXPORT}))
)
FROM (WITH mentions AS (FROM gathered WHERE entity_name <> '' AND entity_type <> '') FROM ({UNLINKED_SEARCH}))"""

TITLE_REDIRECT_RESOLVE = f"WITH RECURSIVE {_RESOLVED_TITLES_CTE} FROM title_ends"

PERSON_FALLBACK_LINK = f"""
WITH RECURSIVE {_RESOLVED_TITLES_CTE}
SELECT page_key, entity_name, entity_type, span_start, span_end, coalesce(t.qid, m.qid) AS qid,
       t.qid IS NOT NULL AS by_title
FROM mentions m LEFT JOIN (FROM title_ends WHERE status = 'linked') t
ON t.title = if(entity_type = 'PERSON' AND m.qid = 'NIL', entity_name, NULL)
WHERE {IS_PUBLISHABLE}"""

ENTITY_TYPES_BY_CLASS = """
WITH RECURSIVE best AS (FROM source_claims WHERE truthy AND claim_value IS NOT NULL),
lineage AS (
    SELECT qid, claim_value AS class FROM best WHERE prop = 'P31'
    UNION
    SELECT l.qid, b.claim_value FROM lineage l JOIN best b ON b.qid = l.class AND b.prop = 'P279'
)
SELECT qid,
       CASE WHEN bool_or(class = 'Q5') THEN 'PERSON' WHEN bool_or(class = 'Q11') THEN 'GPE'
            WHEN bool_or(class = 'Q6') THEN 'ORG' WHEN bool_or(class = 'Q3') THEN 'LOC'
            WHEN bool_or(class = 'Q21') THEN 'TITLE' WHEN bool_or(class = 'Q22') THEN 'MED'
            ELSE 'MISC' END AS entity_type,
       count(DISTINCT class) AS classes
FROM kb_entities LEFT JOIN lineage USING (qid) GROUP BY qid"""

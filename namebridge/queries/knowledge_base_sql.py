"""DuckDB reference SQL for the knowledge base queries."""

from namebridge.queries.inputs_sql import (
    CANDIDATES_CTE,
    SNAPSHOT_CTE,
    vector_sums_sql,
    tokenize_sql,
)

BASE_TABLES_CTE = f"""{SNAPSHOT_CTE},
listed AS (
    SELECT DISTINCT if(kind IN ('senate', 'house'), nullif(regexp_extract(item, 'Q[0-9]+$'), ''), item) AS qid
    FROM list_rows WHERE kind IN ('leaders', 'ministers', 'senate', 'house')
),
base_entities AS (
    SELECT qid, label, description, instance_of FROM listed JOIN cards USING (qid) JOIN classes USING (qid)
),
base_aliases AS (
    SELECT qid, label, sitelinks FROM english JOIN listed USING (qid)
    UNION ALL
    SELECT qid, label, NULL FROM base_entities ANTI JOIN english USING (qid, label)
)"""


def merged_tables_cte(entities_table: str, aliases_table: str) -> str:
    """Build the ``new_entities``, ``new_names`` and ``new_aliases`` CTEs, merging curated rows into both tables."""
    return f"""
latest AS (
    SELECT item AS qid, label, description FROM list_rows WHERE kind = 'entity' AND item IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY item)
),
new_entities AS (FROM latest UNION ALL SELECT qid, label, description FROM {entities_table} ANTI JOIN latest USING (qid)),
new_names AS (
    SELECT qid, n.label, coalesce(c.instance_of, old.instance_of) AS instance_of
    FROM new_entities n
    LEFT JOIN {entities_table} old USING (qid)
    LEFT JOIN (FROM classes SEMI JOIN source_items USING (qid)) c USING (qid)
    WHERE contains(qid, 'Q')
),
new_aliases AS (
    SELECT qid, label, sitelinks FROM {aliases_table}
    UNION ALL
    SELECT *, NULL FROM (SELECT item, label FROM list_rows WHERE kind IN ('entity', 'alias') AND item IS NOT NULL
                         EXCEPT SELECT qid, label FROM {aliases_table})
)"""


def _union_tables_sql(entities_table: str, names_table: str, aliases_table: str) -> str:
    return f"""
SELECT 'entities' AS table_name, qid, NULL AS label, description, NULL AS instance_of, NULL AS sitelinks FROM {entities_table}
UNION ALL SELECT 'std_name', qid, label, NULL, instance_of, NULL FROM {names_table}
UNION ALL SELECT 'aliases', qid, label, NULL, NULL, sitelinks FROM {aliases_table}"""


KB_BASE_BUILD = f"WITH {BASE_TABLES_CTE} {_union_tables_sql('base_entities', 'base_entities', 'base_aliases')}"

KB_MERGE_FILES = f"""
WITH {SNAPSHOT_CTE}, {merged_tables_cte("kb_entities", "kb_aliases")}
{_union_tables_sql("new_entities", "new_names", "new_aliases")}"""

_CHECKED_ENTITIES_CTE = f"""{SNAPSHOT_CTE},
firsts AS (
    SELECT item AS qid, label, description FROM list_rows WHERE kind = 'review' AND item IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY item)
),
checked AS (
    SELECT *, NULL AS instance_of FROM firsts WHERE description IS NOT NULL
    UNION ALL
    SELECT qid, c.label, c.description, instance_of
    FROM firsts f JOIN cards c USING (qid) JOIN classes USING (qid) WHERE f.description IS NULL
)"""

KB_FORMAT_LIST = f"""
WITH {_CHECKED_ENTITIES_CTE},
looked_up AS (FROM english SEMI JOIN checked USING (qid)),
pairs AS (
    SELECT qid, label FROM looked_up UNION SELECT qid, label FROM checked
    UNION SELECT item, label FROM list_rows WHERE kind = 'review' AND item IS NOT NULL
)
SELECT 'entities' AS table_name, *, NULL AS sitelinks FROM checked
UNION ALL
SELECT 'aliases', qid, label, NULL, NULL, sitelinks FROM pairs LEFT JOIN looked_up USING (qid, label)
WHERE label IS NOT NULL"""

KB_FORMAT_LIST_WITH_ALIASES = f"""
WITH {_CHECKED_ENTITIES_CTE}
SELECT 'entities' AS table_name, * FROM checked
UNION ALL
SELECT DISTINCT 'aliases', item, label, NULL, NULL FROM list_rows
WHERE kind IN ('review', 'review_alias') AND item IS NOT NULL AND label IS NOT NULL"""

KB_INDEX_BUILD = f"""
WITH {CANDIDATES_CTE} SELECT entity_name AS label, qid, candidate_no, 1 / candidates AS prior FROM options"""

KB_APPEND_NEW = """
WITH added AS (
    SELECT item AS qid, label, description FROM list_rows
    WHERE kind = 'entity' AND item IS NOT NULL AND item NOT IN (SELECT qid FROM kb_entities)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY item)
),
pairs AS (SELECT qid, label FROM kb_aliases UNION SELECT qid, label FROM added)
SELECT e.*, (SELECT count(label) FROM pairs p WHERE p.qid = e.qid) AS aliases
FROM (SELECT *, true AS added FROM added UNION ALL SELECT qid, label, description, false FROM kb_entities) e"""

KB_TABLE_STATS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT qid) AS ids, count(DISTINCT {label_col}) AS labels,
       count(DISTINCT (qid, {label_col})) FILTER (qid IS NOT NULL AND {label_col} IS NOT NULL) AS pairs,
       count(*) - count({label_col}) AS null_labels,
       count(*) FILTER (qid IS NULL OR NOT regexp_full_match(qid, 'Q[0-9]+')) AS odd_ids
FROM {table}"""
    for table, label_col in (
        ("kb_entities", "label"),
        ("kb_aliases", "label"),
        ("relation_rows", "item_label"),
    )
)

KB_MERGE_DIFF = """
WITH listed AS (
    SELECT item AS qid, last(label ORDER BY row_id) AS label, last(description ORDER BY row_id) AS description,
           count(DISTINCT file_name) AS files, count(DISTINCT (label, description)) AS versions
    FROM list_rows WHERE kind = 'entity' AND item IS NOT NULL GROUP BY item
)
SELECT n.qid,
       CASE WHEN o.qid IS NULL THEN 'added'
            WHEN o.label IS NOT DISTINCT FROM n.label AND o.description IS NOT DISTINCT FROM n.description
            THEN 'unchanged' ELSE 'updated' END AS outcome,
       o.label AS old_label, n.label AS new_label, o.description AS old_description,
       n.description AS new_description, files, versions
FROM listed n LEFT JOIN kb_entities o ON o.qid = n.qid"""

KB_SNAPSHOT_DRIFT = f"""
WITH {SNAPSHOT_CTE},
fresh AS (
    SELECT qid, list(label ORDER BY label) AS labels FROM english ANTI JOIN kb_aliases USING (qid, label) GROUP BY qid
)
SELECT e.qid, i.qid IS NULL AS gone,
       i.label IS NOT NULL AND i.label IS DISTINCT FROM e.label AS label_changed,
       i.description IS NOT NULL AND i.description IS DISTINCT FROM e.description AS description_changed,
       coalesce(labels, []) AS new_aliases
FROM kb_entities e LEFT JOIN source_items i ON i.qid = e.qid LEFT JOIN fresh f ON f.qid = e.qid
WHERE regexp_full_match(e.qid, 'Q[0-9]+') AND (gone OR label_changed OR description_changed OR labels IS NOT NULL)"""

LOCAL_ID_RECONCILE = f"""
WITH {SNAPSHOT_CTE},
named AS (FROM english UNION SELECT qid, label, sitelinks FROM source_items),
proposed AS (
    SELECT p.qid AS local_id, label, count(n.qid) AS hits,
           if(hits <= 10, first(n.qid ORDER BY sitelinks DESC, n.qid), NULL) AS proposed_qid
    FROM (SELECT qid, label FROM kb_entities UNION SELECT qid, label FROM kb_aliases) p LEFT JOIN named n USING (label)
    WHERE label IS NOT NULL AND NOT regexp_full_match(p.qid, 'Q[0-9]+')
    GROUP BY p.qid, label
)
SELECT *, EXISTS (FROM kb_entities WHERE qid = proposed_qid) AS already_held FROM proposed"""

ALIAS_AUDIT = """
SELECT a.label, count(*) AS row_count, count(DISTINCT a.qid) AS ids, count(*) - count(e.qid) AS unknown_rows,
       CASE WHEN unknown_rows = row_count THEN 'orphan' WHEN unknown_rows > 0 THEN 'mixed'
            WHEN ids = 1 THEN 'unique' ELSE 'ambiguous' END AS status
FROM kb_aliases a LEFT JOIN kb_entities e ON e.qid = a.qid WHERE a.label <> '' GROUP BY a.label"""

ALIAS_PRIORS_OBSERVED = f"""
WITH {CANDIDATES_CTE}
SELECT entity_name AS label, qid, count(page_key) AS uses,
       (count(page_key) + 1) / sum(count(page_key) + 1) OVER (PARTITION BY entity_name) AS prior
FROM options LEFT JOIN (SELECT DISTINCT entity_name, qid, page_key, span_start, span_end FROM mentions)
USING (entity_name, qid) GROUP BY entity_name, qid"""

ENTITY_VECTORS = f"""
WITH texts AS (SELECT qid, coalesce(description, 'No description') AS text FROM kb_entities)
SELECT qid, words, coalesce(known_words, 0) AS known_words,
       coalesce(list_transform(total, lambda x: x / words), list_resize([]::DOUBLE[], 300, 0)) AS vector, 342 AS freq
FROM (SELECT *, len({tokenize_sql("text")})::INT AS words FROM texts) LEFT JOIN {vector_sums_sql("texts")} USING (text)"""

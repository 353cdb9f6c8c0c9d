"""DuckDB reference SQL for the store queries."""

from namebridge.queries.files_sql import FIRST_LINK_LINES_CTE
from namebridge.queries.inputs_sql import CANDIDATES_CTE, EDGES_CTE
from namebridge.queries.mentions_sql import MENTION_JSON_EXPORT
from namebridge.queries.pages_sql import WITH_LINKED_PAGES

_EXPORTED_MENTIONS_CTE = f"""
lists AS ({MENTION_JSON_EXPORT}),
listed AS (SELECT page_key, unnest(mentions, recursive := true) FROM lists)"""

MENTION_STORE_REFRESH = f"""{WITH_LINKED_PAGES}, {_EXPORTED_MENTIONS_CTE},
broken AS (
    SELECT page_key FROM listed JOIN ready USING (page_key)
    WHERE NOT (0 <= span_start AND span_start < span_end AND span_end <= length(text)
               AND text[span_start::BIGINT + 1:span_end] = entity_name)
),
actions AS (
    SELECT page_key, CASE WHEN text IS NULL THEN 'removed' WHEN mentions IS NULL THEN 'added'
                          WHEN page_key IN (FROM broken) THEN 'retagged' ELSE 'kept' END AS action
    FROM lists FULL JOIN ready USING (page_key)
),
offered AS (
    SELECT true AS is_stored, page_key, span_start, span_end, entity_name, entity_type, wikipedia AS qid FROM listed
    UNION ALL SELECT false, * FROM links
)
SELECT a.*, o.* EXCLUDE (is_stored, page_key)
FROM actions a LEFT JOIN offered o ON o.page_key = a.page_key AND is_stored = (action = 'kept')"""

KB_RELEASE_HISTORY = """
WITH delivered AS (
    SELECT row_id, kind, item AS qid, label, description,
           dense_rank() OVER (ORDER BY date_trunc('month', make_timestamp(epoch_us(received_at)))) AS since
    FROM list_rows WHERE kind IN ('entity', 'alias') AND item IS NOT NULL
),
numbers AS (SELECT 0 AS number UNION SELECT since FROM delivered),
entries AS (
    FROM (SELECT qid, label, description, 0 AS since, 0 AS row_id FROM kb_entities
          UNION ALL SELECT qid, label, description, since, row_id FROM delivered WHERE kind = 'entity')
    JOIN numbers ON since <= number
    QUALIFY row_number() OVER (PARTITION BY number, qid ORDER BY since DESC, row_id DESC) = 1
),
held AS (
    SELECT 'entities' AS table_name, qid, NULL AS label, description, number FROM entries
    UNION SELECT 'std_name', qid, label, NULL, number FROM entries WHERE contains(qid, 'Q')
    UNION SELECT 'aliases', qid, label, NULL, number
    FROM (SELECT qid, label, 0 AS since FROM kb_aliases UNION SELECT qid, label, since FROM delivered)
    JOIN numbers ON since <= number
)
SELECT table_name, qid, label, description, min(number)::INT AS first_release, max(number)::INT AS last_release
FROM (SELECT *, number - row_number() OVER (PARTITION BY table_name, qid, label, description ORDER BY number) AS run
      FROM held)
GROUP BY table_name, qid, label, description, run"""

ENTITY_LOOKUP_STORE = f"""
WITH {FIRST_LINK_LINES_CTE}, {EDGES_CTE}, {_EXPORTED_MENTIONS_CTE}
SELECT *, count(*) AS occurrences
FROM (SELECT 'Q' || head AS qid, 'article' AS kind, 'Q' || unnest(tails) AS target FROM usable
      UNION ALL SELECT qid, 'relation', reln_id FROM edges
      UNION ALL SELECT wikipedia, 'page', page_key FROM listed WHERE wikipedia <> 'NIL')
GROUP BY ALL"""

ENTITY_LOOKUP_FETCH = f"""
FROM ({ENTITY_LOOKUP_STORE})
WHERE qid IN (WITH {CANDIDATES_CTE} SELECT qid FROM options WHERE candidates > 1)"""

PAGES_TO_ANNOTATION_FILES = rf"""{WITH_LINKED_PAGES},
drafts AS (
    SELECT s.page_key, sentence_no, regexp_replace(sentence, '[ \t\r\n]+$', '') AS content,
           arg_min(qid, m.span_start) AS wiki,
           list(struct_pack(text := entity_name, span_start := m.span_start - s.span_start,
                            span_end := m.span_end - s.span_start, label := entity_type)
                ORDER BY m.span_start) AS entities
    FROM sentences s
    JOIN scored m ON chosen AND m.page_key = s.page_key AND m.span_start < s.span_end AND s.span_start < m.span_end
    GROUP BY s.page_key, sentence_no, sentence, s.span_start
    HAVING min(m.span_start) >= s.span_start AND max(m.span_end) <= s.span_start + length(content)
)
FROM drafts ANTI JOIN annotations USING (content)
QUALIFY row_number() OVER (PARTITION BY content ORDER BY page_key, sentence_no) = 1"""

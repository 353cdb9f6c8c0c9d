"""The results of the mention queries, stated in DuckDB SQL."""

from namebridge.queries.inputs_sql import (
    CANDIDATES_CTE,
    IS_PUBLISHABLE,
    READY_PAGES_CTE,
    IS_UNLINKED,
    candidates,
)


def _normalize_text_sql(text: str) -> str:
    """DuckDB cannot decompose text, so this holds only for scripts whose marks ``strip_accents`` treats alike."""
    return rf"trim(regexp_replace(lower(strip_accents({text})), '[ \t\r\n]+', ' ', 'g'), ' ')"


def _parse_date_sql(text: str) -> str:
    in_a_real_year = f"if({text} LIKE '0000%', NULL, {text})"
    return f"try_cast(regexp_extract({in_a_real_year}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"


MENTION_JSON_EXPORT = f"""
WITH latest AS (
    SELECT DISTINCT page_key, tagged_at, span_start, span_end, entity_type, entity_name,
           if({IS_UNLINKED}, 'NIL', qid) AS wikipedia
    FROM mentions QUALIFY tagged_at = max(tagged_at) OVER (PARTITION BY page_key)
)
SELECT page_key, tagged_at, coalesce(list_sort(
    list(struct_pack(span_start, span_end, entity_type, entity_name, wikipedia)) FILTER ({IS_PUBLISHABLE})), []) AS mentions
FROM latest GROUP BY ALL"""

MENTION_CANDIDATES = f"""
WITH {CANDIDATES_CTE}
SELECT m.*, coalesce(qid, 'NIL') AS qid, coalesce(candidate_no, 0) AS candidate_no, 1 / candidates AS prior
FROM (SELECT DISTINCT page_key, span_start, span_end, entity_name FROM mentions) m
LEFT JOIN options USING (entity_name)"""

MENTION_SPAN_AUDIT = f"""
WITH {READY_PAGES_CTE}
SELECT page_key, bool_or(text IS NOT NULL) AS has_page, count(*) AS spans,
       count(*) FILTER (0 <= span_start AND span_start < span_end AND span_end <= length(text)
                        AND text[span_start::BIGINT + 1:span_end] = entity_name) AS intact,
       has_page AND intact < spans AS retag
FROM (SELECT DISTINCT page_key, span_start, span_end, entity_name FROM mentions) LEFT JOIN ready USING (page_key)
GROUP BY page_key"""

UNLINKED_REPORT = f"""
SELECT entity_name, entity_type, count(*) AS mentions, count(DISTINCT page_key) AS pages,
       list_sort(list(DISTINCT collection)) AS collections,
       EXISTS (FROM kb_aliases WHERE label = entity_name) AS is_alias
FROM mentions WHERE {IS_UNLINKED} AND {IS_PUBLISHABLE} GROUP BY entity_name, entity_type"""

ENTITY_MENTION_PROFILE = """
WITH spans AS (
    SELECT *, count(*) OVER (PARTITION BY qid, entity_name) AS name_uses,
              count(*) OVER (PARTITION BY qid, entity_type) AS type_uses
    FROM (SELECT DISTINCT qid, page_key, span_start, span_end, entity_name, entity_type FROM mentions)
)
SELECT qid, label, count(page_key) AS mentions, count(DISTINCT page_key) AS pages, count(DISTINCT entity_name) AS names,
       first(entity_name ORDER BY name_uses DESC, entity_name) AS top_name,
       first(entity_type ORDER BY type_uses DESC, entity_type) AS top_type
FROM kb_entities LEFT JOIN spans USING (qid) GROUP BY qid, label"""

LINK_COVERAGE = f"""
SELECT collection, entity_type, count(*) AS mentions, count(*) FILTER (NOT {IS_UNLINKED}) AS linked,
       count(*) FILTER (NOT {IS_UNLINKED} AND qid IN (SELECT qid FROM kb_entities)) AS in_kb,
       count(DISTINCT page_key) AS pages, linked / count(*) AS link_rate
FROM mentions WHERE {IS_PUBLISHABLE} GROUP BY ROLLUP (collection, entity_type) HAVING count(*) > 0"""

TOP_ENTITIES = """
SELECT collection, entity_type,
       (row_number() OVER (PARTITION BY collection, entity_type ORDER BY count(DISTINCT page_key) DESC, qid))::INT
           AS place,
       qid, label, count(DISTINCT page_key) AS pages
FROM mentions JOIN kb_entities USING (qid) GROUP BY collection, entity_type, qid, label QUALIFY place <= 10"""

ENTITY_TIMELINE = f"""
WITH {READY_PAGES_CTE},
dated AS (
    SELECT qid, page_key, doc_id, year(doc_date)::INT AS doc_year,
           count(DISTINCT page_key) OVER (PARTITION BY year(doc_date)) AS tagged
    FROM mentions JOIN ready USING (page_key) WHERE doc_date IS NOT NULL
)
SELECT qid, doc_year, label, count(DISTINCT page_key) AS pages, count(DISTINCT doc_id) AS documents,
       count(DISTINCT page_key) / tagged AS share
FROM dated JOIN kb_entities USING (qid) GROUP BY qid, doc_year, label, tagged"""

ENTITY_COOCCURRENCE = """
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY qid) AS own, count(DISTINCT page_key) OVER () AS total
    FROM (SELECT DISTINCT page_key, qid FROM mentions SEMI JOIN kb_entities USING (qid))
),
joined AS (SELECT qid AS qid_a, reln_id AS qid_b FROM relation_rows UNION SELECT reln_id, qid FROM relation_rows),
shared AS (
    SELECT a.qid AS qid_a, b.qid AS qid_b, count(*) AS pages, count(*) * a.total / (a.own * b.own) AS lift
    FROM named a JOIN named b ON a.page_key = b.page_key AND a.qid < b.qid
    GROUP BY a.qid, b.qid, a.total, a.own, b.own HAVING count(*) >= 3
)
SELECT s.*, j.qid_a IS NOT NULL AS related FROM shared s LEFT JOIN joined j USING (qid_a, qid_b)"""

OFFICE_AT_MENTION_DATE = f"""
WITH {READY_PAGES_CTE},
terms AS (
    SELECT qid, reln_id AS office_id, {_parse_date_sql("start_date")} AS since, {_parse_date_sql("end_date")} AS until
    FROM relation_rows WHERE reln_type = 'P39' AND reln_id IS NOT NULL
)
SELECT page_key, qid, office_id, doc_date, max(since) AS term_start
FROM mentions JOIN ready USING (page_key) JOIN terms USING (qid)
WHERE doc_date BETWEEN since AND coalesce(until, doc_date) GROUP BY ALL"""

RELINK_AFTER_MERGE = f"""
WITH ids AS (SELECT qid FROM kb_entities UNION SELECT item FROM list_rows WHERE kind = 'entity'),
pairs AS (
    SELECT qid, label FROM kb_aliases
    UNION SELECT item, label FROM list_rows WHERE kind IN ('entity', 'alias') AND item IS NOT NULL
),
{candidates("ids", "pairs", order="qid")}
SELECT page_key, entity_name, span_start, span_end, o.qid
FROM (FROM mentions WHERE {IS_UNLINKED}) JOIN options o USING (entity_name) WHERE candidates = 1"""

LINK_FOLDED_NAMES = f"""
WITH {CANDIDATES_CTE}
SELECT entity_name, qid, count(*) OVER (PARTITION BY entity_name) AS candidates, mentions
FROM (SELECT entity_name, count(*) AS mentions FROM mentions WHERE {IS_UNLINKED} GROUP BY entity_name)
JOIN (SELECT DISTINCT {_normalize_text_sql("entity_name")} AS form, qid FROM options) ON form = {_normalize_text_sql("entity_name")}
WHERE form <> ''"""

LINK_PERSON_NAME_FORMS = f"""
WITH {CANDIDATES_CTE},
people AS (FROM mentions WHERE entity_type = 'PERSON'),
wanted AS (
    SELECT DISTINCT page_key, entity_name,
           regexp_extract(entity_name, '(?s)^(?:Minister|Senator|Ambassador|President|Dr[.]) (.+)', 1) AS rest
    FROM people WHERE {IS_UNLINKED}
),
resolved AS (
    SELECT page_key, w.entity_name, qid, 'inverted' AS rule
    FROM wanted w JOIN options o
    ON o.entity_name = split_part(w.entity_name, ', ', 2) || ' ' || split_part(w.entity_name, ', ', 1)
    WHERE candidates = 1 AND regexp_full_match(w.entity_name, '[^,]*, [^,]*')
    UNION ALL
    SELECT page_key, w.entity_name, min(qid), 'titled'
    FROM wanted w JOIN people USING (page_key) JOIN kb_entities USING (qid)
    WHERE rest <> '' AND ends_with(label, ' ' || rest) GROUP BY ALL HAVING count(DISTINCT qid) = 1
)
FROM resolved QUALIFY rule = min(rule) OVER (PARTITION BY page_key, entity_name)"""

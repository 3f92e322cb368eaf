"""DuckDB SQL stating what jobs return, used to test the Spark jobs.

Each statement runs over the stored tables registered as DuckDB views under
their names. Only jobs whose result SQL can state exactly are here: jobs that
parse XML or HTML, detect repeated JSON keys, or cut text with a byte-pair
vocabulary are tested with hand-built rows instead.
"""

from __future__ import annotations

from newsflow import config

# Unicode white space for RE2 (DuckDB's regular expressions).
_WS = r"[\t\n\x0b\f\r \x{85}\p{Z}]"
_TERM = r"[\p{L}\p{Nd}]+"
_LABELS = ", ".join(f"'{label}'" for label in config.CATEGORY_LABELS)
_SEARCH_TS = "'%Y-%m-%dT%H:%M:%S'"
_LANDING_TS = "'%Y-%m-%d %H:%M:%S'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(line: str) -> str:
    return f"({line} IS NULL OR {_strip(line)} = '')"


def _is_object(j: str) -> str:
    return f"(coalesce(json_valid({j}), false) AND json_type({j}) = 'OBJECT')"


def _str_field(j: str, key: str) -> str:
    return f"CASE WHEN json_type({j}, '$.{key}') = 'VARCHAR' THEN json_extract_string({j}, '$.{key}') END"


def _list_field(j: str, key: str) -> str:
    ok = (f"json_type({j}, '$.{key}') = 'ARRAY' AND len(list_filter(list_transform("
          f"json_extract({j}, '$.{key}[*]'), lambda x: json_type(x)), lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0")
    return f"CASE WHEN {ok} THEN CAST(json_extract({j}, '$.{key}') AS VARCHAR[]) END"


def _record_cols(j: str) -> str:
    """The six typed landing fields of JSON text ``j`` (null when not an object)."""
    guarded = f"(CASE WHEN {_is_object(j)} THEN {j} END)"
    cols = []
    for name in ("title", "write_date", "category", "content", "keywords", "url"):
        expr = _list_field(guarded, name) if name == "keywords" else _str_field(guarded, name)
        cols.append(f"{expr} AS {name}")
    return ", ".join(cols)


def _unwrapped(line: str, file_name: str) -> str:
    """An archive line {"value": "<text>"} stands for <text>; other lines for themselves."""
    guarded = f"(CASE WHEN {_is_object(line)} THEN {line} END)"
    wrapped = (f"({file_name} LIKE '/news_archive/%' AND {_is_object(line)} "
               f"AND coalesce(json_keys({guarded}) = ['value'], false) "
               f"AND coalesce(json_type({guarded}, '$.value') = 'VARCHAR', false))")
    return f"CASE WHEN {wrapped} THEN json_extract_string({guarded}, '$.value') ELSE {line} END"


_HOUR_FILE = r"^/incoming/(realtime|news_archive)/news_(\d{8})_\d{2}\.json$"
_DAY_FILE = r"^/(realtime|news_archive)/news_(\d{4}-\d{2}-\d{2})\.json$"


def _day_records(zones: tuple[str, ...], keep_unparsed: bool) -> str:
    zone_list = ", ".join(f"'{z}'" for z in zones)
    keep = "" if keep_unparsed else "AND " + _is_object("j")
    return f"""
    SELECT file_name, day, {_record_cols('j')} FROM (
      SELECT file_name, CAST(regexp_extract(file_name, '{_DAY_FILE}', 2) AS DATE) AS day,
             {_unwrapped('line', 'file_name')} AS j
      FROM landing_lines
      WHERE regexp_extract(file_name, '{_DAY_FILE}', 1) IN ({zone_list}) AND NOT {_blank('line')}
    ) WHERE true {keep}"""


def _day_file_records(day: str) -> str:
    return f"""
    SELECT {_record_cols('line')} FROM landing_lines
    WHERE file_name = '/realtime/news_{day}.json' AND NOT {_blank('line')}"""


_KW_SET = (f"list_distinct(list_filter(list_transform(coalesce(keywords, []::VARCHAR[]), "
           f"lambda k: {_strip('k')}), lambda k: k IS NOT NULL AND k <> ''))")

SCAN_ARTICLES_SQL = "SELECT * FROM article_store"

LIST_ARTICLES_SQL = "SELECT id, title, url, write_date FROM article_store ORDER BY id LIMIT 100 OFFSET 0"

CHANGED_SINCE_SQL = """
SELECT id, url, updated_at FROM article_store
WHERE updated_at > TIMESTAMP '2025-05-12 12:00:00' - INTERVAL 10 MINUTE"""

FORMAT_DATES_SQL = f"""
SELECT id, strftime(write_date, {_SEARCH_TS}) AS search_form, strftime(write_date, {_LANDING_TS}) AS landing_form,
       strftime(write_date, '%Y-%m-%d') AS day
FROM article_store"""

SEARCH_DOCUMENTS_SQL = f"""
SELECT url, title, writer, strftime(write_date, {_SEARCH_TS}) AS write_date, category, content, keywords
FROM article_store"""

REINDEX_ALL_SQL = f"""
SELECT url AS doc_key, title, writer, strftime(write_date, {_SEARCH_TS}) AS write_date, category, content, url,
       coalesce(keywords, []::VARCHAR[]) AS keywords
FROM article_store"""

STORED_CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS count FROM article_store GROUP BY category"

WRITER_ACTIVITY_SQL = """
SELECT writer, category, count(*) AS articles, min(write_date) AS first_written, max(write_date) AS last_written
FROM article_store GROUP BY writer, category"""

STORE_CONSTRAINT_AUDIT_SQL = f"""
WITH dup AS (SELECT url FROM article_store GROUP BY url HAVING count(*) > 1)
SELECT id, 'title_too_long' AS rule FROM article_store WHERE length(title) > 200
UNION ALL SELECT id, 'writer_too_long' FROM article_store WHERE length(writer) > 255
UNION ALL SELECT id, 'url_too_long' FROM article_store WHERE length(url) > 200
UNION ALL SELECT id, 'category_too_long' FROM article_store WHERE length(category) > 50
UNION ALL SELECT id, 'unknown_category' FROM article_store WHERE category NOT IN ({_LABELS})
UNION ALL SELECT id, 'duplicate_url' FROM article_store WHERE url IN (SELECT url FROM dup)
UNION ALL SELECT id, 'zero_embedding' FROM article_store WHERE len(list_filter(embedding, lambda v: v <> 0)) = 0
UNION ALL SELECT id, 'default_date' FROM article_store WHERE write_date = TIMESTAMP '2025-01-01 00:00:00'"""

_PARAS = "string_split(content, chr(10) || chr(10))"

DROP_SHORT_PARAGRAPHS_SQL = f"SELECT id, list_filter({_PARAS}, lambda p: length(p) > 20) AS paragraphs FROM article_store"

DROP_BOILERPLATE_SQL = ("SELECT id, list_filter(" + _PARAS + ", lambda p: NOT ("
                        + " OR ".join(f"contains(p, '{ph}')" for ph in config.DEFAULT_PHRASES)
                        + ")) AS paragraphs FROM article_store")

ASSEMBLE_BODY_SQL = f"""
SELECT id, body FROM (
  SELECT id, array_to_string(list_filter({_PARAS}, lambda p: length(p) > 20), chr(10) || chr(10)) AS body
  FROM article_store) WHERE length(body) >= 100"""

SPLIT_KEYWORDS_SQL = f"""
SELECT id, list_filter(list_transform(string_split(array_to_string(keywords, ', '), ','), lambda k: {_strip('k')}),
                       lambda k: k <> '') AS keywords
FROM article_store WHERE keywords IS NOT NULL"""

KEYWORD_NGRAMS_SQL = f"""
WITH k AS (SELECT id, unnest(keywords) AS kw FROM article_store WHERE keywords IS NOT NULL),
r AS (SELECT id, unnest(regexp_extract_all(lower(kw), '{_TERM}')) AS run FROM k WHERE kw IS NOT NULL),
g AS (SELECT id, substring(run, i, n) AS ngram
      FROM r, (VALUES (2), (3)) t(n), LATERAL generate_series(1, length(run) - n + 1) s(i)
      WHERE length(run) >= n)
SELECT id, ngram, count(*) AS n FROM g GROUP BY id, ngram"""

BUILD_POSTINGS_SQL = f"""
WITH analysed AS (
  SELECT 'title' AS field, url, unnest(regexp_extract_all(lower(title), '{_TERM}')) AS term FROM article_store
  UNION ALL SELECT 'content', url, unnest(regexp_extract_all(lower(content), '{_TERM}')) FROM article_store
  UNION ALL SELECT 'writer', url, unnest(regexp_extract_all(lower(writer), '{_TERM}')) FROM article_store
  UNION ALL SELECT 'keywords', url, unnest(regexp_extract_all(lower(kw), '{_TERM}'))
            FROM (SELECT url, unnest(keywords) AS kw FROM article_store WHERE keywords IS NOT NULL)
            WHERE kw IS NOT NULL
  UNION ALL SELECT 'url', url, url FROM article_store
  UNION ALL SELECT 'category', url, category FROM article_store
  UNION ALL SELECT 'keywords.keyword', url, unnest(keywords) FROM article_store WHERE keywords IS NOT NULL)
SELECT field, term, url, count(*) AS tf FROM analysed
WHERE term IS NOT NULL AND term <> '' AND url IS NOT NULL GROUP BY field, term, url"""

KEYWORD_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT id, {_KW_SET} AS kw FROM article_store),
e AS (SELECT id, unnest(kw) AS k FROM s)
SELECT a.k AS keyword_a, b.k AS keyword_b, count(*) AS articles
FROM e a JOIN e b ON a.id = b.id AND a.k < b.k
GROUP BY 1, 2 HAVING count(*) >= 2"""

RELATED_BY_KEYWORDS_SQL = f"""
WITH s AS (SELECT id, {_KW_SET} AS kw FROM article_store),
e AS (SELECT id, unnest(kw) AS k FROM s),
pairs AS (SELECT a.id, b.id AS partner_id, count(*) AS shared FROM e a JOIN e b ON a.k = b.k AND a.id <> b.id
          GROUP BY 1, 2),
sc AS (SELECT p.id, p.partner_id, p.shared, p.shared / (len(sa.kw) + len(sb.kw) - p.shared) AS jaccard
       FROM pairs p JOIN s sa ON sa.id = p.id JOIN s sb ON sb.id = p.partner_id)
SELECT id, partner_id, CAST(shared AS INTEGER) AS shared, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY jaccard DESC, shared DESC, partner_id) AS r FROM sc)
WHERE r <= 5"""

INDEX_CONSISTENCY_CHECK_SQL = f"""
WITH a AS (SELECT id, url, title, writer, category, content, strftime(write_date, {_SEARCH_TS}) AS wd,
                  coalesce(keywords, []::VARCHAR[]) AS kw FROM article_store),
m AS (SELECT a.id, (d.title = a.title AND d.writer = a.writer AND d.category = a.category
                    AND d.content = a.content AND d.write_date = a.wd
                    AND coalesce(d.keywords, []::VARCHAR[]) = a.kw) AS cur
      FROM a JOIN index_docs d ON d.doc_key = a.url OR d.doc_key = CAST(a.id AS VARCHAR))
SELECT a.id, CAST(count(m.id) AS INTEGER) AS n_docs,
       CASE WHEN count(m.id) = 0 THEN 'missing' WHEN bool_or(NOT m.cur) THEN 'stale'
            WHEN count(m.id) = 2 THEN 'duplicate' ELSE 'ok' END AS status
FROM a LEFT JOIN m ON m.id = a.id GROUP BY a.id"""


def _upsert_sql(where: str) -> str:
    return f"""
WITH c AS (
  SELECT url AS doc_key, title, writer, strftime(write_date, {_SEARCH_TS}) AS write_date, category, content, keywords
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY id DESC) AS r FROM article_store WHERE {where})
  WHERE r = 1)
SELECT coalesce(i.doc_key, c.doc_key) AS doc_key,
       CASE WHEN c.doc_key IS NOT NULL THEN c.title ELSE i.title END AS title,
       CASE WHEN c.doc_key IS NOT NULL THEN c.writer ELSE i.writer END AS writer,
       CASE WHEN c.doc_key IS NOT NULL THEN c.write_date ELSE i.write_date END AS write_date,
       CASE WHEN c.doc_key IS NOT NULL THEN c.category ELSE i.category END AS category,
       CASE WHEN c.doc_key IS NOT NULL THEN c.content ELSE i.content END AS content,
       i.url AS url,
       CASE WHEN c.doc_key IS NOT NULL THEN c.keywords ELSE i.keywords END AS keywords
FROM index_docs i FULL OUTER JOIN c ON i.doc_key = c.doc_key"""


UPSERT_SEARCH_DOCS_SQL = _upsert_sql("true")

SYNC_SEARCH_INDEX_SQL = _upsert_sql(
    "updated_at > TIMESTAMP '2025-05-12 12:00:00' - INTERVAL 10 MINUTE")

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"

PAGE_FETCH_STATS_SQL = f"""
SELECT lower(nullif(regexp_extract(url, '{_HOST}', 1), '')) AS host, status, count(*) AS fetches,
       count(DISTINCT url) AS urls, count(*) FILTER (WHERE html IS NULL) AS empty
FROM article_pages GROUP BY 1, 2"""

APPEND_DAILY_SQL = f"""
SELECT id, '/realtime/news_' || strftime(write_date, '%Y-%m-%d') || '.json' AS file_name, title,
       strftime(write_date, {_LANDING_TS}) AS write_date, category, content, keywords, url
FROM article_store"""

SCAN_DAY_SQL = _day_file_records("2025-05-14")

KEYWORD_COUNTS_SQL = f"""
SELECT keyword, count(*) AS count FROM (SELECT unnest(keywords) AS keyword FROM ({_day_file_records('2025-05-14')}))
WHERE keyword IS NOT NULL GROUP BY keyword"""

DAILY_REPORT_SQL = f"""
WITH r AS ({_day_file_records('2025-05-14')}),
kw AS (SELECT keyword, count(*) AS count FROM (SELECT unnest(keywords) AS keyword FROM r)
       WHERE keyword IS NOT NULL GROUP BY keyword ORDER BY count DESC, keyword LIMIT 10)
SELECT '2025-05-14' AS day, 'total' AS section, CAST(NULL AS VARCHAR) AS label, count(*) AS count FROM r
UNION ALL SELECT '2025-05-14', 'keyword', keyword, count FROM kw
UNION ALL SELECT '2025-05-14', 'category', category, count(*) FROM r GROUP BY category
UNION ALL SELECT '2025-05-14', 'hour', substring(write_date, 12, 2), count(*) FROM r GROUP BY 3"""

SCAN_LANDING_SQL = f"""
SELECT file_name, {_record_cols('line')} FROM landing_lines
WHERE file_name LIKE '/realtime/%' AND file_name LIKE '%.json' AND NOT {_blank('line')}"""

LANDING_CATEGORY_STATS_SQL = f"""
SELECT category, count(*) AS count FROM (
  SELECT {_record_cols('line')} FROM landing_lines WHERE file_name LIKE '/realtime/%' AND NOT {_blank('line')})
GROUP BY category"""

CATEGORY_KEYWORD_TOP_SQL = f"""
WITH r AS (SELECT {_record_cols('line')} FROM landing_lines
           WHERE file_name LIKE '/realtime/%' AND NOT {_blank('line')} AND {_is_object('line')}),
c AS (SELECT category, keyword, count(*) AS count FROM (SELECT category, unnest(keywords) AS keyword FROM r)
      WHERE keyword IS NOT NULL GROUP BY category, keyword)
SELECT category, CAST(rank AS INTEGER) AS rank, keyword, count FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY count DESC, keyword) AS rank FROM c)
WHERE rank <= 5"""

KEYWORD_TREND_SQL = f"""
SELECT day, keyword, count(*) AS count FROM (
  SELECT day, unnest(keywords) AS keyword FROM ({_day_records(('realtime', 'news_archive'), False)}))
WHERE keyword IS NOT NULL GROUP BY day, keyword"""

MERGE_ARCHIVE_SQL = f"""
SELECT day, title, write_date, category, content, keywords, url
FROM ({_day_records(('realtime', 'news_archive'), False)})"""

ARCHIVE_DAY_SQL = f"""
SELECT title, write_date, category, content, keywords, url
FROM ({_day_records(('realtime', 'news_archive'), False)}) WHERE day = DATE '2025-05-05'"""

DAY_HOUR_COUNTS_SQL = f"""
SELECT day, substring(write_date, 12, 2) AS hour, count(*) AS count
FROM ({_day_records(('realtime',), True)}) GROUP BY 1, 2"""

_GUARDED_LINE = f"(CASE WHEN {_is_object('line')} THEN line END)"

HOUR_OF_SQL = f"""
SELECT file_name, {_str_field(_GUARDED_LINE, 'write_date')} AS write_date,
       substring({_str_field(_GUARDED_LINE, 'write_date')}, 12, 2) AS hour
FROM landing_lines WHERE {_is_object('line')}"""

MIGRATE_LANDING_FILES_SQL = f"""
SELECT CASE WHEN file_name LIKE '/incoming/realtime/%' THEN 'realtime' ELSE 'archive' END AS zone, file_name,
       title, write_date, category, content, keywords, url FROM (
  SELECT file_name, {_record_cols('t')} FROM (
    SELECT file_name, {_strip('line')} AS t FROM landing_lines
    WHERE regexp_matches(file_name, '^/incoming/(realtime|news_archive)/[^/]*\\.json$'))
  WHERE t <> '' AND {_is_object('t')})"""

_REQ_FILTER = """(r.category IS NULL OR a.category = r.category)
  AND (r.date_from IS NULL OR CAST(a.write_date AS DATE) >= r.date_from)
  AND (r.date_to IS NULL OR CAST(a.write_date AS DATE) <= r.date_to)"""

CLOSE_LAKE_DAYS_SQL = f"""
WITH waiting AS (
  SELECT regexp_extract(file_name, '{_HOUR_FILE}', 1) AS folder,
         strptime(regexp_extract(file_name, '{_HOUR_FILE}', 2), '%Y%m%d') AS day, line
  FROM landing_lines WHERE regexp_matches(file_name, '{_HOUR_FILE}')),
lines AS (
  SELECT regexp_extract(file_name, '{_DAY_FILE}', 1) AS folder,
         CAST(regexp_extract(file_name, '{_DAY_FILE}', 2) AS DATE) AS day, line
  FROM landing_lines WHERE regexp_matches(file_name, '{_DAY_FILE}')
  UNION ALL SELECT folder, CAST(day AS DATE), line FROM waiting),
records AS (SELECT folder, day, {_unwrapped('line', "'/' || folder || '/'")} AS j FROM lines WHERE NOT {_blank('line')})
SELECT CASE WHEN folder = 'news_archive' OR day < DATE '2025-05-21' THEN 'archive' ELSE 'realtime' END AS zone, day,
       count(*) AS records, count(DISTINCT {_str_field('j', 'url')}) AS urls
FROM records WHERE {_is_object('j')} GROUP BY 1, 2"""

SEARCH_ARTICLES_SQL = f"""
WITH d AS (SELECT id, category, write_date,
                  regexp_extract_all(lower(concat_ws(' ', coalesce(title, ''), coalesce(content, ''))), '{_TERM}') AS t
           FROM article_store),
st AS (SELECT count(*) AS n, avg(len(t)) AS avgdl FROM d),
p AS (SELECT id, term, count(*) AS tf FROM (SELECT id, unnest(t) AS term FROM d) GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), '{_TERM}')) AS term
      FROM search_requests WHERE query_text IS NOT NULL),
s AS (SELECT q.request_id, p.id,
             sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
                 / (p.tf + 1.2 * (0.25 + 0.75 * len(d.t) / st.avgdl))) AS score
      FROM q JOIN p USING (term) JOIN df USING (term) JOIN d ON d.id = p.id CROSS JOIN st
      GROUP BY 1, 2),
f AS (SELECT s.request_id, s.id, s.score, r.k FROM s JOIN search_requests r USING (request_id)
      JOIN article_store a ON a.id = s.id WHERE s.score > 0 AND {_REQ_FILTER})
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id) AS rank FROM f)
WHERE rank <= k"""

KEYWORD_PARTIAL_SEARCH_SQL = f"""
WITH r AS (SELECT request_id, category, date_from, date_to,
                  list_distinct(list_filter(string_split_regex(lower(query_text), '{_WS}+'), lambda w: length(w) >= 2)) AS words
           FROM search_requests WHERE query_text IS NOT NULL),
rw AS (SELECT request_id, unnest(words) AS w FROM r),
a AS (SELECT id, category, write_date, list_transform(keywords, lambda k: lower(k)) AS kws
      FROM article_store WHERE keywords IS NOT NULL),
hit AS (SELECT rw.request_id, a.id, count(DISTINCT rw.w) AS n
        FROM rw JOIN a ON len(list_filter(a.kws, lambda k: contains(k, rw.w))) > 0 GROUP BY 1, 2)
SELECT hit.request_id, hit.id FROM hit JOIN r USING (request_id) JOIN a USING (id)
WHERE len(r.words) > 0 AND hit.n = len(r.words) AND {_REQ_FILTER}"""

SIMILAR_ARTICLES_SQL = f"""
WITH v AS (SELECT id, category, write_date, CAST(embedding AS DOUBLE[]) AS e FROM article_store
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
p AS (SELECT r.request_id, r.like_article_id, r.category, r.date_from, r.date_to, r.k, v.e AS pe
      FROM search_requests r JOIN v ON v.id = r.like_article_id),
s AS (SELECT r.request_id, r.k, a.id,
             list_dot_product(a.e, r.pe) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(r.pe, r.pe)))
               AS similarity
      FROM p r JOIN v a ON a.id <> r.like_article_id AND {_REQ_FILTER})
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, id) AS rank FROM s)
WHERE rank <= k"""

SEARCH_CLICK_FEEDBACK_SQL = f"""
WITH shown AS (
  SELECT view_id, request_id, article_id, position, CAST(count(opened_at) > 0 AS INT) AS opened
  FROM result_log GROUP BY ALL),
rates AS (SELECT position, avg(opened) AS rate FROM shown GROUP BY position),
queries AS (
  SELECT request_id, trim(regexp_replace(lower(query_text), '{_WS}+', ' ', 'g')) AS query FROM search_requests)
SELECT query, article_id, count(*) AS shown, sum(opened) AS opened, sum(rate) AS expected,
       sum(opened) / nullif(sum(rate), 0) AS lift
FROM shown JOIN rates USING (position) JOIN queries USING (request_id)
WHERE query <> '' GROUP BY query, article_id
"""

INDEX_SYNC_LAG_SQL = """
WITH runs AS (SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS n FROM sync_runs WHERE finished_at IS NOT NULL),
changed AS (
  SELECT id, updated_at, (SELECT min(n) FROM runs WHERE updated_at <= started_at
                          AND updated_at > started_at - INTERVAL 10 MINUTE) AS covering,
         (SELECT min(n) FROM runs WHERE started_at >= updated_at) AS following
  FROM article_store),
waits AS (SELECT r.n, epoch(r.finished_at - c.updated_at) AS wait FROM changed c JOIN runs r ON r.n = c.covering),
served AS (SELECT n, count(*) AS articles, avg(wait) AS mean, max(wait) AS longest FROM waits GROUP BY n),
missed AS (SELECT following AS n, count(*) AS missed FROM changed WHERE covering IS NULL GROUP BY following)
SELECT run_id, started_at, coalesce(articles, 0) AS articles, mean AS avg_wait_seconds, longest AS max_wait_seconds,
       coalesce(missed, 0) AS missed
FROM runs LEFT JOIN served USING (n) LEFT JOIN missed USING (n)
"""

ORACLE_SQL: dict[str, str] = {
    "search_click_feedback": SEARCH_CLICK_FEEDBACK_SQL,
    "index_sync_lag": INDEX_SYNC_LAG_SQL,
    "scan_articles": SCAN_ARTICLES_SQL,
    "list_articles": LIST_ARTICLES_SQL,
    "changed_since": CHANGED_SINCE_SQL,
    "format_dates": FORMAT_DATES_SQL,
    "search_documents": SEARCH_DOCUMENTS_SQL,
    "reindex_all": REINDEX_ALL_SQL,
    "stored_category_counts": STORED_CATEGORY_COUNTS_SQL,
    "writer_activity": WRITER_ACTIVITY_SQL,
    "store_constraint_audit": STORE_CONSTRAINT_AUDIT_SQL,
    "drop_short_paragraphs": DROP_SHORT_PARAGRAPHS_SQL,
    "drop_boilerplate": DROP_BOILERPLATE_SQL,
    "assemble_body": ASSEMBLE_BODY_SQL,
    "split_keywords": SPLIT_KEYWORDS_SQL,
    "keyword_ngrams": KEYWORD_NGRAMS_SQL,
    "build_postings": BUILD_POSTINGS_SQL,
    "keyword_cooccurrence": KEYWORD_COOCCURRENCE_SQL,
    "related_by_keywords": RELATED_BY_KEYWORDS_SQL,
    "index_consistency_check": INDEX_CONSISTENCY_CHECK_SQL,
    "upsert_search_docs": UPSERT_SEARCH_DOCS_SQL,
    "sync_search_index": SYNC_SEARCH_INDEX_SQL,
    "page_fetch_stats": PAGE_FETCH_STATS_SQL,
    "append_daily": APPEND_DAILY_SQL,
    "scan_day": SCAN_DAY_SQL,
    "keyword_counts": KEYWORD_COUNTS_SQL,
    "daily_report": DAILY_REPORT_SQL,
    "scan_landing": SCAN_LANDING_SQL,
    "landing_category_stats": LANDING_CATEGORY_STATS_SQL,
    "category_keyword_top": CATEGORY_KEYWORD_TOP_SQL,
    "keyword_trend": KEYWORD_TREND_SQL,
    "merge_archive": MERGE_ARCHIVE_SQL,
    "archive_day": ARCHIVE_DAY_SQL,
    "close_lake_days": CLOSE_LAKE_DAYS_SQL,
    "day_hour_counts": DAY_HOUR_COUNTS_SQL,
    "hour_of": HOUR_OF_SQL,
    "migrate_landing_files": MIGRATE_LANDING_FILES_SQL,
    "search_articles": SEARCH_ARTICLES_SQL,
    "keyword_partial_search": KEYWORD_PARTIAL_SEARCH_SQL,
    "similar_articles": SIMILAR_ARTICLES_SQL,
}

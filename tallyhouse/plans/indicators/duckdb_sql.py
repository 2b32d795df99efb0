"""DuckDB reference SQL for the collection queries. Each constant is named after the query it is compared with."""

_VALID_CODE = r"""coalesce(regexp_matches(indicator_code, '[^\s\pZ]') AND indicator_code NOT LIKE '%?', false)"""
_TOP_COUNT = r"""CASE WHEN coalesce(top_spec, '') = '' THEN 0
    WHEN regexp_full_match(top_spec, '[+-]?\d+') AND abs(TRY_CAST(top_spec AS INT)) BETWEEN 1 AND 100
    THEN TRY_CAST(top_spec AS INT) END"""
_VALID_SORT_SPEC = """(coalesce(sort_spec, '') = '' OR list_bool_and(list_transform(
    string_split(sort_spec, ','), lambda token: regexp_full_match(token, '[+-]?(id|creation_time|indicator)'))))"""
_ISO_TIMESTAMP = "strftime(called_at, '%Y-%m-%dT%H:%M:%SZ')"


def with_call_log_ctes(query: str) -> str:
    """Prefix a query with the common table expressions that parse the call log."""
    return rf"""
    WITH calls AS (SELECT DISTINCT * FROM indicator_calls),
    responses AS (
        SELECT *, CASE WHEN json_valid(response) THEN json_extract(response, '$[1][*]') END AS list
        FROM calls WHERE verb = 'import'),
    records AS (
        SELECT call_id, (place - 1)::INT AS pos, record ->> '$.indicator.value' AS indicator_value,
               record ->> '$.country.value' AS country, record ->> 'date' AS period,
               (record ->> 'value')::DOUBLE AS value
        FROM (SELECT call_id, unnest(list) AS record, generate_subscripts(list, 1) AS place FROM responses)),
    kept AS (
        SELECT call_id, pos, country, TRY_CAST(regexp_extract(period, '^\d{{4}}') AS INT) AS year, value
        FROM records WHERE value <> 0 AND year BETWEEN 2012 AND 2017),
    successes AS (
        SELECT call_id, called_at, indicator_code, list[1] ->> '$.indicator.value' AS indicator_value
        FROM responses WHERE {_VALID_CODE} AND len(list) > 0),
    collections AS (
        SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS id, {_ISO_TIMESTAMP} AS creation_time
        FROM (SELECT DISTINCT ON (indicator_code) * FROM successes ORDER BY indicator_code, called_at, call_id)),
    entries AS (SELECT * EXCLUDE (call_id, called_at) FROM collections JOIN kept USING (call_id)),
    changes AS (
        SELECT *, verb <> lag(verb, 1, 'delete') OVER (PARTITION BY indicator_code ORDER BY called_at, call_id)
                  AS effective
        FROM calls WHERE verb = 'delete' OR call_id IN (SELECT call_id FROM successes))
    SELECT * FROM ({query})"""


IMPORT_STATUSES = with_call_log_ctes(f"""
    SELECT r.call_id, r.indicator_code,
           CASE WHEN NOT valid THEN 'invalid' WHEN id IS NULL THEN 'not_found'
                WHEN c.call_id = r.call_id THEN 'created' ELSE 'exists' END AS status,
           id, '/collections/' || id AS uri, creation_time
    FROM (SELECT *, {_VALID_CODE} AS valid FROM responses) r
    LEFT JOIN collections c ON c.indicator_code = r.indicator_code AND len(list) > 0""")

STORED_ENTRIES = with_call_log_ctes(
    "SELECT indicator_code, indicator_value, pos, country, year, value FROM entries"
)

COLLECTION_LISTING = with_call_log_ctes("""
    SELECT row_number() OVER (ORDER BY creation_time DESC, indicator_code, id) AS position,
           '/collections/' || id AS uri, id, creation_time, indicator_code AS indicator
    FROM collections""")

FETCHED_DOCUMENTS = with_call_log_ctes("""
    SELECT id, indicator_code AS indicator, indicator_value, creation_time,
           count(pos) OVER (PARTITION BY id ORDER BY pos)::INT AS entry_no, country, year, value
    FROM collections LEFT JOIN kept USING (call_id)
    WHERE indicator_code IN (SELECT indicator_code FROM calls WHERE verb = 'get')""")

DELETE_STATUSES = with_call_log_ctes("""
    SELECT d.call_id, d.indicator_code, if(id IS NULL, 'not_found', 'deleted') AS status, id,
           (SELECT count(*) FROM entries e WHERE e.id = c.id) AS entries_removed
    FROM (SELECT *, row_number() OVER (PARTITION BY indicator_code ORDER BY called_at, call_id) AS nth
          FROM calls WHERE verb = 'delete') d
    LEFT JOIN collections c ON c.indicator_code = d.indicator_code AND nth = 1""")

VALUE_ANSWERS = with_call_log_ctes(
    """
    SELECT call_id, id, indicator_code AS indicator, country, year, arg_min(value, pos) AS value
    FROM calls JOIN entries USING (indicator_code, country) WHERE verb = 'value' AND year = obs_year GROUP BY ALL"""
)

RANK_ANSWERS = with_call_log_ctes(f"""
    SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY -sign(n) * value, pos)::INT AS position,
           indicator_code AS indicator, indicator_value, entries.country, value
    FROM (SELECT *, {_TOP_COUNT} AS n FROM calls WHERE verb = 'rank') JOIN entries USING (indicator_code)
    WHERE year = obs_year QUALIFY n = 0 OR position <= abs(n)""")

REPLAYED_STATUSES = with_call_log_ctes(
    f"""
    WITH created AS (
        SELECT call_id AS creator, row_number() OVER (ORDER BY called_at, call_id) AS id
        FROM changes WHERE effective AND verb = 'import'),
    stepped AS (
        SELECT calls.*, effective, last_value(if(effective, call_id, NULL) IGNORE NULLS) OVER (
                   PARTITION BY calls.indicator_code ORDER BY calls.called_at, call_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_change
        FROM calls LEFT JOIN changes USING (call_id)),
    answered AS (
        SELECT call_id, verb, id, CASE verb
            WHEN 'import' THEN CASE WHEN NOT {_VALID_CODE} THEN 400 WHEN effective IS NULL THEN 404
                                    WHEN effective THEN 201 ELSE 200 END
            WHEN 'list' THEN if({_VALID_SORT_SPEC}, 200, 400)
            WHEN 'value' THEN if(EXISTS (
                FROM kept k WHERE k.call_id = creator AND k.year = obs_year AND k.country = s.country), 200, 404)
            WHEN 'rank' THEN CASE WHEN NOT EXISTS (FROM kept k WHERE k.call_id = creator AND k.year = obs_year) THEN 404
                                  WHEN {_TOP_COUNT} IS NULL THEN 400 ELSE 200 END
            ELSE if(verb IN ('get', 'delete') AND id IS NOT NULL, 200, 404) END AS status
        FROM stepped s LEFT JOIN created ON creator = if(effective AND verb = 'import', call_id, last_change))
    SELECT call_id, verb, status, if(status < 300 AND verb <> 'list', id, NULL) AS id FROM answered"""
)

REFUSED_CALLS = with_call_log_ctes(
    f"""
    SELECT call_id, verb, 'indicator_code' AS argument, indicator_code AS given
    FROM calls WHERE verb = 'import' AND NOT {_VALID_CODE}
    UNION ALL SELECT call_id, verb, 'top_spec', top_spec FROM calls WHERE verb = 'rank' AND {_TOP_COUNT} IS NULL
    UNION ALL SELECT call_id, verb, 'sort_spec', sort_spec FROM calls WHERE verb = 'list' AND NOT {_VALID_SORT_SPEC}"""
)

YEAR_TABLE = with_call_log_ctes(f"""
    SELECT indicator_code, country,
           {", ".join(f"arg_min(value, pos) FILTER (year = {year}) AS y{year}" for year in range(2012, 2018))},
           count(DISTINCT year)::INT AS n_years
    FROM entries WHERE country IS NOT NULL GROUP BY ALL""")

YEARLY_EXTREMES = with_call_log_ctes(
    " UNION ALL ".join(
        f"""SELECT indicator_code, year, '{side}' AS side, pos, country, value, count(*) OVER same_year AS n_entries
            FROM entries WINDOW same_year AS (PARTITION BY indicator_code, year)
            QUALIFY value = {agg_func}(value) OVER same_year"""
        for side, agg_func in (("top", "max"), ("bottom", "min"))
    )
)

PENDING_REVISIONS = with_call_log_ctes("""
    WITH cells AS (
        SELECT call_id, country, year, arg_min(value, pos) AS value FROM kept WHERE country IS NOT NULL GROUP BY ALL),
    newest AS (
        SELECT DISTINCT ON (indicator_code) * FROM successes ORDER BY indicator_code, called_at DESC, call_id DESC)
    SELECT indicator_code, country, year, old.value AS stored_value, new.value AS latest_value,
           CASE WHEN old.value IS NULL THEN 'added' WHEN new.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change
    FROM (FROM collections JOIN cells USING (call_id)) old
    FULL JOIN (FROM newest JOIN cells USING (call_id)) new USING (indicator_code, country, year)
    WHERE old.value IS DISTINCT FROM new.value""")

FILLED_RECORDS = with_call_log_ctes("SELECT * FROM records WHERE value <> 0")

PERIOD_YEARS = with_call_log_ctes(r"""
    SELECT period, count(*) AS n_records, TRY_CAST(regexp_extract(period, '^\d{4}') AS INT) AS year,
           (year::VARCHAR)[3:] AS short_year
    FROM records GROUP BY period""")

CALL_TIMES = f"SELECT call_id, {_ISO_TIMESTAMP} AS stamp FROM indicator_calls"

LATEST_CALLS = """
    SELECT call_id, called_at, verb, indicator_code FROM indicator_calls
    ORDER BY called_at DESC, call_id DESC LIMIT 100"""

FIRST_LOGGED_IMPORTS = with_call_log_ctes(
    """
    SELECT indicator_code, g.call_id, min(i.call_id) AS import_id, arg_min(i.called_at, i.call_id) AS called_at
    FROM calls g JOIN calls i USING (indicator_code) WHERE g.verb = 'get' AND i.verb = 'import' GROUP BY ALL"""
)

NUMBERED_CODES = """
    SELECT row_number() OVER (ORDER BY min(call_id)) AS id, indicator_code, min(call_id) AS first_call
    FROM indicator_calls WHERE indicator_code IS NOT NULL GROUP BY indicator_code"""

PAGED_ENTRIES = rf"""
    WITH parsed AS (
        SELECT *, if(json_valid(response), response, NULL) AS body FROM indicator_pages WHERE {_VALID_CODE}),
    usable AS (
        SELECT *, TRY_CAST(body ->> '$[0].page' AS BIGINT) AS page, TRY_CAST(body ->> '$[0].pages' AS BIGINT) AS pages,
               json_extract(body, '$[1][*]') AS list
        FROM parsed
        WHERE json_type(body, '$[0].page') LIKE '%BIGINT' AND json_type(body, '$[0].pages') LIKE '%BIGINT'),
    counted AS (
        SELECT * FROM usable WHERE len(list) > 0
        QUALIFY row_number() OVER (PARTITION BY fetch_id, indicator_code, page ORDER BY fetched_at, landing_id) = 1),
    complete AS (
        SELECT fetch_id, indicator_code FROM counted GROUP BY ALL
        HAVING list_sort(list(page)) = range(1, count(*) + 1) AND list(DISTINCT pages) = [count(*)]),
    created AS (
        SELECT row_number() OVER (ORDER BY fetched_at, landing_id) AS id, indicator_code,
               list[1] ->> '$.indicator.value' AS indicator_value, fetch_id
        FROM (SELECT * FROM counted JOIN complete USING (fetch_id, indicator_code) WHERE page = 1
              QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY fetched_at, landing_id) = 1)),
    records AS (
        SELECT created.*, page::INT AS page, unnest(list) AS record, generate_subscripts(list, 1) AS place
        FROM created JOIN counted USING (fetch_id, indicator_code))
    SELECT * EXCLUDE (record, place), (row_number() OVER (PARTITION BY id ORDER BY page, place) - 1)::INT AS pos,
           record ->> '$.country.value' AS country,
           TRY_CAST(regexp_extract(record ->> 'date', '^\d{{4}}') AS INT) AS year, (record ->> 'value')::DOUBLE AS value
    FROM records QUALIFY value <> 0 AND year BETWEEN 2012 AND 2017"""


def build_store_answers_sql(requests_sql: str) -> str:
    """Build SQL for the store's responses to ``requests_sql`` after a replay. That query may reference ``created``."""
    return with_call_log_ctes(f"""
    WITH created AS (
        SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS id, {_ISO_TIMESTAMP} AS creation_time
        FROM successes SEMI JOIN (FROM changes WHERE effective) USING (call_id)),
    live AS (
        SELECT id, call_id AS creator, indicator_code AS indicator, indicator_value, creation_time FROM created c
        WHERE NOT EXISTS (FROM calls d WHERE verb = 'delete' AND d.indicator_code = c.indicator_code
                          AND (d.called_at, d.call_id) > (c.called_at, c.call_id))),
    stored AS (SELECT * EXCLUDE (call_id) FROM live JOIN kept ON call_id = creator),
    asked AS (
        SELECT *, {_TOP_COUNT} AS n, CASE verb
            WHEN 'list' THEN if({_VALID_SORT_SPEC}, 200, 400)
            WHEN 'get' THEN if(id IN (SELECT id FROM live), 200, 404)
            WHEN 'value' THEN if(EXISTS (
                FROM stored s WHERE s.id = r.id AND year = obs_year AND s.country = r.country), 200, 404)
            ELSE CASE WHEN NOT EXISTS (FROM stored s WHERE s.id = r.id AND year = obs_year) THEN 404
                      WHEN {_TOP_COUNT} IS NULL THEN 400 ELSE 200 END END AS status
        FROM ({requests_sql}) r),
    ranks AS (
        SELECT *, MAP {{'id': id, 'indicator': rank() OVER (ORDER BY indicator),
                       'creation_time': rank() OVER (ORDER BY creation_time)}} AS by_key FROM live),
    items AS (
        SELECT call_id, ranks.* EXCLUDE (by_key), row_number() OVER (PARTITION BY call_id ORDER BY [
            by_key[ltrim(token, '+-')] * if(token[1] = '-', -1, 1) FOR token IN string_split(sort_spec, ',')],
            ranks.id) AS position
        FROM asked, ranks WHERE verb = 'list' AND status = 200
        UNION ALL BY NAME
        SELECT call_id, s.*, row_number() OVER (
            PARTITION BY call_id ORDER BY if(verb = 'rank', -sign(n) * value, 0), pos) AS position
        FROM asked a JOIN stored s USING (id)
        WHERE status = 200 AND (verb = 'get' OR year = obs_year AND (verb = 'rank' OR s.country = a.country))
        QUALIFY CASE verb WHEN 'value' THEN position = 1 WHEN 'rank' THEN n = 0 OR position <= abs(n) ELSE true END)
    SELECT call_id, verb, status, coalesce(position, 0) AS position, items.id, indicator, indicator_value,
           creation_time, items.country, year, value
    FROM asked LEFT JOIN items USING (call_id)""")

"""DuckDB reference SQL for the film queries. Each constant is named after the query that the tests compare it with."""


def _records(list_col: str) -> str:
    """Build SQL that parses a list column into JSON objects, or null. Python literals are converted token by token."""
    escapes = r"""list_transform(regexp_extract_all(token[2:-2], '(?s)\\x..|\\U........|\\.|.'), lambda piece: CASE
        WHEN piece = '"' THEN '\"'
        WHEN piece = '\''' THEN ''''
        WHEN piece[:2] = '\x' THEN '\u00' || piece[3:]
        WHEN piece[:2] = '\U' THEN chr(('0x' || piece[3:])::INT)
        ELSE piece END)"""
    tokens = rf"""list_transform(
        regexp_extract_all({list_col}, '(?s)''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|\w+|.'), lambda token: CASE
        WHEN token = 'None' THEN 'null'
        WHEN token IN ('True', 'False') THEN lower(token)
        WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN concat('"', array_to_string({escapes}, ''), '"')
        ELSE token END)"""
    return f"""list_transform([array_to_string({tokens}, '')], lambda text:
        CASE WHEN json_valid(text) AND trim(text)[1] = '[' THEN json_extract(text, '$[*]') END)[1]"""


def _extract_field_sql(list_col: str, field: str) -> str:
    return f"list_transform({_records(list_col)}, lambda record: json_extract_string(record, '{field}'))"


def _concat_field_sql(list_col: str, field: str) -> str:
    return f"""list_transform([{_extract_field_sql(list_col, field)}], lambda names:
        CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(list_sort(names), ','), '') END)[1]"""


_PARSED_RELEASE_DATE = r"""CASE
    WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') THEN try_strptime(release_date, '%Y-%m-%d')
    WHEN regexp_full_match(release_date, '\d\d?/\d\d?/\d{4}')
        THEN coalesce(try_strptime(release_date, '%m/%d/%Y'), try_strptime(release_date, '%d/%m/%Y')) END::DATE"""

_SCALED_POPULARITY_EXPR = """(popularity - min(popularity) OVER ())
    / nullif(max(popularity) OVER () - min(popularity) OVER (), 0) * 100"""

CREDITED_MOVIES = "SELECT * FROM credits JOIN movies USING (movie_id)"

_FILMS = f"""(
    SELECT movie_id, (revenue - budget) / budget AS success_impact, * EXCLUDE (movie_id, overview)
    FROM ({CREDITED_MOVIES}) WHERE budget IS DISTINCT FROM 0)"""

PREPARED_FILMS = f"SELECT * REPLACE (trunc({_SCALED_POPULARITY_EXPR})::SMALLINT AS popularity) FROM {_FILMS}"

BUCKETED_FILMS = PREPARED_FILMS

FINISHED_FILMS = f"""
    SELECT * REPLACE (
        {_concat_field_sql("cast_list", "character")} AS cast_list, strftime({_PARSED_RELEASE_DATE}, '%d/%m/%Y') AS release_date)
    FROM ({PREPARED_FILMS})"""

CLEAN_CASTS = f"SELECT movie_id, title, {_concat_field_sql('cast_list', 'character')} AS cast_list FROM {_FILMS}"

_TOKENS = f"(SELECT movie_id, title, unnest(string_split(cast_list, ',')) AS token FROM ({CLEAN_CASTS}))"

LARGEST_CASTS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, title)::INT AS position, title, count(*) AS n_characters
    FROM {_TOKENS} WHERE title IS NOT NULL GROUP BY title QUALIFY position <= 10"""

TOP_CHARACTER_TOKENS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INT AS position, token,
           count(*) AS n_occurrences, count(DISTINCT movie_id) AS n_movies
    FROM {_TOKENS} GROUP BY token QUALIFY position <= 10"""

FILMS_BY_RELEASE = f"""
    SELECT rank() OVER (ORDER BY released DESC NULLS LAST) AS release_rank, movie_id, title,
           strftime(released, '%d/%m/%Y') AS release_date
    FROM (SELECT movie_id, title, {_PARSED_RELEASE_DATE} AS released FROM {_FILMS})"""

MEASURE_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count({name}) AS n_values,
               min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean_value
        FROM (SELECT budget, success_impact, {_SCALED_POPULARITY_EXPR} AS popularity FROM {_FILMS})"""
    for name in ("budget", "success_impact", "popularity")
)

GENRE_SHARE = f"""
    SELECT row_number() OVER (ORDER BY genre)::INT AS position, genre, count(*) AS n_films,
           ((2000 * count(*) // sum(count(*)) OVER () + 1) // 2 * 0.1)::DECIMAL(4, 1) AS share_pct
    FROM (SELECT unnest({_extract_field_sql("genres", "name")}) AS genre FROM {_FILMS}) WHERE genre IS NOT NULL GROUP BY genre"""

COUNTRY_COUNTS = f"""
    SELECT row_number() OVER (ORDER BY country)::INT AS position, country, count(*) AS n_films
    FROM (SELECT unnest({_extract_field_sql("production_countries", "name")}) AS country FROM {_FILMS})
    WHERE country IS NOT NULL GROUP BY country"""

LANGUAGE_SERIES = f"""
    SELECT original_language AS language, movie_id, vote_average, success_impact,
           count(*) OVER (PARTITION BY original_language) AS series_size
    FROM {_FILMS} WHERE original_language IS NOT NULL"""

SPOKEN_SERIES = f"""
    SELECT language, movie_id, vote_average, success_impact, count(*) OVER (PARTITION BY language) AS series_size
    FROM (SELECT *, {_extract_field_sql("spoken_languages", "name")}[1] AS language FROM {_FILMS}) WHERE language IS NOT NULL"""

GENRE_YEAR_LEADERS = f"""
    WITH entries AS (
        SELECT unnest({_extract_field_sql("genres", "name")}) AS genre, year({_PARSED_RELEASE_DATE})::INT AS year, movie_id, success_impact
        FROM {_FILMS}),
    best AS (
        SELECT genre, year, movie_id, max(success_impact) AS success_impact FROM entries
        WHERE genre IS NOT NULL AND year IS NOT NULL AND success_impact IS NOT NULL GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY genre, year) AS n_movies FROM best
    QUALIFY success_impact = max(success_impact) OVER (PARTITION BY genre, year)"""

CAST_RECORDS = f"""
    WITH decoded AS (SELECT movie_id, {_records("cast_list")} AS records FROM credits)
    SELECT movie_id, (place - 1)::INT AS pos, record ->> 'character' AS character_name,
           (record ->> 'id')::BIGINT AS performer_id, record ->> 'name' AS performer_name,
           (record ->> 'credited')::BOOLEAN AS credited, record ->> 'photo' AS photo
    FROM (SELECT movie_id, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM decoded)"""

LIST_CELL_HEALTH = " UNION ALL ".join(
    f"""SELECT '{table}.{name}' AS column_path, count(*) FILTER (cell IS NULL) AS n_null,
               count(cell) FILTER (size IS NULL) AS n_unreadable, count(*) FILTER (size = 0) AS n_empty,
               count(*) FILTER (size > 0) AS n_filled, coalesce(sum(size), 0)::BIGINT AS n_records
        FROM (SELECT {name} AS cell, len({_records(name)}) AS size FROM {table})"""
    for table, col_names in {
        "movies": (
            "genres",
            "production_companies",
            "production_countries",
            "spoken_languages",
        ),
        "credits": ("cast_list", "crew_list"),
    }.items()
    for name in col_names
)

TITLE_AND_DATE_MATCHES = " UNION ALL ".join(
    f"""SELECT {null_safe} AS null_safe, a.title, a.release_date, a.movie_id, a.budget, b.vote_count
        FROM movies a JOIN movies b ON a.title {equals} b.title AND a.release_date {equals} b.release_date"""
    for null_safe, equals in (("false", "="), ("true", "IS NOT DISTINCT FROM"))
)

ANALYSIS_COLUMNS = "SELECT * EXCLUDE (overview) FROM movies"

KEYED_BY_TITLE = "SELECT title, movie_id, release_date FROM movies"

BUDGETED_MOVIES = (
    "SELECT movie_id, title, budget FROM movies WHERE budget IS DISTINCT FROM 0"
)

RETURNS_ON_BUDGET = """
    SELECT (revenue - budget) / nullif(budget, 0) AS success_impact, movie_id, budget, revenue FROM movies"""

SCALED_POPULARITY = (
    f"SELECT movie_id, {_SCALED_POPULARITY_EXPR} AS popularity FROM movies"
)

WHOLE_POPULARITY = (
    "SELECT movie_id, TRY_CAST(trunc(popularity) AS SMALLINT) AS popularity FROM movies"
)

IDS_WITHOUT_MOVIE = "SELECT movie_id FROM credits EXCEPT SELECT movie_id FROM movies"

LANGUAGE_COUNTS = """
    SELECT original_language, count(*) AS count FROM movies WHERE original_language IS NOT NULL GROUP BY ALL"""

LANGUAGE_SHARES = f"""
    SELECT *, ((2000 * count // sum(count) OVER () + 1) // 2 * 0.1)::DECIMAL(4, 1) AS share_pct
    FROM ({LANGUAGE_COUNTS})"""

RUNTIME_SERIES = """
    SELECT original_language, movie_id, runtime, vote_average,
           count(*) OVER (PARTITION BY original_language) AS series_size
    FROM movies WHERE original_language IS NOT NULL"""

MOVIES_BY_REVENUE = "SELECT movie_id, title, revenue FROM movies ORDER BY revenue DESC NULLS LAST, movie_id"

SORTED_MOVIES = """
    SELECT row_number() OVER (ORDER BY vote_count DESC NULLS LAST, title NULLS LAST, movie_id) AS position,
           movie_id, title, vote_count
    FROM movies"""

RUNTIME_EXTREMES = "SELECT movie_id, runtime FROM movies ORDER BY runtime NULLS LAST, movie_id LIMIT 25"

BUSIEST_COMPANIES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, company)::INT AS position, company, count(*) AS count
    FROM (SELECT unnest({_extract_field_sql("production_companies", "name")}) AS company FROM movies)
    WHERE company IS NOT NULL GROUP BY company QUALIFY position <= 10"""

CREW_RECORDS = f"""
    SELECT movie_id, (record ->> 'id')::BIGINT AS id, record ->> 'name' AS name, record ->> 'dept' AS dept,
           record ->> 'job' AS job
    FROM (SELECT movie_id, unnest({_records("crew_list")}) AS record FROM credits)"""

COMPANY_LISTS = f"SELECT movie_id, {_concat_field_sql('production_companies', 'name')} AS companies FROM movies"

TITLE_WORDS = "SELECT movie_id, unnest(coalesce(string_split(title, ' '), [NULL])) AS word FROM movies"

LEAD_COUNTRIES = f"SELECT movie_id, {_extract_field_sql('production_countries', 'name')}[1] AS country FROM movies"

RELEASE_DATES = f"""
    SELECT movie_id, release_date, {_PARSED_RELEASE_DATE} AS released, strftime(released, '%d/%m/%Y') AS printed FROM movies"""

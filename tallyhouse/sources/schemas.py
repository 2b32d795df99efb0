"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StructField, StructType

TABLE_SCHEMAS = {
    "movies": """
        movie_id bigint, title string, popularity double, budget double, revenue double, genres string,
        original_language string, production_companies string, production_countries string, release_date string,
        runtime double, spoken_languages string, vote_average double, vote_count bigint, overview string""",
    "credits": "movie_id bigint, cast_list string, crew_list string",
    "indicator_calls": """
        call_id bigint, called_at timestamp_ntz, verb string, indicator_code string, obs_year int, country string,
        top_spec string, sort_spec string, response string""",
    "indicator_pages": """
        landing_id bigint, fetch_id bigint, fetched_at timestamp_ntz, indicator_code string, response string""",
    "people": """
        person_id bigint, campus_no bigint, given_name string, family_name string, full_name string, email string,
        gender string, birthday date, origin string, is_student boolean, stype string, is_staff boolean,
        supervisor_id bigint,
        affiliations array<struct<
            unit_code: string, role_name: string, is_primary: boolean, start_date: date, end_date: date>>""",
    "orgunits": "unit_code string, unit_type string, unit_name string, long_name string, owners array<string>",
    "semesters": """
        semester_id bigint, acad_year int, term string, semester_name string, start_date date, end_date date""",
    "programs": """
        program_id bigint, program_code string, program_name string, uoc int, offered_by string, career string""",
    "subjects": """
        subject_id bigint, subject_code string, subject_name string, uoc int, offered_by string, career string,
        syllabus string, prereq_text string, equivalent_group bigint, replaces_id bigint""",
    "courses": """
        course_id bigint, subject_id bigint, semester_id bigint, homepage string,
        classes array<struct<
            room_no: string, room_name: string, room_type: string, capacity: int, day_of_week: int,
            start_hour: int, end_hour: int, start_date: date, end_date: date, repeats: int>>""",
    "course_staff": "course_id bigint, staff_id bigint, role_name string",
    "course_enrolments": """
        entry_id bigint, student_id bigint, course_id bigint, mark int, grade string, stueval int,
        recorded_at timestamp_ntz""",
    "program_enrolments": """
        enrolment_id bigint, student_id bigint, semester_id bigint, program_id bigint, advisor_id bigint,
        streams array<struct<stream_code: string, stream_name: string>>,
        variations array<struct<subject_code: string, vtype: string, int_equiv: string, ext_equiv: string>>,
        notes string""",
    "academic_groups": """
        group_id bigint, group_name string, kind string, logic string, defined_by string, negated boolean,
        parent_id bigint, definition string""",
    "group_members": "group_id bigint, subject_id bigint, program_id bigint, stream_code string",
}

# Maps each array column to its parent table. Flat files store these columns as separate child tables.
CHILD_TABLES = {
    "classes": "courses",
    "affiliations": "people",
    "streams": "program_enrolments",
    "variations": "program_enrolments",
    "owners": "orgunits",
}


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def flat_schema(table: str) -> StructType:
    """Return a table's schema without array columns, which flat files can't store.

    For a child table, return the parent's key followed by the fields of the array element.
    """
    schema = as_struct(TABLE_SCHEMAS[CHILD_TABLES.get(table, table)])
    if table not in CHILD_TABLES:
        return StructType(
            [field for field in schema if not isinstance(field.dataType, ArrayType)]
        )
    element_type = schema[table].dataType.elementType
    child_fields = (
        element_type
        if isinstance(element_type, StructType)
        else [StructField(table.removesuffix("s"), element_type)]
    )
    return StructType([schema[0], *child_fields])

"""DuckDB reference SQL for the university queries. Each constant is named after the query it validates."""


def with_marks_ctes(query: str) -> str:
    """Wrap a query with the CTEs that deduplicate and validate the enrolment feed."""
    grades = "AF AS CR DF DN EC FL FN GP HD LE NA NC NF PC PE PS PT RC RD RS SS SY UF WA WC WD WJ XE A B C D E"
    return f"""
    WITH latest AS (
        SELECT student_id, course_id, entry_id, mark, grade, stueval, recorded_at FROM course_enrolments
        QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY recorded_at DESC, entry_id DESC) = 1),
    marks AS (SELECT student_id, course_id, if(mark BETWEEN 0 AND 100, mark, NULL) AS mark FROM latest),
    marked AS (SELECT * FROM marks WHERE mark IS NOT NULL),
    judged AS (
        SELECT DISTINCT *, CASE
            WHEN mark NOT BETWEEN 0 AND 100 THEN 'bad_mark'
            WHEN NOT list_contains(string_split('{grades}', ' '), grade) THEN 'bad_grade'
            WHEN stueval NOT BETWEEN 1 AND 6 THEN 'bad_stueval'
            WHEN student_id NOT IN (SELECT person_id FROM people WHERE is_student) THEN 'unknown_student'
            WHEN course_id NOT IN (SELECT course_id FROM courses) THEN 'unknown_course'
            ELSE 'accepted' END AS outcome
        FROM course_enrolments)
    SELECT * FROM ({query})"""


def rounded_ratio_sql(numerator: str, denominator: str, precision: int = 4) -> str:
    """Build SQL for a ratio of integers, rounded half up to two decimals without floating-point arithmetic."""
    hundredths = f"sign({numerator}) * ((200 * abs({numerator}) // nullif({denominator}, 0) + 1) // 2)"
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL({precision}, 2)"


_OFFERINGS = "(SELECT * FROM courses JOIN subjects USING (subject_id) JOIN semesters USING (semester_id))"
_COURSES_WITH_SEMESTER = "(SELECT * FROM courses JOIN semesters USING (semester_id))"
_ENROLMENTS_WITH_STUDENT_TYPE = "(SELECT e.*, stype FROM program_enrolments e LEFT JOIN people ON person_id = student_id)"
_PASS_COUNT = "count(*) FILTER (mark >= 50)"
_PASS_RATE = rounded_ratio_sql(_PASS_COUNT, "count(mark)")
_MEAN_MARK = rounded_ratio_sql("sum(mark)", "count(mark)", precision=5)
_STANDING = f"""CASE WHEN {_PASS_COUNT} = 0 AND count(*) >= 2 THEN 'Probation'
    WHEN 100 * {_PASS_COUNT} // count(*) > 50 THEN 'Good' ELSE 'Referral' END"""
_REQUIREMENTS = """(
    SELECT DISTINCT * FROM (
        SELECT subject_id, subject_code, unnest(regexp_extract_all(prereq_text, '[A-Za-z0-9]+')) AS required_code
        FROM subjects)
    WHERE regexp_full_match(required_code, '[A-Z]{4}[0-9]{4}'))"""
_BOOKED_HOURS = """(
    WITH days AS (
        SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT course_id, unnest(classes, max_depth := 2) FROM courses)
        WHERE room_no IS NOT NULL AND start_hour BETWEEN 8 AND 22 AND end_hour <= 23)
    SELECT course_id, room_no, day, unnest(range(start_hour, end_hour)) AS hour
    FROM days WHERE dayofweek(day) = day_of_week AND (day - start_date) // 7 % greatest(repeats, 1) = 0)"""

ROOMS_USED = f"""
    SELECT DISTINCT room_no, room_name
    FROM (SELECT unnest(classes, max_depth := 2) FROM {_OFFERINGS}
          WHERE subject_code = 'INFX9310' AND acad_year = 2013 AND term = 'S1')
    WHERE room_type = 'Laboratory' AND room_no IS NOT NULL"""

TEACHERS_OF = """
    SELECT campus_no, full_name AS name FROM people SEMI JOIN (
        SELECT staff_id FROM people JOIN course_enrolments ON student_id = person_id JOIN course_staff USING (course_id)
        WHERE is_student AND full_name = 'Oriel Quenthavy') ON staff_id = person_id"""

CO_ENROLLED = f"""
    SELECT DISTINCT campus_no, full_name AS name
    FROM people JOIN course_enrolments ON student_id = person_id JOIN {_OFFERINGS} USING (course_id)
    WHERE stype = 'intl' GROUP BY person_id, campus_no, full_name, semester_id
    HAVING list_has_all(list(subject_code), ['INFX9310', 'INFX9020'])"""

COHORT_PROGRAMS = f"""
    SELECT DISTINCT program_code AS code, program_name AS name FROM programs JOIN {_ENROLMENTS_WITH_STUDENT_TYPE} USING (program_id)
    GROUP BY program_id, program_code, program_name
    HAVING 100 * count(DISTINCT student_id) FILTER (stype = 'intl') // count(DISTINCT student_id) BETWEEN 30 AND 70"""

BEST_MINIMUM = with_marks_ctes(f"""
    SELECT subject_code AS code, subject_name AS name, semester_name AS semester FROM {_OFFERINGS} SEMI JOIN (
        SELECT course_id FROM marked GROUP BY course_id HAVING count(*) > 20
        QUALIFY rank() OVER (ORDER BY min(mark) DESC) = 1) USING (course_id)""")

HEADCOUNTS = f"""
    SELECT count(DISTINCT student_id)
               FILTER (stype = 'local' AND 'Chemistry' IN [s.stream_name FOR s IN streams]) AS num1,
           count(DISTINCT student_id) FILTER (stype = 'intl' AND long_name = 'Faculty of Engineering') AS num2,
           count(DISTINCT student_id) FILTER (program_code = '3978') AS num3
    FROM {_ENROLMENTS_WITH_STUDENT_TYPE} JOIN semesters USING (semester_id)
    LEFT JOIN programs USING (program_id) LEFT JOIN orgunits ON unit_code = offered_by
    WHERE acad_year = 2010 AND term = 'S1'"""

ROLE_HOLDERS = """
    SELECT full_name AS name, long_name AS school, email, role.start_date AS starting,
           count(DISTINCT subject_id) AS num_subjects
    FROM (SELECT *, unnest(affiliations) AS role FROM people) JOIN orgunits ON unit_code = role.unit_code
    JOIN course_staff ON staff_id = person_id JOIN courses USING (course_id) JOIN subjects USING (subject_id)
    WHERE role.role_name = 'Dean' AND role.is_primary AND unit_type = 'Faculty'
    GROUP BY person_id, full_name, long_name, email, starting"""

POPULAR_SUBJECTS = """
    SELECT concat_ws(' ', subject_code, subject_name) AS subject FROM subjects JOIN courses USING (subject_id)
    JOIN (SELECT course_id, count(DISTINCT student_id) AS size FROM course_enrolments GROUP BY ALL) USING (course_id)
    GROUP BY subject_id, subject HAVING count(*) FILTER (size >= 20) >= 20"""

PEAK_YEARS = f"""
    SELECT acad_year AS year, count(DISTINCT student_id) AS num, long_name AS unit
    FROM {_ENROLMENTS_WITH_STUDENT_TYPE} JOIN semesters USING (semester_id) JOIN programs USING (program_id)
    JOIN orgunits ON unit_code = offered_by WHERE stype = 'intl' GROUP BY unit_code, long_name, acad_year
    QUALIFY rank() OVER (PARTITION BY unit_code ORDER BY num DESC) = 1"""

TOP_STUDENTS = with_marks_ctes(
    f"""
    SELECT campus_no, full_name AS name, avg_mark FROM people JOIN (
        SELECT student_id, {_MEAN_MARK} AS avg_mark FROM marked JOIN {_COURSES_WITH_SEMESTER} USING (course_id)
        WHERE acad_year = 2011 AND term = 'S1' GROUP BY student_id HAVING count(*) >= 3
        QUALIFY rank() OVER (ORDER BY avg_mark DESC) <= 10) ON student_id = person_id"""
)

INTAKE_STANDING = with_marks_ctes(f"""
    SELECT campus_no, full_name AS name, {_STANDING} AS academic_standing
    FROM marked JOIN {_COURSES_WITH_SEMESTER} USING (course_id) JOIN people ON student_id = person_id
    WHERE acad_year = 2011 AND term = 'S1' AND starts_with(campus_no::VARCHAR, '313')
    GROUP BY person_id, campus_no, full_name""")

PASS_RATES = with_marks_ctes(
    f"""
    WITH family AS (SELECT * FROM {_OFFERINGS} WHERE starts_with(subject_code, 'INFX90') AND term IN ('S1', 'S2')),
    regular AS (
        SELECT subject_code FROM family GROUP BY subject_code
        HAVING count(DISTINCT (acad_year, term)) FILTER (acad_year BETWEEN 2003 AND 2012) = (
            SELECT count(DISTINCT (acad_year, term)) FROM semesters
            WHERE acad_year BETWEEN 2003 AND 2012 AND term IN ('S1', 'S2')))
    SELECT subject_code AS code, subject_name AS name, (acad_year::VARCHAR)[3:] AS year,
           max(rate) FILTER (term = 'S1') AS s1_ps_rate, max(rate) FILTER (term = 'S2') AS s2_ps_rate
    FROM family JOIN regular USING (subject_code)
    JOIN (SELECT course_id, {_PASS_RATE} AS rate FROM marked GROUP BY course_id) USING (course_id) GROUP BY ALL"""
)


def report_views() -> dict[str, tuple[str, int]]:
    """Map each standard view name to its SQL and column count."""
    reports = [
        (ROOMS_USED, 2),
        (TEACHERS_OF, 2),
        (CO_ENROLLED, 2),
        (COHORT_PROGRAMS, 2),
        (BEST_MINIMUM, 3),
        (HEADCOUNTS, 3),
        (ROLE_HOLDERS, 5),
        (POPULAR_SUBJECTS, 1),
        (PEAK_YEARS, 3),
        (TOP_STUDENTS, 3),
        (INTAKE_STANDING, 3),
        (PASS_RATES, 5),
    ]
    return {f"q{number}": report for number, report in enumerate(reports, start=1)}


REPORT_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, {n_columns} AS n_columns, count(*) AS n_rows, count(DISTINCT line) AS n_distinct
        FROM ({sql}) line"""
    for name, (sql, n_columns) in report_views().items()
)

LOAD_OUTCOMES = with_marks_ctes("""
    SELECT entry_id, student_id, course_id, CASE
        WHEN outcome <> 'accepted' THEN outcome
        WHEN row_number() OVER (
            PARTITION BY student_id, course_id, outcome ORDER BY recorded_at DESC, entry_id DESC) = 1 THEN 'loaded'
        ELSE 'superseded' END AS outcome
    FROM judged""")

MERGED_ENROLMENTS = with_marks_ctes("""
    SELECT * FROM latest JOIN (
        SELECT student_id, course_id, CASE WHEN max(recorded_at) < '2011-07-01' THEN 'kept'
            WHEN min(recorded_at) < '2011-07-01' THEN 'updated' ELSE 'inserted' END AS merge_action
        FROM course_enrolments GROUP BY ALL) USING (student_id, course_id)""")

HONOURS_LISTS = with_marks_ctes(f"""
    SELECT semester_id, student_id, count(*) AS n_marks, {_MEAN_MARK} AS avg_mark,
           rank() OVER (PARTITION BY semester_id ORDER BY avg_mark DESC)::INT AS place
    FROM marked JOIN {_COURSES_WITH_SEMESTER} USING (course_id)
    GROUP BY semester_id, student_id HAVING n_marks >= 3 QUALIFY place <= 10""")

STANDING_HISTORY = with_marks_ctes(
    f"""
    SELECT student_id, semester_id, count(*) AS attempts, {_PASS_COUNT} AS passes, {_STANDING} AS standing,
           lag(standing) OVER (PARTITION BY student_id ORDER BY start_date, semester_id) AS previous_standing
    FROM marked JOIN {_COURSES_WITH_SEMESTER} USING (course_id) GROUP BY student_id, semester_id, start_date"""
)

WEIGHTED_AVERAGE_MARKS = with_marks_ctes(f"""
    SELECT enrolment_id,
           sum(mark * uoc) FILTER (m.semester_id = e.semester_id)
               / sum(uoc) FILTER (m.semester_id = e.semester_id) AS wam,
           sum(mark * uoc) / sum(uoc) AS wam_to_date, coalesce(sum(uoc), 0)::BIGINT AS uoc_to_date
    FROM program_enrolments e LEFT JOIN semesters s USING (semester_id)
    LEFT JOIN (SELECT * FROM marked JOIN {_OFFERINGS} USING (course_id) WHERE uoc > 0) m
        ON m.student_id = e.student_id AND m.start_date <= s.start_date
    GROUP BY enrolment_id""")

PASS_RATES_BY_TERM = with_marks_ctes(f"""
    SELECT subject_code AS code, acad_year AS year, sum(attempts)::BIGINT AS attempts, sum(passes)::BIGINT AS passes,
           max(rate) FILTER (term = 'X1') AS x1_rate, max(rate) FILTER (term = 'S1') AS s1_rate,
           max(rate) FILTER (term = 'X2') AS x2_rate, max(rate) FILTER (term = 'S2') AS s2_rate
    FROM (SELECT course_id, count(*) AS attempts, {_PASS_COUNT} AS passes, {_PASS_RATE} AS rate FROM marked GROUP BY 1)
    JOIN {_OFFERINGS} USING (course_id) WHERE acad_year IS NOT NULL GROUP BY ALL""")

PREREQUISITE_COVERAGE = with_marks_ctes(f"""
    WITH taken AS (SELECT * FROM marks JOIN {_OFFERINGS} USING (course_id)),
    unmet AS (
        SELECT DISTINCT student_id, course_id, subject_id FROM taken t JOIN {_REQUIREMENTS} USING (subject_id)
        WHERE NOT EXISTS (FROM taken p WHERE p.student_id = t.student_id AND p.subject_code = required_code
                                         AND p.mark >= 50 AND p.start_date < t.start_date))
    SELECT subject_id, (SELECT count(*) FROM {_REQUIREMENTS} r WHERE r.subject_id = s.subject_id)::INT AS n_required,
           (SELECT count(*) FROM taken t WHERE t.subject_id = s.subject_id) AS n_enrolments,
           (SELECT count(*) FROM taken t ANTI JOIN unmet USING (student_id, course_id)
            WHERE t.subject_id = s.subject_id) AS n_covered
    FROM subjects s""")

_CREDIT = with_marks_ctes("""
    WITH passed AS (
        SELECT student_id, subject_code, max(uoc) AS uoc FROM marks JOIN courses USING (course_id)
        JOIN subjects USING (subject_id) WHERE mark >= 50 AND uoc > 0 GROUP BY ALL),
    granted AS (
        SELECT student_id, program_id, subject_code, max(uoc) AS uoc
        FROM (SELECT student_id, program_id, unnest(variations, max_depth := 2) FROM program_enrolments)
        JOIN subjects USING (subject_code) ANTI JOIN passed USING (student_id, subject_code)
        WHERE vtype = 'advstanding' AND uoc > 0 GROUP BY ALL)
    SELECT DISTINCT student_id, program_id, uoc AS uoc_required,
           (SELECT coalesce(sum(uoc), 0) FROM passed p WHERE p.student_id = e.student_id)::BIGINT AS uoc_passed,
           (SELECT coalesce(sum(uoc), 0) FROM granted g
            WHERE g.student_id = e.student_id AND g.program_id = e.program_id)::BIGINT AS uoc_granted
    FROM program_enrolments e JOIN programs USING (program_id)""")

DEGREE_PROGRESS = f"""
    SELECT *, if(uoc_required < 0, NULL, uoc_passed + uoc_granted >= uoc_required) AS complete FROM ({_CREDIT})"""

TRANSCRIPTS = with_marks_ctes(f"""
    SELECT student_id,
           to_json(list({{'starts': start_date, 'code': subject_code, 'mark': mark, 'grade': grade}}
                        ORDER BY start_date, subject_code, mark NULLS FIRST, grade NULLS FIRST))::VARCHAR AS transcript,
           count(*) AS n_entries, sum(mark)::BIGINT AS mark_sum
    FROM latest JOIN {_OFFERINGS} USING (course_id) GROUP BY student_id""")

LAPSED_STUDENTS = """
    WITH attended AS (
        SELECT student_id, program_id, acad_year AS year FROM program_enrolments JOIN semesters USING (semester_id))
    SELECT * FROM attended WHERE year + 1 IN (SELECT acad_year FROM semesters)
    EXCEPT SELECT student_id, program_id, year - 1 FROM attended"""

COURSES_WITHOUT_PROGRAM = with_marks_ctes(
    """
    SELECT student_id, semester_id, count(*) AS n_courses, sum(uoc)::BIGINT AS uoc
    FROM marks JOIN courses USING (course_id) JOIN subjects USING (subject_id)
    ANTI JOIN program_enrolments USING (student_id, semester_id) WHERE uoc > 0 GROUP BY ALL"""
)

PROGRAM_MIX_BY_YEAR = f"""
    SELECT program_id, acad_year AS year, count(DISTINCT student_id) AS n_students,
           count(DISTINCT student_id) FILTER (stype = 'local') AS n_local,
           count(DISTINCT student_id) FILTER (stype = 'intl') AS n_intl,
           (100 * n_intl // nullif(n_students, 0))::INT AS intl_pct
    FROM (SELECT program_id, unnest((SELECT list(semester_id) FROM semesters)) AS semester_id FROM programs)
    JOIN semesters USING (semester_id) LEFT JOIN {_ENROLMENTS_WITH_STUDENT_TYPE} USING (program_id, semester_id)
    WHERE acad_year IS NOT NULL GROUP BY program_id, acad_year"""

SUBJECT_COMBINATIONS = """
    WITH taken AS (
        SELECT DISTINCT student_id, semester_id, subject_code
        FROM course_enrolments JOIN courses USING (course_id) JOIN subjects USING (subject_id))
    SELECT a.subject_code AS code_a, b.subject_code AS code_b, count(DISTINCT student_id) AS n_students,
           count(DISTINCT student_id) FILTER (stype = 'intl') AS n_intl
    FROM taken a JOIN taken b USING (student_id, semester_id) LEFT JOIN people ON person_id = student_id
    WHERE code_a < code_b GROUP BY ALL"""

TEACHING_LOAD = with_marks_ctes("""
    SELECT person_id AS staff_id, count(DISTINCT course_id) AS n_courses, count(DISTINCT subject_id) AS n_subjects,
           count(DISTINCT student_id) AS n_students, avg(stueval) FILTER (stueval BETWEEN 1 AND 6) AS mean_rating
    FROM people
    LEFT JOIN (SELECT DISTINCT staff_id, course_id, subject_id FROM course_staff JOIN courses USING (course_id)) duties
        ON duties.staff_id = person_id
    LEFT JOIN latest USING (course_id) WHERE is_staff GROUP BY person_id""")

ROOM_USAGE = f"""
    SELECT room_no, year(day)::INT AS year, sum(n)::BIGINT AS booked_hours, count(*) AS occupied_hours,
           count(*) FILTER (n > 1) AS double_booked_hours
    FROM (SELECT room_no, day, hour, count(*) AS n FROM {_BOOKED_HOURS} GROUP BY ALL) GROUP BY ALL"""

OVERFULL_COURSES = """
    SELECT course_id, count(DISTINCT student_id) AS n_students, max(capacity) AS seats
    FROM course_enrolments JOIN (SELECT course_id, unnest(classes, max_depth := 2) FROM courses) USING (course_id)
    WHERE capacity >= 0 GROUP BY course_id HAVING n_students > seats"""

ROOM_CLASHES = f"""
    WITH booked AS (SELECT DISTINCT * FROM {_BOOKED_HOURS})
    SELECT room_no, a.course_id AS course_a, b.course_id AS course_b, count(*) AS clash_hours, min(day) AS first_date
    FROM booked a JOIN booked b USING (room_no, day, hour) WHERE course_a < course_b GROUP BY ALL"""


def _walks(edges_sql: str) -> str:
    """Build a recursive CTE that follows ``parent`` from each node, one row per step, stopping before a node repeats."""
    return f"""(
        WITH RECURSIVE links AS ({edges_sql}), walk AS (
            SELECT node AS origin, node, parent, [node] AS path FROM links
            UNION ALL
            SELECT origin, up.node, up.parent, list_append(path, up.node)
            FROM walk JOIN links up ON up.node = walk.parent WHERE NOT list_contains(path, up.node))
        SELECT origin, node, parent, (len(path) - 1)::INT AS steps,
               NOT EXISTS (FROM links WHERE links.node = walk.parent) AS is_end
        FROM walk)"""


SUPERVISOR_CHAINS = f"""
    WITH walks AS {_walks("SELECT person_id AS node, supervisor_id AS parent FROM people WHERE is_staff")}
    SELECT person_id,
           CASE WHEN node IS NULL THEN 'loop' WHEN parent IS NULL THEN 'rooted' ELSE 'broken' END AS status,
           node AS top_id, steps AS depth, n_below
    FROM (SELECT node AS person_id, count(*) - 1 AS n_below FROM walks GROUP BY node)
    LEFT JOIN (SELECT * FROM walks WHERE is_end) ON origin = person_id"""

SUBJECT_LINEAGE = f"""
    SELECT origin AS subject_id, max(node) FILTER (is_end) AS origin_id, max(steps) FILTER (is_end) AS generation,
           count(course_id) AS n_courses
    FROM {_walks("SELECT subject_id AS node, replaces_id AS parent FROM subjects")}
    LEFT JOIN courses ON courses.subject_id = node GROUP BY origin"""

UNIT_ROLLUP = f"""
    WITH RECURSIVE scope AS (
        SELECT unit_code, unit_code AS member FROM orgunits
        UNION SELECT scope.unit_code, below.unit_code FROM scope JOIN orgunits below ON list_contains(owners, member))
    SELECT unit_code, count(DISTINCT member) AS n_units, count(DISTINCT program_id) AS n_programs,
           count(DISTINCT student_id) AS n_students, count(DISTINCT student_id) FILTER (stype = 'intl') AS n_intl
    FROM scope LEFT JOIN programs ON offered_by = member LEFT JOIN {_ENROLMENTS_WITH_STUDENT_TYPE} USING (program_id)
    GROUP BY unit_code"""

EQUIVALENCE_CLASSES = """
    WITH RECURSIVE edges AS (
        SELECT a.subject_id AS one, b.subject_id AS other FROM subjects a JOIN subjects b USING (equivalent_group)
        UNION SELECT a.subject_id, b.subject_id FROM subjects a JOIN subjects b ON a.replaces_id = b.subject_id
        UNION SELECT a.subject_id, b.subject_id FROM subjects a JOIN subjects b ON b.replaces_id = a.subject_id),
    reached AS (
        SELECT subject_id, subject_id AS member FROM subjects
        UNION SELECT subject_id, other FROM reached JOIN edges ON one = member),
    classed AS (SELECT subject_id, min(member) AS class_id, count(*) AS class_size FROM reached GROUP BY subject_id)
    SELECT * FROM classed JOIN (
        SELECT class_id, count(DISTINCT student_id) AS n_students
        FROM classed LEFT JOIN courses USING (subject_id) LEFT JOIN course_enrolments USING (course_id)
        GROUP BY class_id) USING (class_id)"""

PREREQUISITE_CLOSURE = f"""
    WITH RECURSIVE reached(code, required_code, hops) USING KEY (code, required_code) AS (
        SELECT DISTINCT subject_code, required_code, 1 FROM {_REQUIREMENTS}
        UNION ALL
        SELECT DISTINCT r.code, step.required_code, r.hops + 1
        FROM reached r JOIN {_REQUIREMENTS} step ON step.subject_code = r.required_code
        WHERE NOT EXISTS (
            FROM recurring.reached old WHERE old.code = r.code AND old.required_code = step.required_code))
    SELECT *, required_code IN (SELECT subject_code FROM subjects) AS known FROM reached"""

EXPORTED_SUBJECTS = "SELECT * FROM subjects"

EXPORTED_ROLES = "SELECT person_id, full_name, unnest(affiliations, max_depth := 2) FROM people WHERE is_staff"

ROOM_REGISTER = """
    SELECT DISTINCT room_no, room_type, capacity::BIGINT AS capacity, true AS bookable
    FROM (SELECT unnest(classes, max_depth := 2) FROM courses) WHERE room_no IS NOT NULL"""

CLASS_SIZES_BY_YEAR = f"""
    SELECT acad_year AS year, count(*) AS n_courses, max(size) AS largest FROM {_COURSES_WITH_SEMESTER}
    JOIN (SELECT course_id, count(DISTINCT student_id) AS size FROM course_enrolments GROUP BY ALL) USING (course_id)
    GROUP BY acad_year"""

STUDENT_ROLL = """
    SELECT person_id AS student_id, NULL::TIMESTAMP AS recorded_at, NULL::BIGINT AS entry_id
    FROM people WHERE is_student
    UNION ALL
    SELECT student_id, recorded_at, entry_id FROM course_enrolments
    WHERE student_id NOT IN (SELECT person_id FROM people WHERE is_student)
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY recorded_at, entry_id) = 1"""

FEED_WITHOUT_STAFF = """
    SELECT * FROM course_enrolments WHERE student_id NOT IN (SELECT person_id FROM people WHERE is_staff)"""

BORDERLINE_RESULTS = """
    SELECT * FROM course_enrolments WHERE mark BETWEEN 45 AND 49 OR (mark >= 50 AND grade IN ('FL', 'UF'))"""

SUBJECTS_WITH_ALTERNATIVES = """
    SELECT subject_id, subject_code, prereq_text FROM subjects WHERE contains(prereq_text, ' or ')"""

TEACHING_ROSTER = f"""
    SELECT subject_code AS code, semester_name AS semester, full_name, role_name
    FROM course_staff JOIN {_OFFERINGS} USING (course_id) JOIN people ON person_id = staff_id"""

STAFF_SUPERVISORS = """
    SELECT p.person_id, p.full_name, boss.full_name AS supervisor
    FROM people p LEFT JOIN people boss ON boss.person_id = p.supervisor_id WHERE p.is_staff"""

COURSES_PER_SUBJECT = """
    SELECT subject_id, subject_code, nullif(count(course_id), 0) AS n_courses
    FROM subjects LEFT JOIN courses USING (subject_id) GROUP BY ALL"""

HEADLINE_FIGURES = """
    SELECT (SELECT count(DISTINCT student_id) FROM course_enrolments) AS n_students,
           (SELECT count(DISTINCT staff_id) FROM course_staff) AS n_teachers,
           (SELECT count(DISTINCT program_id) FROM program_enrolments) AS n_programs"""

PEOPLE_WHO_TAUGHT = """
    SELECT person_id, full_name AS name FROM people WHERE person_id IN (SELECT staff_id FROM course_staff)"""

ACTIVE_PROGRAM_ENROLMENTS = """
    SELECT enrolment_id, student_id, semester_id FROM program_enrolments p WHERE EXISTS (
        FROM course_enrolments e JOIN courses c USING (course_id)
        WHERE e.student_id = p.student_id AND c.semester_id = p.semester_id)"""

UNSTAFFED_COURSES = """
    SELECT course_id, subject_id, semester_id FROM courses
    WHERE course_id NOT IN (SELECT course_id FROM course_staff)"""

HEAVY_SUBJECTS = (
    "SELECT subject_id, subject_code, uoc FROM subjects QUALIFY uoc > avg(uoc) OVER ()"
)

CONVENORS_WHO_TUTOR = """
    WITH duties AS (SELECT * FROM course_staff JOIN courses USING (course_id))
    SELECT DISTINCT staff_id FROM duties a JOIN duties b USING (staff_id, semester_id)
    WHERE a.role_name = 'Convenor' AND b.role_name = 'Tutor'"""

YEARLY_SUBJECT_CODES = f"""
    SELECT subject_code AS code FROM {_OFFERINGS} GROUP BY subject_code HAVING list_has_all(
        list(acad_year), (SELECT coalesce(list(acad_year), []) FROM semesters WHERE acad_year BETWEEN 2003 AND 2012))"""

PROGRAM_MEMBERSHIPS = "SELECT DISTINCT student_id, program_id FROM program_enrolments"

COURSE_MARK_RANGES = with_marks_ctes("""
    SELECT course_id, count(mark) AS n_marks, min(mark) AS lowest, max(mark) AS highest, avg(mark) AS mean
    FROM marks GROUP BY course_id""")

PROGRAM_SIZES = "SELECT program_id, count(DISTINCT student_id) AS n_students FROM program_enrolments GROUP BY ALL"

MUCH_AMENDED_ENROLMENTS = """
    SELECT student_id, course_id, count(DISTINCT entry_id) AS n_versions FROM course_enrolments
    GROUP BY ALL HAVING n_versions > 2"""

INTERNATIONAL_SHARE_BY_SEMESTER = f"""
    SELECT semester_id, count(DISTINCT student_id) AS n_members,
           count(DISTINCT student_id) FILTER (stype = 'intl') AS n_cohort,
           (100 * n_cohort // n_members)::INT AS cohort_pct
    FROM {_ENROLMENTS_WITH_STUDENT_TYPE} GROUP BY semester_id"""

STUDENT_PASS_RATES = with_marks_ctes(
    f"""
    SELECT student_id, count(*) AS attempts, {_PASS_COUNT} AS passes, {_PASS_RATE} AS rate FROM marked GROUP BY 1"""
)

TEAM_TAUGHT_SUBJECTS = """
    SELECT subject_id, count(*) AS n_children FROM courses c
    WHERE (SELECT count(DISTINCT staff_id) FROM course_staff s WHERE s.course_id = c.course_id) >= 2
    GROUP BY subject_id HAVING n_children >= 3"""

BEST_MARKS_BY_TERM = with_marks_ctes(f"""
    SELECT subject_id, max(mark) FILTER (term = 'X1') AS x1, max(mark) FILTER (term = 'S1') AS s1,
           max(mark) FILTER (term = 'X2') AS x2, max(mark) FILTER (term = 'S2') AS s2
    FROM marks JOIN {_COURSES_WITH_SEMESTER} USING (course_id) GROUP BY subject_id""")

COURSE_PRIZE_WINNERS = with_marks_ctes(
    "SELECT * FROM marks QUALIFY mark = max(mark) OVER (PARTITION BY course_id)"
)

HIGHEST_MARKS = with_marks_ctes("SELECT * FROM marks QUALIFY mark = max(mark) OVER ()")

BUSIEST_TEACHERS = """
    SELECT staff_id, count(DISTINCT course_id) AS n_courses, rank() OVER (ORDER BY n_courses DESC)::INT AS place
    FROM course_staff GROUP BY staff_id QUALIFY place <= 10"""

ADDRESS_LABELS = (
    "SELECT person_id, full_name || ' <' || email || '>' AS label FROM people"
)

MEAN_CREDIT_BY_UNIT = f"""
    SELECT offered_by, {rounded_ratio_sql("sum(uoc)", "count(uoc)", precision=12)} AS mean_uoc FROM subjects GROUP BY 1"""

MARKING_PROGRESS = with_marks_ctes(
    """
    SELECT course_id, (100 * count(mark) // count(*))::INT AS marked_pct FROM marks GROUP BY course_id"""
)

ENTRY_STATES = """
    SELECT entry_id, CASE
        WHEN grade IS NULL THEN 'enrolled' WHEN mark >= 50 THEN 'passed' WHEN mark < 50 THEN 'failed' END AS state
    FROM course_enrolments"""

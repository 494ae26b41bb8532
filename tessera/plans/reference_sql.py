"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant is a self-contained query over the raw tables, registered as
views under their table names.  The test suite runs them next to the Spark
jobs and compares the answers.  Report dates use ``current_date``.
"""

from __future__ import annotations

# --- census -----------------------------------------------------------------

CENSUS_PREVIEW = """
SELECT * FROM census
ORDER BY fnlwgt NULLS FIRST, age NULLS FIRST, workclass NULLS FIRST, education NULLS FIRST,
         education_num NULLS FIRST, marital_status NULLS FIRST, occupation NULLS FIRST,
         relationship NULLS FIRST, race NULLS FIRST, sex NULLS FIRST, capital_gain NULLS FIRST,
         capital_loss NULLS FIRST, hours_per_week NULLS FIRST, native_country NULLS FIRST,
         salary NULLS FIRST
LIMIT 5
"""
CENSUS_SEX_COUNTS = """
SELECT sex, count(*)::BIGINT AS people FROM census WHERE sex IS NOT NULL GROUP BY sex
"""
CENSUS_MALE_MEAN_AGE = """
SELECT avg(age)::DOUBLE AS mean_age FROM census WHERE sex = 'Male'
"""
CENSUS_US_SHARE = """
SELECT (count(*) FILTER (WHERE native_country = 'United-States'))::DOUBLE / nullif(count(*), 0) AS share
FROM census
"""
CENSUS_AGE_BY_SALARY = """
SELECT salary, avg(age)::DOUBLE AS mean_age, stddev_samp(age)::DOUBLE AS std_age
FROM census WHERE salary IS NOT NULL GROUP BY salary
"""
CENSUS_HIGH_EARNER_DEGREES = """
SELECT coalesce(bool_and(coalesce(education IN ('Bachelors', 'Prof-school', 'Assoc-acdm',
       'Assoc-voc', 'Masters', 'Doctorate'), false)), true) AS all_higher
FROM census WHERE salary = '>50K'
"""
CENSUS_AGE_BY_RACE_SEX = """
SELECT race, sex, count(age)::BIGINT AS n, avg(age)::DOUBLE AS mean, stddev_samp(age)::DOUBLE AS std,
       min(age) AS min, quantile_cont(age, 0.25)::DOUBLE AS p25, quantile_cont(age, 0.5)::DOUBLE AS p50,
       quantile_cont(age, 0.75)::DOUBLE AS p75, max(age) AS max
FROM census WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex
"""
CENSUS_API_MALE_MAX_AGE = """
SELECT max(age) AS max_age FROM census WHERE race = 'Asian-Pac-Islander' AND sex = 'Male'
"""
CENSUS_MARRIED_HIGH_EARNER_RATE = """
SELECT starts_with(marital_status, 'Married') AS married, count(*)::BIGINT AS people,
       (count(*) FILTER (WHERE salary = '>50K'))::DOUBLE / count(*) AS rate
FROM census WHERE sex = 'Male' AND marital_status IS NOT NULL GROUP BY 1
"""
CENSUS_MAX_HOURS_PROFILE = """
WITH m AS (SELECT max(hours_per_week) AS mh FROM census)
SELECT m.mh AS max_hours,
       CASE WHEN m.mh IS NULL THEN NULL ELSE (SELECT count(*) FROM census WHERE hours_per_week = m.mh) END::BIGINT AS workers,
       100.0 * (SELECT count(*) FILTER (WHERE salary = '>50K') FROM census WHERE hours_per_week = m.mh)::DOUBLE
             / nullif((SELECT count(*) FROM census WHERE hours_per_week = m.mh), 0) AS high_earner_pct
FROM m
"""
CENSUS_HOURS_BY_COUNTRY_SALARY = """
SELECT native_country, salary, avg(hours_per_week)::DOUBLE AS mean_hours
FROM census WHERE native_country IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2
"""
_AGE_GROUP = """CASE WHEN age BETWEEN 16 AND 35 THEN 'young' WHEN age BETWEEN 36 AND 70 THEN 'adult'
                WHEN age BETWEEN 71 AND 100 THEN 'retiree' END"""
CENSUS_AGE_GROUPS = f"""
SELECT *, {_AGE_GROUP} AS age_group FROM census
"""
CENSUS_HIGH_EARNERS_BY_AGE_GROUP = f"""
WITH g AS (SELECT {_AGE_GROUP} AS age_group, salary FROM census),
     labels(age_group) AS (VALUES ('young'), ('adult'), ('retiree'))
SELECT l.age_group, (SELECT count(*) FROM g WHERE g.age_group = l.age_group AND salary = '>50K')::BIGINT AS high_earners
FROM labels l
"""
CENSUS_TOP_AGE_GROUP_BY_RATE = f"""
WITH g AS (SELECT {_AGE_GROUP} AS age_group, salary FROM census),
     r AS (SELECT age_group, (count(*) FILTER (WHERE salary = '>50K'))::DOUBLE / count(*) AS rate,
                  CASE age_group WHEN 'young' THEN 0 WHEN 'adult' THEN 1 ELSE 2 END AS o
           FROM g WHERE age_group IS NOT NULL GROUP BY age_group)
SELECT age_group, rate FROM r ORDER BY rate DESC, o LIMIT 1
"""
CENSUS_OCCUPATION_SIZES = """
SELECT occupation, count(*)::BIGINT AS people FROM census WHERE occupation IS NOT NULL GROUP BY 1
"""
_PASSING_OCCUPATIONS = """
SELECT occupation FROM census WHERE occupation IS NOT NULL GROUP BY occupation
HAVING coalesce(avg(age) <= 40, false) AND coalesce(min(hours_per_week) > 5, false)
"""
CENSUS_OCCUPATION_FILTER = f"""
SELECT * FROM census WHERE occupation IN ({_PASSING_OCCUPATIONS})
"""
CENSUS_OCCUPATION_SIZES_AFTER_FILTER = f"""
SELECT occupation, count(*)::BIGINT AS people FROM census
WHERE occupation IN ({_PASSING_OCCUPATIONS}) GROUP BY 1
"""

# --- readings ---------------------------------------------------------------

# Whole percentiles 0..100 as a DuckDB list of fractions.
_GRID = "[" + ", ".join(f"{p / 100}" for p in range(101)) + "]"


def _grid_rows(sample: str, col: str) -> str:
    return f"""
WITH q AS (SELECT quantile_cont({col}, {_GRID}) AS v FROM {sample})
SELECT (generate_subscripts(v, 1) - 1)::INTEGER AS pct, unnest(v)::DOUBLE AS value FROM q WHERE v IS NOT NULL
"""


_READINGS = "(SELECT DISTINCT ON (series_id, pos) series_id, pos, value FROM readings)"
_SAMPLE = f"(SELECT value FROM {_READINGS} WHERE value IS NOT NULL AND NOT isnan(value))"
_VN = "CASE WHEN isnan(value) THEN NULL ELSE value END"

READINGS_MEAN_GAP = f"""
SELECT avg(value) AS mean, avg(value) - 60 AS gap FROM {_SAMPLE}
"""
READINGS_SORTED_VALUES = f"""
SELECT row_number() OVER (ORDER BY value)::BIGINT AS rank, value FROM {_SAMPLE}
"""
READINGS_MEDIAN = f"""
SELECT quantile_cont(value, 0.5)::DOUBLE AS median FROM {_SAMPLE}
"""
READINGS_PERCENTILE_GRID = _grid_rows(_SAMPLE, "value")
READINGS_FIRST_PERCENTILE_ABOVE = f"""
WITH g AS ({_grid_rows(_SAMPLE, "value")})
SELECT (min(pct) FILTER (WHERE value > 60))::INTEGER AS first_pct FROM g
"""
READINGS_PERCENT_ABOVE = f"""
SELECT 100.0 * (count(*) FILTER (WHERE value > 60))::DOUBLE / nullif(count(*), 0) AS pct_above FROM {_SAMPLE}
"""
READINGS_POPULATION_STD = f"""
SELECT stddev_pop(value) AS pop_std FROM {_SAMPLE}
"""
READINGS_SERIES_PROFILE = f"""
WITH d AS (SELECT series_id, {_VN} AS v FROM {_READINGS})
SELECT series_id, count(v)::BIGINT AS n, avg(v) AS mean, quantile_cont(v, 0.5)::DOUBLE AS median,
       stddev_pop(v) AS pop_std,
       100.0 * (count(*) FILTER (WHERE v > 60))::DOUBLE / nullif(count(v), 0) AS pct_above
FROM d GROUP BY series_id
"""
READINGS_NEGATE_BETWEEN = f"""
SELECT series_id, pos,
       CASE WHEN value IS NOT NULL AND NOT isnan(value) AND value > 3 AND value < 8 THEN -value ELSE value END AS value
FROM {_READINGS}
"""
READINGS_REPLACE_FIRST_MAX = f"""
WITH d AS (SELECT series_id, pos, value, {_VN} AS v FROM {_READINGS}),
     m AS (SELECT series_id, max(v) AS mv FROM d GROUP BY series_id),
     f AS (SELECT d.series_id, min(d.pos) AS fp FROM d JOIN m USING (series_id) WHERE d.v = m.mv GROUP BY d.series_id)
SELECT d.series_id, d.pos, CASE WHEN d.pos = f.fp THEN 0.0 ELSE d.value END AS value
FROM d LEFT JOIN f USING (series_id)
"""
READINGS_CARTESIAN_PAIRS = f"""
SELECT l.pos AS left_pos, r.pos AS right_pos, l.value AS x, r.value AS y
FROM (SELECT * FROM {_READINGS} WHERE series_id = 1) l
CROSS JOIN (SELECT * FROM {_READINGS} WHERE series_id = 2) r
"""
READINGS_ROWS_CONTAINING = f"""
SELECT series_id FROM {_READINGS} WHERE value IN (1, 2, 3) AND NOT isnan(value)
GROUP BY series_id HAVING count(DISTINCT value) = 3
"""
READINGS_NON_CONSTANT_SERIES = f"""
SELECT series_id, count(*)::BIGINT AS n_values FROM {_READINGS}
GROUP BY series_id HAVING min({_VN}) < max({_VN})
"""
READINGS_DISTINCT_SERIES = f"""
SELECT vals AS values, count(*)::BIGINT AS series
FROM (SELECT series_id, list(value ORDER BY pos) AS vals FROM {_READINGS} GROUP BY series_id)
GROUP BY vals
"""
READINGS_DIAGONAL_PRODUCT = f"""
WITH d AS (SELECT series_id, {_VN} AS v, row_number() OVER (PARTITION BY series_id ORDER BY pos) - 1 AS r
           FROM {_READINGS})
SELECT series_id, coalesce(product(v) FILTER (WHERE r < 9 AND r // 3 = r % 3 AND v IS NOT NULL AND v <> 0), 1.0)::DOUBLE AS product
FROM d GROUP BY series_id
"""
READINGS_SAME_MULTISET_GROUPS = f"""
WITH c AS (SELECT series_id, list({_VN} ORDER BY {_VN}) FILTER (WHERE {_VN} IS NOT NULL) AS ms
           FROM {_READINGS} GROUP BY series_id)
SELECT series_id, min(series_id) OVER (PARTITION BY ms) AS group_id FROM c
"""
READINGS_MAX_AFTER_ZERO = f"""
WITH d AS (SELECT series_id, {_VN} AS v, lag({_VN}) OVER (PARTITION BY series_id ORDER BY pos) AS prev
           FROM {_READINGS})
SELECT series_id, max(v) FILTER (WHERE prev = 0) AS max_after FROM d GROUP BY series_id
"""
READINGS_RUN_LENGTHS = f"""
WITH d AS (SELECT series_id, pos, value,
                  CASE WHEN row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS s
           FROM {_READINGS} WINDOW w AS (PARTITION BY series_id ORDER BY pos)),
     r AS (SELECT *, sum(s) OVER (PARTITION BY series_id ORDER BY pos) AS run FROM d)
SELECT series_id, run::BIGINT AS run, any_value(value) AS value, count(*)::BIGINT AS length
FROM r GROUP BY series_id, run
"""

# --- rentals ----------------------------------------------------------------

_RENTAL = "(SELECT DISTINCT ON (rental_id) * FROM rental)"
_MICROS = "(epoch_us(return_date) - epoch_us(rental_date))"
_HOURS = f"{_MICROS} / 3.6e9"

FILMS_PER_CATEGORY = """
SELECT c.name AS category_name, count(*)::BIGINT AS number_of_films
FROM film_category fc JOIN category c USING (category_id) GROUP BY c.category_id, c.name
"""
FILMS_NOT_IN_INVENTORY = """
SELECT title FROM film f WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""
CITY_CUSTOMER_ACTIVITY = """
SELECT any_value(address.city) AS city_name,
       (count(*) FILTER (WHERE active = 1))::BIGINT AS active_customers,
       (count(*) FILTER (WHERE active = 0))::BIGINT AS inactive_customers
FROM renter WHERE address IS NOT NULL AND address.city_id IS NOT NULL GROUP BY address.city_id
"""
RENTAL_DURATION_STATS = f"""
WITH h AS (SELECT {_HOURS} AS hours, {_MICROS} AS micros FROM {_RENTAL}
           WHERE rental_date IS NOT NULL AND return_date IS NOT NULL)
SELECT count(hours)::BIGINT AS rentals, sum(micros)::DOUBLE / count(hours) / 3.6e9 AS mean_hours, quantile_cont(hours, 0.5)::DOUBLE AS median_hours,
       stddev_pop(hours) AS std_hours,
       100.0 * (count(*) FILTER (WHERE hours > 72))::DOUBLE / nullif(count(hours), 0) AS pct_over_72
FROM h
"""
# --- dormitory ----------------------------------------------------------------

_DATE_OK = ("regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "AND try_strptime(birth_date, '%Y-%m-%d') IS NOT NULL")


# Unrolled rounds of the order-dependent part of the load.
_DORM_ROUNDS = 6


def _dorm_prefix(rounds: int = _DORM_ROUNDS) -> str:
    """CTEs for the stored tables after loading every record file in order.

    The order-dependent part (a student whose room is missing adds nothing if
    an earlier accepted file stored that student) is unrolled ``rounds``
    times, enough for the depth of dependent files in the tables.
    """
    steps = []
    for k in range(1, rounds + 1):
        steps.append(f"""
pairs{k} AS (SELECT r.src_file, r.id, coalesce(bool_or(p.status = 'accepted'), false) AS acc,
                    coalesce(bool_or(p.status = 'pending'), false) AS wt
             FROM risky r LEFT JOIN earlier e ON e.src_file = r.src_file AND e.id = r.id
                  LEFT JOIN st{k-1} p ON p.src_file = e.g GROUP BY r.src_file, r.id),
v{k} AS (SELECT src_file, bool_or(NOT acc AND NOT wt) AS fail, bool_or(NOT acc AND wt) AS hold
         FROM pairs{k} GROUP BY src_file),
st{k} AS (SELECT s.src_file, CASE WHEN s.status <> 'pending' THEN s.status WHEN v.fail THEN 'rejected'
                 WHEN v.hold THEN 'pending' ELSE 'accepted' END AS status
          FROM st{k-1} s LEFT JOIN v{k} v USING (src_file)),""")
    return f"""
WITH
rbad AS (SELECT DISTINCT src_file FROM rooms WHERE id IS NULL OR name IS NULL OR length(name) > 100),
rok AS (SELECT * FROM rooms WHERE src_file NOT IN (SELECT src_file FROM rbad)),
stored_rooms AS (SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_file, src_pos) AS rn
                                       FROM rok) WHERE rn = 1),
sbad AS (SELECT DISTINCT src_file FROM students
         WHERE id IS NULL OR name IS NULL OR length(name) > 100 OR birth_date IS NULL OR NOT ({_DATE_OK})
               OR gender IS NULL OR gender NOT IN ('M', 'F') OR room_id IS NULL),
sok AS (SELECT * FROM students WHERE src_file NOT IN (SELECT src_file FROM sbad)),
firsts AS (SELECT src_file, id, arg_min(room_id, src_pos) AS room_id FROM sok GROUP BY src_file, id),
risky AS (SELECT src_file, id FROM firsts WHERE room_id NOT IN (SELECT id FROM stored_rooms)),
earlier AS (SELECT r.src_file, r.id, m.src_file AS g FROM risky r
            JOIN (SELECT DISTINCT src_file, id FROM sok) m ON m.id = r.id AND m.src_file < r.src_file),
st0 AS (SELECT f.src_file, CASE WHEN f.src_file IN (SELECT src_file FROM sbad) THEN 'rejected'
                                WHEN f.src_file IN (SELECT src_file FROM risky) THEN 'pending'
                                ELSE 'accepted' END AS status
        FROM (SELECT DISTINCT src_file FROM students) f),{''.join(steps)}
stored_students AS (
  SELECT id, name, CAST(birth_date AS DATE) AS birth_date, gender, room_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_file, src_pos) AS rn
    FROM sok WHERE src_file IN (SELECT src_file FROM st{rounds} WHERE status = 'accepted')) WHERE rn = 1),
room_first AS (SELECT id, src_file FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_file, src_pos) AS rn
                                         FROM rok) WHERE rn = 1),
student_first AS (SELECT id, src_file FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_file, src_pos) AS rn
    FROM sok WHERE src_file IN (SELECT src_file FROM st{rounds} WHERE status = 'accepted')) WHERE rn = 1)
"""


_DORM = _dorm_prefix()

DORM_STORED_ROOMS = _DORM + "SELECT id, name FROM stored_rooms"
DORM_STORED_STUDENTS = _DORM + "SELECT * FROM stored_students"
DORM_STUDENTS_CONFORMED = f"""
SELECT src_file, src_pos, id, name,
       CASE WHEN {_DATE_OK} THEN CAST(birth_date AS DATE) END AS birth_date,
       CASE WHEN birth_date IS NULL THEN NULL ELSE coalesce({_DATE_OK}, false) END AS date_ok,
       gender, room_id
FROM students
"""
DORM_RECORD_VIOLATIONS = f"""
SELECT 'rooms' AS kind, src_file, src_pos, id, rule FROM (
  SELECT *, unnest([CASE WHEN id IS NULL THEN 'id_null' END, CASE WHEN name IS NULL THEN 'name_null' END,
                    CASE WHEN length(name) > 100 THEN 'name_too_long' END]) AS rule FROM rooms)
WHERE rule IS NOT NULL
UNION ALL
SELECT 'students', src_file, src_pos, id, rule FROM (
  SELECT *, unnest([CASE WHEN id IS NULL THEN 'id_null' END, CASE WHEN name IS NULL THEN 'name_null' END,
                    CASE WHEN length(name) > 100 THEN 'name_too_long' END,
                    CASE WHEN birth_date IS NULL THEN 'birth_date_null' END,
                    CASE WHEN birth_date IS NOT NULL AND NOT coalesce({_DATE_OK}, false) THEN 'birth_date_invalid' END,
                    CASE WHEN gender IS NULL THEN 'gender_null' END,
                    CASE WHEN gender IS NOT NULL AND gender NOT IN ('M', 'F') THEN 'gender_invalid' END,
                    CASE WHEN room_id IS NULL THEN 'room_id_null' END]) AS rule FROM students)
WHERE rule IS NOT NULL
"""
DORM_ORPHAN_STUDENTS = _DORM + """
SELECT src_file, src_pos, id, room_id FROM students
WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM stored_rooms)
"""

DORM_LOAD = _DORM + f"""
SELECT f.src_file, 'rooms' AS kind, count(*)::BIGINT AS rows_read,
       (SELECT count(*) FROM room_first r WHERE r.src_file = f.src_file)::BIGINT AS rows_added,
       f.src_file NOT IN (SELECT src_file FROM rbad) AS accepted
FROM rooms f GROUP BY f.src_file
UNION ALL
SELECT f.src_file, 'students', count(*)::BIGINT,
       (SELECT count(*) FROM student_first s WHERE s.src_file = f.src_file)::BIGINT,
       f.src_file IN (SELECT src_file FROM st{_DORM_ROUNDS} WHERE status = 'accepted')
FROM students f GROUP BY f.src_file
"""
READINGS_SUMMARY_REPORT = f"""
WITH g AS ({_grid_rows(_SAMPLE, "value")}),
     s AS (SELECT count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS pop_std,
                  100.0 * (count(*) FILTER (WHERE value > 60))::DOUBLE / nullif(count(*), 0) AS pct_above
           FROM {_SAMPLE})
SELECT n, mean, mean - 60 AS gap, (SELECT value FROM g WHERE pct = 50) AS median, pct_above,
       (SELECT min(pct) FROM g WHERE value > 60)::INTEGER AS first_pct_above, pop_std
FROM s
"""

EMBEDDING_PAIRWISE_DISTANCES = """
WITH p AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings)
SELECT x.vec_id AS x_id, y.vec_id AS y_id,
       CASE WHEN x.v IS NULL OR y.v IS NULL OR len(x.v) <> len(y.v)
                 OR list_count(x.v) <> len(x.v) OR list_count(y.v) <> len(y.v) THEN NULL
            ELSE sqrt(list_sum(list_transform(list_zip(x.v, y.v), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) END AS distance
FROM p x JOIN p y ON x.vec_id < y.vec_id
"""

QUERIES = {
    "census_preview": CENSUS_PREVIEW,
    "census_sex_counts": CENSUS_SEX_COUNTS,
    "census_male_mean_age": CENSUS_MALE_MEAN_AGE,
    "census_us_share": CENSUS_US_SHARE,
    "census_age_by_salary": CENSUS_AGE_BY_SALARY,
    "census_high_earner_degrees": CENSUS_HIGH_EARNER_DEGREES,
    "census_age_by_race_sex": CENSUS_AGE_BY_RACE_SEX,
    "census_api_male_max_age": CENSUS_API_MALE_MAX_AGE,
    "census_married_high_earner_rate": CENSUS_MARRIED_HIGH_EARNER_RATE,
    "census_max_hours_profile": CENSUS_MAX_HOURS_PROFILE,
    "census_hours_by_country_salary": CENSUS_HOURS_BY_COUNTRY_SALARY,
    "census_age_groups": CENSUS_AGE_GROUPS,
    "census_high_earners_by_age_group": CENSUS_HIGH_EARNERS_BY_AGE_GROUP,
    "census_top_age_group_by_rate": CENSUS_TOP_AGE_GROUP_BY_RATE,
    "census_occupation_sizes": CENSUS_OCCUPATION_SIZES,
    "census_occupation_filter": CENSUS_OCCUPATION_FILTER,
    "census_occupation_sizes_after_filter": CENSUS_OCCUPATION_SIZES_AFTER_FILTER,
    "readings_mean_gap": READINGS_MEAN_GAP,
    "readings_sorted_values": READINGS_SORTED_VALUES,
    "readings_median": READINGS_MEDIAN,
    "readings_percentile_grid": READINGS_PERCENTILE_GRID,
    "readings_first_percentile_above": READINGS_FIRST_PERCENTILE_ABOVE,
    "readings_percent_above": READINGS_PERCENT_ABOVE,
    "readings_population_std": READINGS_POPULATION_STD,
    "readings_series_profile": READINGS_SERIES_PROFILE,
    "readings_negate_between": READINGS_NEGATE_BETWEEN,
    "readings_replace_first_max": READINGS_REPLACE_FIRST_MAX,
    "readings_cartesian_pairs": READINGS_CARTESIAN_PAIRS,
    "readings_rows_containing": READINGS_ROWS_CONTAINING,
    "readings_non_constant_series": READINGS_NON_CONSTANT_SERIES,
    "readings_distinct_series": READINGS_DISTINCT_SERIES,
    "readings_diagonal_product": READINGS_DIAGONAL_PRODUCT,
    "readings_same_multiset_groups": READINGS_SAME_MULTISET_GROUPS,
    "readings_max_after_zero": READINGS_MAX_AFTER_ZERO,
    "readings_run_lengths": READINGS_RUN_LENGTHS,
    "films_per_category": FILMS_PER_CATEGORY,
    "films_not_in_inventory": FILMS_NOT_IN_INVENTORY,
    "city_customer_activity": CITY_CUSTOMER_ACTIVITY,
    "rental_duration_stats": RENTAL_DURATION_STATS,
}

# Jobs that first lay their input out as files or streams; their results are
# stated by the same SQL as the batch tables they are built from.
STAGED_QUERIES = {
    "dorm_load": DORM_LOAD,
    "dorm_load_stream": DORM_STORED_STUDENTS,
    "dorm_tables_clustered": DORM_STORED_STUDENTS,
    "readings_summary_report": READINGS_SUMMARY_REPORT,
}

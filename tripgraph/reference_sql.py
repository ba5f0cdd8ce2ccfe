"""Reference SQL (DuckDB dialect) stating what several jobs of ``tripgraph.jobs`` return.

Each statement reads the project's tables as views named after them
(``yellow_trips``, ``feed_files``, ...). The tests run these statements with
DuckDB and compare the results with the Spark jobs, on regular and on
deliberately dirty tables. Each constant is named for what it computes;
``REFERENCE_SQL`` maps job names to them.

DuckDB notes: ``isodow(ts) - 1`` is the Monday-based weekday; doubles are
truncated with ``trunc`` before the bigint cast (DuckDB's cast rounds);
``TRY_CAST`` turns NaN, infinite and out-of-range ids into NULL.
"""

# Raw rows of the three providers harmonised to the five target columns.
HARMONISED_ROWS = """
raw AS (
    SELECT 'yellow' AS provider, source_file,
           TRY_CAST(PULocationID AS BIGINT) AS PULocationID,
           TRY_CAST(DOLocationID AS BIGINT) AS DOLocationID,
           CAST(fare_amount AS DOUBLE) AS base_passenger_fare,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime
    FROM yellow_trips
    UNION ALL
    SELECT 'green', source_file,
           TRY_CAST(trunc(PULocationID) AS BIGINT), TRY_CAST(trunc(DOLocationID) AS BIGINT),
           CAST(fare_amount AS DOUBLE),
           CAST(lpep_pickup_datetime AS TIMESTAMP), CAST(lpep_dropoff_datetime AS TIMESTAMP)
    FROM green_trips
    UNION ALL
    SELECT 'fhvhv', source_file,
           TRY_CAST(PULocationID AS BIGINT), TRY_CAST(DOLocationID AS BIGINT),
           CAST(base_passenger_fare AS DOUBLE),
           CAST(pickup_datetime AS TIMESTAMP), CAST(dropoff_datetime AS TIMESTAMP)
    FROM fhvhv_trips
)"""

# Whether a harmonised row survives cleaning.
ROW_IS_CLEAN = """(PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
     AND base_passenger_fare IS NOT NULL AND NOT isnan(base_passenger_fare)
     AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)"""


def _hour_of_week(ts: str) -> str:
    return f"((isodow({ts}) - 1) * 24 + hour({ts})) + minute({ts}) / 60.0::DOUBLE"


# Cleaned rows with the file they came from.
CLEANED_ROWS = f"""
clean AS (
    SELECT provider, source_file, PULocationID, DOLocationID, base_passenger_fare,
           pickup_datetime, dropoff_datetime,
           {_hour_of_week('pickup_datetime')} AS pickup_hour_of_week,
           {_hour_of_week('dropoff_datetime')} AS dropoff_hour_of_week
    FROM raw
    WHERE {ROW_IS_CLEAN}
)"""

CLEAN_COLUMNS_SQL = (
    "PULocationID, DOLocationID, base_passenger_fare, pickup_datetime, dropoff_datetime, "
    "pickup_hour_of_week, dropoff_hour_of_week"
)

# Admitted files of the landing listing: new, Parquet-named, not hidden, >= 1000 bytes.
ADMITTED_FILES = """
admitted AS (
    SELECT f.path, f.length, f.length / 1048576.0::DOUBLE AS size_mib, f.modification_time
    FROM feed_files f
    WHERE f.path LIKE '%.parquet'
      AND NOT starts_with(regexp_extract(f.path, '[^/]*$'), '.')
      AND f.path NOT IN (SELECT path FROM processed_files WHERE path IS NOT NULL)
      AND f.length >= 1000
)"""

# Admitted files cut into batches under the 1000 MiB budget, walking in path order.
BATCHED_FILES = f"""
{ADMITTED_FILES},
ordered AS (
    SELECT path, length, size_mib, row_number() OVER (ORDER BY path COLLATE "C") AS rn FROM admitted
),
walk(rn, path, size_mib, batch, batch_total) AS (
    SELECT rn, path, size_mib, 0, size_mib FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.rn, o.path, o.size_mib,
           CASE WHEN w.batch_total + o.size_mib < 1000 THEN w.batch ELSE w.batch + 1 END,
           CASE WHEN w.batch_total + o.size_mib < 1000 THEN w.batch_total + o.size_mib ELSE o.size_mib END
    FROM walk w JOIN ordered o ON o.rn = w.rn + 1
)"""

CLEAN_TRIPS_SQL = f"WITH {HARMONISED_ROWS}, {CLEANED_ROWS} SELECT {CLEAN_COLUMNS_SQL} FROM clean"

RESOLVED_ROWS_SQL = f"""WITH {HARMONISED_ROWS}
SELECT provider, source_file, PULocationID, DOLocationID, base_passenger_fare,
       pickup_datetime, dropoff_datetime FROM raw"""

CLEANING_REJECTS_SQL = f"""WITH {HARMONISED_ROWS}
SELECT provider, source_file, PULocationID, DOLocationID, base_passenger_fare,
       pickup_datetime, dropoff_datetime,
       CASE WHEN PULocationID IS NULL THEN 'PULocationID null'
            WHEN DOLocationID IS NULL THEN 'DOLocationID null'
            WHEN base_passenger_fare IS NULL THEN 'base_passenger_fare null'
            WHEN isnan(base_passenger_fare) THEN 'base_passenger_fare NaN'
            WHEN pickup_datetime IS NULL THEN 'pickup_datetime null'
            ELSE 'dropoff_datetime null' END AS reason
FROM raw WHERE NOT {ROW_IS_CLEAN}"""

CLEANING_REPORT_SQL = f"""WITH {HARMONISED_ROWS}
SELECT provider, source_file, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE {ROW_IS_CLEAN}) AS BIGINT) AS kept_rows,
       CAST(count(*) - count(*) FILTER (WHERE {ROW_IS_CLEAN}) AS BIGINT) AS dropped_rows
FROM raw GROUP BY provider, source_file"""

ROWS_PER_FILE_SQL = f"""WITH {HARMONISED_ROWS}
SELECT provider, source_file, CAST(count(*) AS BIGINT) AS rows FROM raw GROUP BY provider, source_file"""

HOUR_OF_WEEK_SQL = f"""WITH {HARMONISED_ROWS},
times AS (SELECT pickup_datetime AS ts FROM raw UNION SELECT dropoff_datetime FROM raw)
SELECT ts, {_hour_of_week('ts')} AS hour_of_week FROM times WHERE ts IS NOT NULL"""

PICKUP_WEEKDAY_SQL = f"""WITH {HARMONISED_ROWS}
SELECT DISTINCT CAST(pickup_datetime AS DATE) AS day,
       CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS weekday
FROM raw WHERE pickup_datetime IS NOT NULL"""

PICKUP_MINUTE_HISTOGRAM_SQL = f"""WITH {HARMONISED_ROWS}, {CLEANED_ROWS}
SELECT CAST((isodow(pickup_datetime) - 1) * 1440 + hour(pickup_datetime) * 60
            + minute(pickup_datetime) AS INTEGER) AS minute_of_week,
       CAST(count(*) AS BIGINT) AS trips
FROM clean GROUP BY 1"""

OD_TRIP_MATRIX_SQL = f"""WITH {HARMONISED_ROWS}, {CLEANED_ROWS}
SELECT PULocationID AS src, DOLocationID AS dst, CAST(count(*) AS BIGINT) AS trips
FROM clean GROUP BY 1, 2"""

UNDIRECTED_ARCS_SQL = f"""WITH {HARMONISED_ROWS}, {CLEANED_ROWS}
SELECT PULocationID AS src, DOLocationID AS dst FROM clean
UNION
SELECT DOLocationID, PULocationID FROM clean"""

DECLARED_ZONES_SQL = "SELECT DISTINCT CAST(zone_id AS BIGINT) AS id FROM zones WHERE zone_id IS NOT NULL"

FOLDER_ENTRIES_SQL = """SELECT path, length / 1048576.0::DOUBLE AS size_mib FROM feed_files
WHERE starts_with(path, '/data/landing/feed00000/')
  AND strpos(substr(path, length('/data/landing/feed00000/') + 1), '/') = 0"""

PARQUET_NAMED_SQL = """SELECT path FROM feed_files
WHERE path LIKE '%.parquet' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')"""

LARGE_ENOUGH_SQL = "SELECT path, length FROM feed_files WHERE length >= 1000"

YEAR_FILES_2024_SQL = """SELECT path,
       regexp_extract(regexp_extract(path, '[^/]*$'), '^(yellow|green|fhvhv)_tripdata_2024-(0[1-9]|1[0-2])\\.parquet$', 1) AS provider,
       CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^(yellow|green|fhvhv)_tripdata_2024-(0[1-9]|1[0-2])\\.parquet$', 2) AS INTEGER) AS month
FROM feed_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^(yellow|green|fhvhv)_tripdata_2024-(0[1-9]|1[0-2])\\.parquet$')"""

UNPROCESSED_FILES_SQL = """SELECT path, length / 1048576.0::DOUBLE AS size_mib FROM feed_files
WHERE path LIKE '%.parquet' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
  AND path NOT IN (SELECT path FROM processed_files WHERE path IS NOT NULL)"""

ADMITTED_FILES_SQL = f"WITH {ADMITTED_FILES} SELECT path, size_mib, modification_time FROM admitted"

NEXT_BATCH_SQL = f"""WITH RECURSIVE {BATCHED_FILES}
SELECT w.path, w.size_mib,
       sum(w.size_mib) OVER (ORDER BY w.rn) AS cumulative_mib
FROM walk w WHERE w.batch = 0"""

BATCH_PLAN_SQL = f"""WITH RECURSIVE {BATCHED_FILES}
SELECT path, CAST(batch AS INTEGER) AS batch, size_mib,
       sum(size_mib) OVER (PARTITION BY batch) AS batch_mib
FROM walk"""

NEW_FILE_ROWS_SQL = f"""WITH {HARMONISED_ROWS}, {CLEANED_ROWS}, {ADMITTED_FILES}
SELECT {CLEAN_COLUMNS_SQL} FROM clean WHERE source_file IN (SELECT path FROM admitted)"""

FIRST_BATCH_ROWS_SQL = f"""WITH RECURSIVE {HARMONISED_ROWS}, {CLEANED_ROWS}, {BATCHED_FILES}
SELECT {CLEAN_COLUMNS_SQL} FROM clean
WHERE source_file IN (SELECT path FROM walk WHERE batch = 0)"""

PROCESSED_AFTER_INGEST_SQL = f"""WITH {ADMITTED_FILES}
SELECT path FROM processed_files WHERE path IS NOT NULL
UNION SELECT path FROM admitted"""


def _period_rows(year: int, month: str) -> str:
    pattern = f"^(yellow|green|fhvhv)_tripdata_{year}-({month})\\.parquet$"
    return f"""WITH {HARMONISED_ROWS}, {CLEANED_ROWS},
chosen AS (
    SELECT path, CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '{pattern}', 2) AS INTEGER) AS month
    FROM feed_files
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '{pattern}') AND length >= 1000
)
SELECT c.provider, ch.month, {', '.join('c.' + x.strip() for x in CLEAN_COLUMNS_SQL.split(','))}
FROM clean c JOIN chosen ch ON c.source_file = ch.path"""


MONTH_2024_07_ROWS_SQL = f"""SELECT * EXCLUDE (month) FROM ({_period_rows(2024, '07')})"""

YEAR_2023_ROWS_SQL = _period_rows(2023, "0[1-9]|1[0-2]")

STREAMED_PAIR_COUNTS_SQL = OD_TRIP_MATRIX_SQL

LATE_TRIPS_PER_FILE_SQL = f"""WITH {HARMONISED_ROWS}, {CLEANED_ROWS},
dated AS (
    SELECT provider, source_file,
           TRY_CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'),
                    '_tripdata_([0-9]{{4}}-[0-9]{{2}})\\.parquet$', 1) || '-01' AS DATE) AS file_month,
           CAST(date_trunc('month', pickup_datetime) AS DATE) AS m
    FROM clean
)
SELECT provider, source_file, file_month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE m = file_month) AS BIGINT) AS in_month,
       CAST(count(*) FILTER (WHERE m < file_month) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE m > file_month) AS BIGINT) AS ahead
FROM dated GROUP BY provider, source_file, file_month"""

REFERENCE_SQL: dict[str, str] = {
    "clean_trips": CLEAN_TRIPS_SQL,
    "table_scan": CLEAN_TRIPS_SQL,
    "streaming_clean_trips": CLEAN_TRIPS_SQL,
    "resolve_aliases": RESOLVED_ROWS_SQL,
    "cleaning_rejects": CLEANING_REJECTS_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "parquet_scan": ROWS_PER_FILE_SQL,
    "hour_of_week": HOUR_OF_WEEK_SQL,
    "monday_weekday": PICKUP_WEEKDAY_SQL,
    "pickup_minute_histogram": PICKUP_MINUTE_HISTOGRAM_SQL,
    "od_trip_matrix": OD_TRIP_MATRIX_SQL,
    "streaming_od_counts": STREAMED_PAIR_COUNTS_SQL,
    "symmetrize_edges": UNDIRECTED_ARCS_SQL,
    "vertex_range": DECLARED_ZONES_SQL,
    "file_inventory": FOLDER_ENTRIES_SQL,
    "file_name_filter": PARQUET_NAMED_SQL,
    "file_size_filter": LARGE_ENOUGH_SQL,
    "period_scan": YEAR_FILES_2024_SQL,
    "unprocessed_files": UNPROCESSED_FILES_SQL,
    "admitted_files": ADMITTED_FILES_SQL,
    "byte_bounded_batch": NEXT_BATCH_SQL,
    "ingest_batch_plan": BATCH_PLAN_SQL,
    "incremental_ingest": NEW_FILE_ROWS_SQL,
    "append_table": FIRST_BATCH_ROWS_SQL,
    "processed_set_after_ingest": PROCESSED_AFTER_INGEST_SQL,
    "ingest_period": MONTH_2024_07_ROWS_SQL,
    "ingest_year": YEAR_2023_ROWS_SQL,
    "late_trips_by_file": LATE_TRIPS_PER_FILE_SQL,
}

"""DuckDB SQL that computes the expected results of the telemetry queries."""

_TEXT_COLUMNS = ("datetime", "machineid", "volt", "rotate", "pressure", "vibration")
_TEXT_COLUMNS_SQL = ", ".join(_TEXT_COLUMNS)
_MEASURES = "volt, rotate, pressure, vibration"
_PRECEDENCE_ORDER = "landed_at DESC, landing_file DESC, volt DESC, rotate DESC, pressure DESC, vibration DESC"

VALID_READINGS = rf"""
    SELECT machineid, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS reading_at, try_cast(volt AS double) AS volt,
           try_cast(rotate AS double) AS rotate, try_cast(pressure AS double) AS pressure,
           try_cast(vibration AS double) AS vibration, landed_at, landing_file, concat_ws('|', {_TEXT_COLUMNS_SQL}) AS spelling
    FROM telemetry
    WHERE regexp_matches(machineid, '[^ \t\r\n]')
      AND strftime(try_strptime(datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = datetime
      AND regexp_full_match(volt || '|' || rotate || '|' || pressure || '|' || vibration || '|',
                            '(-?[0-9]{{1,9}}(\.[0-9]+)?\|){{4}}')
"""

ROW_COUNT = "SELECT count(*) AS num_records FROM telemetry"

COLUMN_PROFILE = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{name}' AS column_name, {position} AS column_no, 'string' AS data_type, count(*) AS row_count,
                       count({name}) AS non_null_count, count(*) FILTER ({name} = '') AS empty_count,
                       max(length({name}))::int AS max_length
                FROM telemetry"""
            for position, name in enumerate([*_TEXT_COLUMNS, "landing_file"], start=1)
        ),
        "SELECT 'landed_at', 8, 'timestamp_ntz', count(*), count(landed_at), 0, NULL FROM telemetry",
    ]
)

RECONCILED_LANDING = """
    SELECT wave, access_path,
           CASE WHEN wave = 1 OR access_path = 'stale_copy' THEN early ELSE landed END AS num_records,
           num_records = CASE WHEN wave = 1 THEN early ELSE landed END AS matches
    FROM (SELECT count(*) FILTER (landed_at < '2025-03-15') AS early, count(*) AS landed FROM telemetry),
         (VALUES (1), (2)) waves(wave),
         (VALUES ('folder'), ('declared'), ('stale_copy')) access_paths(access_path)
"""

TYPED_READINGS = (
    f"SELECT machineid, reading_at, {_MEASURES}, landed_at FROM ({VALID_READINGS})"
)

COMPACTED_LANDING = f"""
    SELECT {_TEXT_COLUMNS_SQL}, count(*) AS copies, min(landed_at) AS first_landed_at,
           first(landing_file ORDER BY landed_at, landing_file) AS first_file
    FROM telemetry
    GROUP BY ALL
"""

CORRECTED_READINGS = f"""
    {TYPED_READINGS} QUALIFY row_number() OVER (PARTITION BY machineid, reading_at ORDER BY {_PRECEDENCE_ORDER}) = 1
"""

LATEST_READINGS = f"""
    SELECT machineid, reading_at, {_MEASURES}, count(*) OVER (PARTITION BY machineid) AS readings_seen
    FROM ({VALID_READINGS})
    QUALIFY row_number() OVER (PARTITION BY machineid ORDER BY reading_at DESC, {_PRECEDENCE_ORDER}) = 1
"""

MACHINE_DAYS = f"""
    SELECT machineid, reading_at::date AS reading_date, count(*) AS readings,
           count(DISTINCT hour(reading_at))::int AS hours_reported, avg(volt) AS avg_volt, avg(rotate) AS avg_rotate,
           avg(pressure) AS avg_pressure, avg(vibration) AS avg_vibration, max(vibration) AS max_vibration
    FROM (SELECT DISTINCT * EXCLUDE (landed_at, landing_file) FROM ({VALID_READINGS}))
    GROUP BY ALL
"""

REPORTING_GAPS = f"""
    SELECT machineid, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (
        SELECT machineid, lag(reading_at) OVER (PARTITION BY machineid ORDER BY reading_at) AS gap_start,
               reading_at AS gap_end
        FROM ({VALID_READINGS})
    )
    WHERE gap_seconds > 3600
"""

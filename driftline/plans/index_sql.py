"""The index and poll-log queries stated in SQL over the archive tables.

Each constant reads the tables as views named ``index_lines``,
``latest_progress`` and ``index_polls`` and returns what the DataFrame job of
the same name returns; the tests run both and compare.
"""

# Data lines of every index file with their fields; shared by the queries below.
_DATA_LINES = """
WITH data AS (
    SELECT index_path, line_no, regexp_replace(line, '\\s+$', '') AS text
    FROM index_lines
    WHERE NOT starts_with(line, '#') AND NOT starts_with(line, 'file,')
), fields AS (
    SELECT index_path, line_no, text, string_split(text, ',') AS f FROM data
)
"""

INDEX_SCAN_SQL = _DATA_LINES + """
SELECT index_path, line_no,
       nullif(f[1], '') AS file, nullif(f[2], '') AS date, nullif(f[3], '') AS latitude,
       nullif(f[4], '') AS longitude, nullif(f[5], '') AS ocean, nullif(f[6], '') AS profiler_type,
       nullif(f[7], '') AS institution, nullif(f[8], '') AS date_update
FROM fields
"""

COUNT_BY_INSTITUTION_SQL = _DATA_LINES + """
SELECT index_path, nullif(f[7], '') AS institution, count(*) AS n
FROM fields GROUP BY ALL
"""

FIRST_FILE_SQL = _DATA_LINES + """
SELECT index_path, min(nullif(f[1], '')) AS file FROM fields GROUP BY index_path
"""

LATEST_UPDATE_SQL = _DATA_LINES + """
SELECT l.index_path,
       max(CASE WHEN len(f) >= 8 AND regexp_full_match(trim(f[8]), '[0-9]{14}') THEN trim(f[8]) END) AS latest
FROM (SELECT DISTINCT index_path FROM index_lines) l
LEFT JOIN fields USING (index_path)
GROUP BY l.index_path
"""

CURSOR_LOAD_SQL = """
SELECT coalesce(max(date), '00000000000000') AS date FROM latest_progress WHERE _id = 0
"""

PROFILES_BY_OCEAN_MONTH_SQL = _DATA_LINES + """
SELECT nullif(f[5], '') AS ocean,
       CASE WHEN regexp_full_match(nullif(f[2], ''), '[0-9]{14}') THEN substr(f[2], 1, 6) END AS month,
       count(*) AS n
FROM fields GROUP BY ALL
"""

DUPLICATE_INDEX_LINES_SQL = _DATA_LINES + """
SELECT index_path, text, count(*) AS n, min(line_no) AS first_line
FROM fields GROUP BY index_path, text HAVING count(*) > 1
"""

INDEX_CHANGES_SQL = """
WITH ok AS (SELECT DISTINCT source, polled_at, mtime, logged_at FROM index_polls WHERE mtime IS NOT NULL),
ordered AS (
    SELECT *, lag(mtime) OVER (PARTITION BY source ORDER BY polled_at, logged_at) AS prev FROM ok
)
SELECT source, polled_at, mtime FROM ordered WHERE prev IS NULL OR prev <> mtime
"""

STAMP_PARTS_SQL = _DATA_LINES + """
, entries AS (
    SELECT index_path, line_no, CASE WHEN len(f) >= 8 THEN trim(f[8]) END AS date_update FROM fields
), checked AS (
    SELECT *, coalesce(regexp_full_match(date_update, '[0-9]{14}'), false) AS ok FROM entries
)
SELECT index_path, line_no, date_update,
       CASE WHEN ok THEN CAST(substr(date_update, 1, 4) AS INTEGER) END AS year,
       CASE WHEN ok THEN CAST(substr(date_update, 5, 2) AS INTEGER) END AS month,
       CASE WHEN ok THEN CAST(substr(date_update, 7, 2) AS INTEGER) END AS day,
       CASE WHEN ok THEN CAST(substr(date_update, 9, 2) AS INTEGER) END AS hour,
       CASE WHEN ok THEN CAST(substr(date_update, 11, 2) AS INTEGER) END AS minute,
       CASE WHEN ok THEN CAST(substr(date_update, 13, 2) AS INTEGER) END AS second,
       CASE WHEN ok THEN [CAST(substr(date_update, 1, 4) AS INTEGER), CAST(substr(date_update, 5, 2) AS INTEGER),
                          CAST(substr(date_update, 7, 2) AS INTEGER), CAST(substr(date_update, 9, 2) AS INTEGER),
                          CAST(substr(date_update, 11, 2) AS INTEGER), CAST(substr(date_update, 13, 2) AS INTEGER)]
       END AS units
FROM checked
"""

# Entries: every data line with its file's root, path and stamp, and the first
# failing index check; shared by the entry queries below.
_ENTRIES = _DATA_LINES + """
, roots AS (
    SELECT index_path,
           arg_min(regexp_replace(regexp_extract(line, '^#[^:]*:(.*)$', 1), '^\\s+|\\s+$', '', 'g'), line_no)
               FILTER (WHERE regexp_replace(regexp_extract(line, '^#([^:]*):', 1), '^\\s+|\\s+$', '', 'g')
                             = 'FTP root number 1') AS root
    FROM index_lines WHERE starts_with(line, '#') GROUP BY index_path
), entries AS (
    SELECT d.index_path, d.line_no, d.text,
           r.root || '/' || d.f[1] AS path,
           CASE WHEN len(d.f) >= 8 THEN regexp_replace(d.f[8], '^\\s+|\\s+$', '', 'g') END AS date_update,
           len(d.f) AS n_fields, r.root
    FROM fields d LEFT JOIN roots r USING (index_path)
), checked AS (
    SELECT *, CASE WHEN n_fields < 8 THEN 'short_row'
                   WHEN NOT coalesce(regexp_full_match(date_update, '[0-9]{14}'), false) THEN 'bad_stamp'
                   WHEN root IS NULL THEN 'no_root' END AS reason
    FROM entries
), cursor AS (
    SELECT coalesce(max(date), '00000000000000') AS c FROM latest_progress WHERE _id = 0
)
"""

INDEX_ENTRIES_SQL = _ENTRIES + """
SELECT index_path, line_no, path, date_update FROM checked
"""

INDEX_REJECTS_SQL = _ENTRIES + """
SELECT index_path, line_no, text AS line, reason FROM checked WHERE reason IS NOT NULL
"""

ENTRIES_SINCE_SQL = _ENTRIES + """
SELECT index_path, line_no, path, date_update FROM checked, cursor
WHERE reason IS NULL AND date_update > c
"""

PENDING_COUNT_SQL = _ENTRIES + """
SELECT f.index_path, count(e.line_no) AS pending
FROM (SELECT DISTINCT index_path FROM index_lines) f
LEFT JOIN (SELECT index_path, line_no FROM checked, cursor WHERE reason IS NULL AND date_update > c) e
USING (index_path)
GROUP BY f.index_path
"""

UPDATE_STAMP_TIES_SQL = _ENTRIES + """
SELECT date_update, count(*) AS n FROM checked
WHERE reason IS NULL AND index_path NOT LIKE '%/weekly/%' GROUP BY date_update
"""

UPDATE_ORDER_SQL = _ENTRIES + """
SELECT index_path, line_no, path, date_update,
       row_number() OVER (ORDER BY date_update, path, line_no, index_path) - 1 AS position
FROM checked WHERE reason IS NULL AND index_path NOT LIKE '%/weekly/%'
"""

NEXT_BATCH_SQL = _ENTRIES + """
, pending AS (
    SELECT index_path, line_no, path, date_update FROM checked, cursor
    WHERE reason IS NULL AND index_path NOT LIKE '%/weekly/%' AND date_update > c
), bound AS (
    SELECT max(date_update) AS hi FROM (SELECT date_update FROM pending ORDER BY date_update LIMIT 1001)
)
SELECT index_path, line_no, path, date_update FROM pending, bound WHERE date_update <= hi
"""

REISSUED_FILES_SQL = _ENTRIES + """
SELECT path, count(DISTINCT date_update) AS n_versions, list_sort(list(DISTINCT date_update)) AS stamps
FROM checked WHERE reason IS NULL GROUP BY path HAVING count(DISTINCT date_update) >= 2
"""

STAMP_COMPARE_SQL = _ENTRIES + """
SELECT index_path, line_no, date_update, c AS cursor,
       date_update = c AS eq, date_update > c AS gt, date_update < c AS lt,
       date_update >= c AS ge, date_update <= c AS le
FROM checked, cursor WHERE reason IS NULL OR reason = 'no_root'
"""

INDEX_HEADER_SQL = """
SELECT index_path,
       CAST(coalesce(min(line_no) FILTER (WHERE NOT starts_with(line, '#')), max(line_no) + 1) AS INTEGER)
           AS header_lines,
       arg_min(regexp_replace(regexp_extract(line, '^#[^:]*:(.*)$', 1), '^\\s+|\\s+$', '', 'g'), line_no)
           FILTER (WHERE starts_with(line, '#') AND regexp_replace(regexp_extract(line, '^#([^:]*):', 1),
                   '^\\s+|\\s+$', '', 'g') = 'FTP root number 1') AS root,
       arg_min(regexp_replace(regexp_extract(line, '^#[^:]*:(.*)$', 1), '^\\s+|\\s+$', '', 'g'), line_no)
           FILTER (WHERE starts_with(line, '#') AND regexp_replace(regexp_extract(line, '^#([^:]*):', 1),
                   '^\\s+|\\s+$', '', 'g') = 'Date of update') AS updated
FROM index_lines GROUP BY index_path
"""

INDEX_WHOLE_TEXT_SQL = """
SELECT index_path, string_agg(line, chr(10) ORDER BY line_no) AS text, CAST(count(*) AS INTEGER) AS n_lines
FROM index_lines GROUP BY index_path
"""

LATE_ENTRIES_SQL = _ENTRIES + """
, weekly AS (
    SELECT index_path, line_no, path, date_update,
           date_update <= c AS before_cursor,
           regexp_extract(index_path, '(\\d{8})[^/]*$', 1) AS week
    FROM checked, cursor WHERE reason IS NULL AND index_path LIKE '%/weekly/%'
), flagged AS (
    SELECT *, week <> '' AND date_update < week || '000000' AS before_week FROM weekly
)
SELECT index_path, line_no, path, date_update,
       CASE WHEN before_cursor AND before_week THEN 'both'
            WHEN before_cursor THEN 'before_cursor'
            ELSE 'before_week' END AS flag
FROM flagged WHERE before_cursor OR before_week
"""

INDEX_SNAPSHOT_DIFF_SQL = _ENTRIES + """
, ok AS (SELECT * FROM checked WHERE reason IS NULL),
global_versions AS (SELECT DISTINCT path, date_update FROM ok WHERE index_path NOT LIKE '%/weekly/%'),
per_path AS (SELECT path, max(date_update) AS global_update FROM global_versions GROUP BY path),
weekly AS (SELECT DISTINCT index_path, path, date_update FROM ok WHERE index_path LIKE '%/weekly/%'),
matched AS (
    SELECT w.index_path, w.path, bool_or(g.path IS NOT NULL) AS same
    FROM weekly w LEFT JOIN global_versions g ON g.path = w.path AND g.date_update = w.date_update
    GROUP BY w.index_path, w.path
)
SELECT m.index_path, m.path,
       CASE WHEN p.global_update IS NULL THEN 'new' WHEN m.same THEN 'same' ELSE 'reissued' END AS status,
       p.global_update
FROM matched m LEFT JOIN per_path p USING (path)
"""

INDEX_PREVIEW_SQL = INDEX_SCAN_SQL.replace(
    "FROM fields\n",
    "FROM fields\nQUALIFY row_number() OVER (PARTITION BY index_path ORDER BY nullif(f[1], '') ASC NULLS LAST, line_no) <= 3\n",
)

APPROX_HEAVY_FLOATS_SQL = _DATA_LINES + """
, per_float AS (SELECT split_part(nullif(f[1], ''), '/', 2) AS platform, count(*) AS n FROM fields GROUP BY 1)
SELECT nullif(platform, '') AS platform, n / (SELECT sum(n) FROM per_float) AS share
FROM per_float WHERE platform IS NOT NULL AND platform <> '' AND n / (SELECT sum(n) FROM per_float) >= 0.01
"""

APPROX_DISTINCT_PLATFORMS_SQL = _DATA_LINES + """
SELECT nullif(f[7], '') AS institution,
       count(DISTINCT nullif(split_part(nullif(f[1], ''), '/', 2), '')) AS platforms
FROM fields GROUP BY 1
"""

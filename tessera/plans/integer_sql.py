"""Reference SQL for the integer-file reports over ``int_blocks``.

It rebuilds each file as one hex string of its blocks in offset order and cuts
it into 8-hex-digit values, a direct (if slow) reading of the file format.
"""

FILE_STATUS_SQL = """
WITH m AS (SELECT path, "offset" AS o, file_length AS fl, octet_length(data) AS n FROM int_blocks),
f AS (SELECT path, count(*) AS n_blocks, min(fl) AS flmin, max(fl) AS fl, sum(n) AS bytes FROM m GROUP BY path),
s AS (SELECT path, o, lag(o + n) OVER (PARTITION BY path ORDER BY o) AS prev_end,
             row_number() OVER (PARTITION BY path ORDER BY o) AS rn FROM m WHERE n > 0),
t AS (SELECT path, count(*) FILTER (WHERE (rn = 1 AND o <> 0) OR (rn > 1 AND o <> prev_end)) AS bad FROM s GROUP BY path),
r AS (SELECT f.path, f.fl AS file_length, f.n_blocks,
             CASE WHEN f.fl = 0 THEN 'empty' WHEN f.fl % 4 <> 0 THEN 'misaligned'
                  WHEN f.flmin <> f.fl OR f.bytes <> f.fl OR coalesce(t.bad, 1) <> 0 THEN 'incomplete'
                  ELSE 'ok' END AS status
      FROM f LEFT JOIN t ON f.path = t.path)
SELECT path, file_length, n_blocks, status, CASE WHEN status = 'ok' THEN file_length // 4 END AS n_values FROM r
"""

VALUES_SQL = f"""
WITH st AS ({FILE_STATUS_SQL}),
h AS (SELECT path, string_agg(hex(data), '' ORDER BY "offset") AS hx FROM int_blocks
      WHERE path IN (SELECT path FROM st WHERE status = 'ok') GROUP BY path),
i AS (SELECT path, hx, unnest(range(0, length(hx) // 8)) AS idx FROM h)
SELECT path, idx AS "index", ('0x' || substr(hx, 8 * idx + 1, 8))::BIGINT AS value FROM i
"""

UINT32_STATS_SQL = f"""
WITH v AS ({VALUES_SQL})
SELECT CAST(sum(value) AS DECIMAL(38,0)) AS total_sum, min(value) AS min_value, max(value) AS max_value FROM v
"""

UINT32_STATS_PER_FILE_SQL = f"""
WITH v AS ({VALUES_SQL})
SELECT path, count(*) AS n_values, CAST(sum(value) AS DECIMAL(38,0)) AS total_sum, min(value) AS min_value,
       max(value) AS max_value FROM v GROUP BY path
"""

UINT32_WRITE_ROUNDTRIP_SQL = f"WITH v AS ({VALUES_SQL}) SELECT value FROM v"

UINT32_EXACT_MEDIAN_SQL = f"""
WITH v AS ({VALUES_SQL}),
o AS (SELECT value, row_number() OVER (ORDER BY value) AS rn, count(*) OVER () AS n FROM v)
SELECT n AS n_values, value AS median FROM o WHERE rn = (n + 1) // 2
"""

UINT32_HISTOGRAM_SQL = f"""
WITH v AS ({VALUES_SQL}),
c AS (SELECT CAST(value // 16777216 AS INTEGER) AS bucket, count(*) AS c FROM v GROUP BY 1)
SELECT CAST(b.range AS INTEGER) AS bucket, coalesce(c.c, 0) AS count FROM range(256) b LEFT JOIN c ON c.bucket = b.range
"""


# All values in ascending order, each with its place.
UINT32_GLOBAL_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY value) - 1 AS position, value FROM ({VALUES_SQL})
"""

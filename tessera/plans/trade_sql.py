"""Reference SQL for the trade reports, in portable SQL over tables registered by name.

Tests run these on an independent SQL engine and compare the rows with the Spark
reports.  ``{iv}`` is the bucket length in microseconds and ``{rank}`` the seeded
pick rank of a row, the same integer hash the Spark pick uses.
"""

from __future__ import annotations

from tessera.functions.intervals import parse_interval
from tessera.functions.ordering import seeded_rank_sql

# Rows with a known time, their bucket start ``b`` and seeded rank ``rk``.
BUCKETED_TICKS_SQL = """
SELECT pair, trade_id, price, quantity, is_buyer_maker, "timestamp" AS ts,
       "timestamp" - ((("timestamp" % {iv}) + {iv}) % {iv}) AS b,
       {rank} AS rk
FROM trade_ticks WHERE "timestamp" IS NOT NULL
"""

CANDLES_SQL = """
WITH t AS ({bucketed})
SELECT pair, make_timestamp(b) AS "timestamp",
       max(price) AS high, min(price) AS low,
       first(price ORDER BY ts, trade_id) AS open,
       first(price ORDER BY ts DESC, trade_id DESC) AS close,
       first(price ORDER BY rk, trade_id) AS random,
       count(price) AS num_trades,
       coalesce(sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END), 0.0) AS volume
FROM t GROUP BY pair, b
"""

SINGLE_PAIR_CANDLES_SQL = """
WITH t AS (SELECT * FROM ({bucketed}) WHERE pair = '{pair}')
SELECT make_timestamp(b) AS "timestamp",
       max(price) AS high, min(price) AS low,
       first(price ORDER BY ts, trade_id) AS open,
       first(price ORDER BY ts DESC, trade_id DESC) AS close,
       first(price ORDER BY rk, trade_id) AS random,
       count(price) AS num_trades,
       coalesce(sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END), 0.0) AS volume
FROM t GROUP BY b ORDER BY 1
"""

SIDE_VWAP_SQL = """
WITH t AS (SELECT *, CASE WHEN is_buyer_maker THEN 'buyer' ELSE 'seller' END AS trade_type FROM ({bucketed})),
a AS (
  SELECT pair, trade_type, b, coalesce(sum(quantity), 0.0) AS q,
         coalesce(sum(CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END), 0.0) AS qq,
         count(*) AS n
  FROM t GROUP BY pair, trade_type, b)
SELECT pair, trade_type, make_timestamp(b) AS "timestamp", CASE WHEN q <> 0 THEN qq / q END AS price,
       q AS quantity, qq AS quote_qty, n AS num_trades
FROM a
"""

GAP_FILLED_CANDLES_SQL = """
WITH c AS ({candles}),
r AS (SELECT pair, min("timestamp") AS f, max("timestamp") AS l FROM c GROUP BY pair),
g AS (SELECT pair, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS "timestamp" FROM r),
j AS (SELECT g.pair, g."timestamp", c.high, c.low, c.open, c.close, c.random, c.num_trades, c.volume,
             c.num_trades IS NULL AS filled
      FROM g LEFT JOIN c ON g.pair = c.pair AND g."timestamp" = c."timestamp"),
p AS (SELECT *, max(CASE WHEN NOT filled THEN "timestamp" END)
                OVER (PARTITION BY pair ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS src FROM j)
SELECT p.pair, p."timestamp",
       CASE WHEN p.filled THEN s.close ELSE p.high END AS high,
       CASE WHEN p.filled THEN s.close ELSE p.low END AS low,
       CASE WHEN p.filled THEN s.close ELSE p.open END AS open,
       CASE WHEN p.filled THEN s.close ELSE p.close END AS close,
       CASE WHEN p.filled THEN NULL ELSE p.random END AS random,
       coalesce(p.num_trades, 0) AS num_trades, coalesce(p.volume, 0.0) AS volume, p.filled
FROM p LEFT JOIN c s ON s.pair = p.pair AND s."timestamp" = p.src
"""

CANDLE_RETURNS_SQL = """
WITH c AS ({candles}),
l AS (SELECT pair, "timestamp", close,
             lag(close) OVER (PARTITION BY pair ORDER BY "timestamp") AS prev_close,
             lag("timestamp") OVER (PARTITION BY pair ORDER BY "timestamp") AS pt FROM c)
SELECT pair, "timestamp", close, prev_close,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return,
       CAST(epoch_us("timestamp" - pt) // 3600000000 AS BIGINT) AS gap_hours
FROM l
"""

SIDE_IMBALANCE_SQL = """
WITH t AS ({bucketed}),
a AS (SELECT pair, b,
             coalesce(sum(CASE WHEN is_buyer_maker THEN quantity END), 0.0) AS bq,
             coalesce(sum(CASE WHEN is_buyer_maker IS NOT TRUE THEN quantity END), 0.0) AS sq,
             count(*) FILTER (WHERE is_buyer_maker) AS bt,
             count(*) FILTER (WHERE is_buyer_maker IS NOT TRUE) AS st
      FROM t GROUP BY pair, b)
SELECT pair, make_timestamp(b) AS "timestamp", bq AS buyer_quantity, sq AS seller_quantity,
       CASE WHEN bq + sq <> 0 THEN (bq - sq) / (bq + sq) END AS imbalance, bt AS buyer_trades, st AS seller_trades
FROM a
"""

PAIR_DAILY_SUMMARY_SQL = """
WITH c AS ({candles}), s AS ({sides})
SELECT c.pair, CAST(c."timestamp" AS DATE) AS day, c.open, c.high, c.low, c.close, c.num_trades, c.volume,
       sb.price AS buyer_vwap, coalesce(sb.quantity, 0.0) AS buyer_quantity,
       ss.price AS seller_vwap, coalesce(ss.quantity, 0.0) AS seller_quantity
FROM c
LEFT JOIN s sb ON sb.pair = c.pair AND sb."timestamp" = c."timestamp" AND sb.trade_type = 'buyer'
LEFT JOIN s ss ON ss.pair = c.pair AND ss."timestamp" = c."timestamp" AND ss.trade_type = 'seller'
"""

TRADE_EVENT_TIME_SQL = """
SELECT pair, trade_id, "timestamp", make_timestamp("timestamp") AS event_time FROM trade_ticks
"""

TRADE_SIDES_SQL = """
SELECT pair, trade_id, CASE WHEN is_buyer_maker THEN 'buyer' ELSE 'seller' END AS trade_type FROM trade_ticks
"""

TRADE_PARTITIONED_WRITE_SQL = """
SELECT *, make_timestamp("timestamp") AS event_time, CAST(make_timestamp("timestamp") AS DATE) AS day FROM trade_ticks
"""

TRADE_DEDUP_SQL = """
SELECT DISTINCT pair, trade_id, price, quantity, quote_qty, "timestamp", is_buyer_maker, is_best_match FROM trade_ticks
"""

TRADE_QUARANTINE_SQL = """
SELECT *,
       CASE WHEN price IS NULL OR quantity IS NULL OR "timestamp" IS NULL THEN 'null_field'
            WHEN "timestamp" < 1735689600000000 OR "timestamp" >= 1743465600000000 THEN 'out_of_span'
            WHEN price <= 0 OR quantity < 0 THEN 'bad_value' END AS reason
FROM trade_ticks
"""

TRADE_FILES_SCAN_SQL = "SELECT * FROM trade_ticks"

SPAN_FILTER_SQL = """SELECT * FROM trade_ticks WHERE "timestamp" >= 1735689600000000 AND "timestamp" < 1743465600000000"""


def bucketed_sql(interval: str, seed: int, source: str = "trade_ticks") -> str:
    iv = parse_interval(interval)
    offset = f'((("timestamp" % {iv}) + {iv}) % {iv})'
    sql = BUCKETED_TICKS_SQL.format(iv=iv, rank=seeded_rank_sql("trade_id", offset, seed))
    return sql.replace("FROM trade_ticks", f"FROM {source}")


def candles_sql(interval: str, seed: int, source: str = "trade_ticks") -> str:
    return CANDLES_SQL.format(bucketed=bucketed_sql(interval, seed, source))


def side_vwap_sql(interval: str, seed: int = 0) -> str:
    return SIDE_VWAP_SQL.format(bucketed=bucketed_sql(interval, seed))


def single_pair_candles_sql(interval: str, seed: int, pair: str) -> str:
    return SINGLE_PAIR_CANDLES_SQL.format(bucketed=bucketed_sql(interval, seed), pair=pair)


def gap_filled_sql(seed: int) -> str:
    return GAP_FILLED_CANDLES_SQL.format(candles=candles_sql("1h", seed, f"({SPAN_FILTER_SQL})"))


def candle_returns_sql(seed: int) -> str:
    return CANDLE_RETURNS_SQL.format(candles=candles_sql("1h", seed))


def side_imbalance_sql() -> str:
    return SIDE_IMBALANCE_SQL.format(bucketed=bucketed_sql("1h", 0))


def pair_daily_summary_sql(seed: int) -> str:
    return PAIR_DAILY_SUMMARY_SQL.format(candles=candles_sql("1d", seed), sides=side_vwap_sql("1d"))


TRADE_PRICE_OUTLIERS_SQL = """
WITH priced AS (
  SELECT pair, trade_id, timestamp, price, CAST(make_timestamp(timestamp) AS DATE) AS day
  FROM trade_ticks WHERE timestamp IS NOT NULL AND price IS NOT NULL
), medians AS (SELECT pair, day, quantile_disc(price, 0.5) AS median_price FROM priced GROUP BY ALL)
SELECT pair, trade_id, timestamp, price, day, median_price
FROM priced JOIN medians USING (pair, day) WHERE price > 10 * median_price OR price * 10 < median_price
"""


# Runs of trades less than five minutes apart, counting each trade once.
TRADING_BURSTS_SQL = """
WITH t AS (SELECT DISTINCT ON (pair, trade_id) * FROM trade_ticks WHERE timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w < 300000000 THEN 0 ELSE 1 END AS opens
      FROM t WINDOW w AS (PARTITION BY pair ORDER BY timestamp, trade_id)),
r AS (SELECT *, sum(opens) OVER (PARTITION BY pair ORDER BY timestamp, trade_id) AS run FROM g)
SELECT pair, make_timestamp(min(timestamp)) AS start, make_timestamp(max(timestamp)) AS "end", count(*) AS num_trades,
       arg_min_null(price, (timestamp, trade_id)) AS open, arg_max_null(price, (timestamp, trade_id)) AS close,
       coalesce(sum(price * quantity), 0) AS volume
FROM r GROUP BY pair, run HAVING count(*) > 1
"""


def return_correlations_sql(seed: int) -> str:
    """Correlation of daily returns in the first quarter of 2025, by pair of pairs."""
    return f"""
WITH c AS (SELECT pair, CAST(timestamp AS DATE) AS day, close FROM ({candles_sql("1d", seed)})
           WHERE timestamp >= DATE '2025-01-01' AND timestamp < DATE '2025-04-01' AND close > 0),
r AS (SELECT c.pair, c.day, ln(c.close / b.close) AS r FROM c JOIN c b ON b.pair = c.pair AND b.day = c.day - 1)
SELECT a.pair AS first_pair, b.pair AS second_pair, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.pair < b.pair GROUP BY 1, 2
"""

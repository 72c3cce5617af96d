"""Listing and downloading daily trade archives.

The manifest is a Spark job (one row per pair and day, generated by exploding a
date sequence per pair).  Downloads run inside tasks: each manifest row is
fetched with a timeout and bounded retries, written under a temporary name and
renamed into the landing folder, so a retried task never leaves a partial file.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.executor import ship_by_value

# Public mirror of the exchange's daily trade files.
DEFAULT_BASE_URI = "https://data.binance.vision/data/spot/daily/trades"
DEFAULT_START = "2025-01-01"

FETCH_SCHEMA = "pair string, day date, uri string, status string, bytes bigint, path string, error string"


def archive_manifest(
    spark: SparkSession,
    pairs: DataFrame | Iterable[str],
    start: str = DEFAULT_START,
    end: str | None = None,
    base_uri: str = DEFAULT_BASE_URI,
) -> DataFrame:
    """One row per pair and calendar day in [start, end]: (pair, day, uri, member).

    ``pairs`` is a DataFrame with a ``pair`` column or a list of pair texts; each is
    trimmed and upper-cased and repeats collapse.  ``end`` defaults to three days
    before today.  A start after the end gives no rows.
    """
    if isinstance(pairs, DataFrame):
        p = pairs.select(F.col("pair").cast("string").alias("pair"))
    else:
        p = spark.createDataFrame([(str(x),) for x in pairs], "pair string")
    p = p.select(F.upper(F.trim(F.col("pair"))).alias("pair")).where(F.col("pair") != "").distinct()
    start_c = F.to_date(F.lit(start))
    end_c = F.to_date(F.lit(end)) if end is not None else F.date_sub(F.current_date(), 3)
    days = F.when(start_c <= end_c, F.sequence(start_c, end_c, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    m = p.select("pair", F.explode(days).alias("day"))
    day_text = F.date_format("day", "yyyy-MM-dd")
    base = base_uri.rstrip("/")
    return m.select(
        "pair",
        "day",
        F.concat(F.lit(base + "/"), F.col("pair"), F.lit("/"), F.col("pair"), F.lit("-trades-"), day_text, F.lit(".zip")).alias("uri"),
        F.concat(F.col("pair"), F.lit("-trades-"), day_text, F.lit(".csv")).alias("member"),
    )


def _get(uri: str, timeout: float, retries: int) -> tuple[str, bytes | None, str | None]:
    last = None
    for attempt in range(retries + 1):
        try:
            if not uri.startswith(("http:", "https:")):
                return "ok", _stored(uri), None
            with urllib.request.urlopen(uri, timeout=timeout) as r:
                code = getattr(r, "status", 200) or 200
                if code != 200:
                    return ("missing" if code == 404 else "error"), None, f"HTTP {code}"
                return "ok", r.read(), None
        except urllib.error.HTTPError as e:
            if e.code == 404:
                return "missing", None, "HTTP 404"
            last = f"HTTP {e.code}"
        except FileNotFoundError:
            return "missing", None, "not found"
        except urllib.error.URLError as e:
            last = str(e.reason)
        except (OSError, ValueError) as e:
            last = str(e)
        time.sleep(min(2**attempt, 30) * 0.1)
    return "error", None, last


def _stored(uri: str) -> bytes:
    """A file of any file system that the workers reach."""
    filesystem, path = pafs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as f:
        return f.read()


def _fetcher(dest: str, timeout: float, retries: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pafs.FileSystem.from_uri(dest)
        for batch in batches:
            d = batch.to_pydict()
            out = {k: [] for k in ("pair", "day", "uri", "status", "bytes", "path", "error")}
            for pair, day, uri in zip(d["pair"], d["day"], d["uri"]):
                status, body, err = _get(uri, timeout, retries)
                path = None
                if status == "ok":
                    rel = f"{pair}/{uri.rsplit('/', 1)[-1]}"
                    final = f"{root.rstrip('/')}/{rel}"
                    tmp = f"{root.rstrip('/')}/_incoming/{uuid.uuid4().hex}.part"
                    filesystem.create_dir(tmp.rsplit("/", 1)[0], recursive=True)
                    filesystem.create_dir(final.rsplit("/", 1)[0], recursive=True)
                    with filesystem.open_output_stream(tmp) as f:
                        f.write(body)
                    filesystem.move(tmp, final)
                    path = f"{dest.rstrip('/')}/{rel}"
                for k, v in zip(out, (pair, day, uri, status, len(body) if body else 0, path, err)):
                    out[k].append(v)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema([("pair", pa.string()), ("day", pa.date32()), ("uri", pa.string()), ("status", pa.string()),
                                  ("bytes", pa.int64()), ("path", pa.string()), ("error", pa.string())]),
            )

    return run


def fetch_archives(manifest: DataFrame, dest: str, parallelism: int | None = None, timeout: float = 60.0, retries: int = 3) -> DataFrame:
    """Download every manifest archive into ``dest/{PAIR}/``, one status row per archive.

    Archives may lie on a web server or on any file system that pyarrow opens (``hdfs://``, ``s3://``, ``file://``).
    Status is 'ok' (written), 'missing' (HTTP 404 or no such file) or 'error'
    (anything else after retries); a failure only affects its own day.  The
    manifest is spread over ``parallelism`` tasks (default: the cluster's
    default parallelism).
    """
    ship_by_value()
    n = parallelism or manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select("pair", "day", "uri").repartition(n).mapInArrow(_fetcher(dest, timeout, retries), FETCH_SCHEMA)

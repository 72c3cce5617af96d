"""Archive validation, ingestion, incremental resume, merges, manifest and fetch."""

import datetime as dt
import io
import re
import zipfile

import pytest
from tessera.sources.fetch import archive_manifest, fetch_archives

ARCHIVE_SCHEMA = "path string, modification_time timestamp_ntz, length long, content binary"
LINE = re.compile(r"^[+-]?\d+,([+-]?(\d+(\.\d*)?|\.\d+),){3}[+-]?\d+,(?i:true|false),(?i:true|false)$")


def zipped(member, text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(member, text)
    return buf.getvalue()


def csv_lines(first_id, n, t0=1735689600000000):
    return "".join(
        f"{first_id + i},{100 + i}.50000000,0.{i + 1:08d},{(100 + i) * 0.1:.8f},{t0 + i * 1000},{'True' if i % 2 else 'False'},True\n"
        for i in range(n)
    )


# Made-up landed files covering the ways a download goes wrong.
def landed():
    good = csv_lines(1, 5)
    t = dt.datetime(2025, 1, 3)
    return [
        ("l/b0/AAA/AAA-trades-2025-01-01.zip", t, zipped("AAA-trades-2025-01-01.csv", good)),
        ("l/b1/AAA/AAA-trades-2025-01-01.zip", t + dt.timedelta(hours=1), zipped("AAA-trades-2025-01-01.csv", csv_lines(4, 3).replace("True\n", "TRUE\n"))),
        ("l/b0/AAA/AAA-trades-2025-01-02.zip", t, b""),
        ("l/b0/AAA/AAA-trades-2025-01-03.zip", t, zipped("AAA-trades-2025-01-03.csv", good)[:40]),
        ("l/b0/BBB/BBB-trades-2025-01-01.zip", t, zipped("bbb-trades-2025-01-01.csv", good)),
        ("l/b0/BBB/BBB-trades-2025-01-02.zip", t, zipped("BBB-trades-2025-01-02 (1).csv", good)),
        ("l/b0/BBB/BBB-trades-2025-01-03.zip", t, zipped("BBB-trades-2025-01-03.csv", good + "9,1.0,1.0,1.0,17356")),
        ("l/b0/BBB/BBB-trades-2025-01-04.zip", t, zipped("BBB-trades-2025-01-04.csv", "\n" + good + "\r\n\n")),
        ("l/b0/CCC/CCC-trades-2025-01-05.zip", t, zipped("CCC-trades-2025-01-05.csv", good.replace("100.50000000", "1e2", 1))),
        ("l/b0/CCC/DDD-trades-2025-01-05.zip", t, zipped("DDD-trades-2025-01-05.csv", good)),
    ]


def brute_force(files):
    """Independent reading of the file rules, one line at a time."""
    out = {}
    for path, _, content in files:
        m = re.search(r"(?:^|/)([^/]+)/([^/]+)-trades-(\d{4}-\d{2}-\d{2})\.zip$", path)
        if not m or m.group(1) != m.group(2):
            out[path] = None
            continue
        member = f"{m.group(1)}-trades-{m.group(3)}.csv"
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                text = z.read(member).decode()
        except Exception:
            out[path] = None
            continue
        lines = [ln.rstrip("\r") for ln in text.split("\n") if ln.rstrip("\r") != ""]
        out[path] = lines if all(LINE.match(ln) for ln in lines) else None
    return out


@pytest.fixture
def archives(spark):
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in landed()], ARCHIVE_SCHEMA)


def test_manifest(spark):
    m = archive_manifest(spark, [" aaa ", "AAA", "bbb"], "2025-01-30", "2025-02-02", "file:///x/")
    rows = m.orderBy("pair", "day").collect()
    assert len(rows) == 8
    assert rows[0].uri == "file:///x/AAA/AAA-trades-2025-01-30.zip" and rows[0].member == "AAA-trades-2025-01-30.csv"
    assert archive_manifest(spark, ["AAA"], "2025-02-02", "2025-01-30").count() == 0


def test_fetch_tolerates_missing_days(spark, tmp_path):
    mirror = tmp_path / "mirror" / "AAA"
    mirror.mkdir(parents=True)
    (mirror / "AAA-trades-2025-01-01.zip").write_bytes(zipped("AAA-trades-2025-01-01.csv", csv_lines(1, 2)))
    m = archive_manifest(spark, ["AAA"], "2025-01-01", "2025-01-03", f"file://{tmp_path}/mirror")
    dest = str(tmp_path / "landing")
    got = {r.day.day: r for r in fetch_archives(m, dest, parallelism=2, timeout=5, retries=0).collect()}
    assert got[1].status == "ok" and got[2].status == "missing" and got[3].status == "missing"
    assert (tmp_path / "landing" / "AAA" / "AAA-trades-2025-01-01.zip").exists()

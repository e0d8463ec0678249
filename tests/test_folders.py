"""Raw files in real folders, and feeds with declared headers."""

import collections
import hashlib
import os
import zipfile
from datetime import datetime

import pytest

import brute_force as bf
from tessera.sinks import tables
from tessera.sources.archives import scan_archive_files
from tessera.sources.folders import folder_files


@pytest.fixture()
def folder(data_dir, scratch):
    """The raw archives of the small tables as real files, two whose names no layout or set list knows, and a damaged one."""
    root = str(data_dir / "odd")
    unknown = [("archives/readme.txt", b"x"), ("archives/made-up/trades/2026-01-20.zip", b"damaged"), ("legacy/NONE/_spot/NONE-trades-2026-01-15.zip", b"")]
    for r in [*bf.table(root, "raw_archives"), *({"path": p, "modified_at": datetime(2026, 1, 21), "content": c} for p, c in unknown)]:
        path = scratch / "raw" / r["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(r["content"])
        at = bf.utc(r["modified_at"]).replace(tzinfo=None)
        seconds = (at - datetime(1970, 1, 1)).total_seconds()
        os.utime(path, (seconds, seconds))
    return root, str(scratch / "raw")


def contents(folder):
    return {
        os.path.relpath(os.path.join(at, f), folder): hashlib.sha256(open(os.path.join(at, f), "rb").read()).hexdigest()
        for at, _, files in os.walk(folder) for f in files
    }


def test_a_large_file_is_read_in_parts(spark, scratch):
    path = scratch / "archives" / "made-up" / "trades" / "2026-01-15.zip"
    path.parent.mkdir(parents=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("a.csv", "ts,price\n" + "1,2\n" * 3_000_000)
    facts = scan_archive_files(folder_files(spark, str(scratch))).first()
    assert (facts.n_rows, facts.has_header, facts.error) == (3_000_001, False, None)

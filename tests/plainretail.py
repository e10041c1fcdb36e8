"""The retail stage in plain Python: every file version with its typed valid records."""

from collections import defaultdict, namedtuple

import bruteforce as B
import pyarrow.parquet as pq

Version = namedtuple("Version", "path file_id landed_at valid rejected lines")
KINDS = {"sales/": B.SALES, "customers/": B.DIM, "products/": B.DIM}


def versions(folder):
    """All versions of all retail files in landing order."""
    lines = defaultdict(list)
    for row in pq.read_table(f"{folder}/csv_lines.parquet").to_pylist():
        lines[row["file_id"]].append((row["line_no"], row["line"]))
    out = []
    for f in pq.read_table(f"{folder}/stage_files.parquet").to_pylist():
        if f["stage"] != "retail":
            continue
        kinds = next(k for prefix, k in KINDS.items() if f["path"].startswith(prefix))
        own = sorted(lines[f["file_id"]])
        typed = [(start, *B.type_record(B.split_fields(record), kinds)) for start, record in B.split_records(own) if start > 1]
        out.append(Version(f["path"], f["file_id"], f["landed_at"], [(n, v) for n, ok, v in typed if ok], [n for n, ok, _ in typed if not ok], [line for _, line in own]))
    return sorted(out, key=lambda v: (v.landed_at, v.file_id))


def current(all_versions, prefix):
    """The current version of each path."""
    return list({v.path: v for v in all_versions if v.path.startswith(prefix)}.values())


def sales(all_versions):
    return [values for v in current(all_versions, "sales/") for _, values in v.valid]

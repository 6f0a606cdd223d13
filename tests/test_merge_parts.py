"""Tests that fileset merges are partitioned by call count."""

from datetime import UTC, datetime

import pyarrow.parquet as pq

from coatcast import limits
from coatcast.plans.filesets import fileset_merge
from coatcast.sources.bed import MAGIC
from tests.support import write_table


def test_merge_limits_calls_per_task(spark, tmp_path, set_limits):
    # Synthetic fileset with 60 variants and 80 dogs, where every dosage is 2.
    bim = "".join(f"1 . 0 {pos} A G\n" for pos in range(60))
    fam = "".join(f"0 dog{i} 0 0 1 -9\n" for i in range(80))
    metadata = {
        "fileset_id": 1,
        "stem": "set",
        "delivered_at": datetime(2025, 1, 1, tzinfo=UTC),
    }
    write_table(
        tmp_path,
        "filesets",
        [metadata | {"bim": bim, "fam": fam, "bed": MAGIC + bytes(60 * 20)}],
    )
    set_limits({limits.GROUP_ROWS: 25})
    merged_df = fileset_merge(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        merged_df.filter("dosage = 2 AND n_calls = 1 AND NOT conflict").count() == 4800
    )
    row_counts = [
        pq.read_metadata(part).num_rows
        for part in (tmp_path / "out").glob("*/rows.parquet/part-*")
    ]
    assert sum(row_counts) == 4800 and max(row_counts) < 300

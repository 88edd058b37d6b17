import os

import pyarrow.parquet as pq

from codeshelf.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes_output(spark, scratch, data_root):
    registry = available_jobs()
    for name in ("load_icd10cm", "refresh_code_tables", "parse_code_lists", "ptp_pair_components"):
        assert name in registry
    out = os.path.join(scratch, "cli_out")
    assert main(["route_archives", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["archive_name", "dataset", "release_folder"]
    assert table.num_rows > 0

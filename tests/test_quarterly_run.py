import shutil
from pathlib import Path

import pytest

from panelcast.jobs import sql
from panelcast.sources import files
from panelcast.sources.outputs import write_table


def get_computed_stages(manifest_df):
    return sorted(
        row.stage_no for row in manifest_df.collect() if row.action == "computed"
    )


def test_inputs_listed_together_have_independent_fingerprints(spark, tmp_path):
    input_dir = tmp_path / "in 100%"
    single_file, partitioned_dir, empty_dir = paths = [
        input_dir / name for name in ("feed", "feed_2", "empty")
    ]
    (partitioned_dir / "month=1").mkdir(parents=True)
    empty_dir.mkdir()
    single_file.write_text("a")
    before = files.compute_fingerprints(spark, *map(str, paths))
    for changed_idx, file in enumerate(
        [single_file, partitioned_dir / "month=1" / "part", empty_dir / "part"]
    ):
        file.write_text("ab")
        after = files.compute_fingerprints(spark, *map(str, paths))
        assert [idx for idx in range(len(paths)) if before[idx] != after[idx]] == [
            changed_idx
        ]
        before = after

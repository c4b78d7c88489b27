"""Test that the folder job defaults to small Arrow batches in any session, using synthetic files."""

from datetime import datetime

import pytest

from barmill.jobs.folder import run_folder_report
from barmill.session import session_settings
from tests.memory import BATCH_BYTES_CONF, large_batches
from tests.support import CSV_HEADER, assert_rows

KEYS = [f"2022-02-01/{file_index}.csv" for file_index in range(120)]
BODY = (
    f"{CSV_HEADER},Description\n"
    + f"I,M,2022-02-01,09:00,1,1,1,1,1,{'x' * 1000}\n" * 100
)


@pytest.mark.parametrize("chosen", [{}, {BATCH_BYTES_CONF: "64MB"}])
def test_uses_small_batches_unless_batch_size_is_configured(spark, tmp_path, chosen):
    (tmp_path / "in" / "2022-02-01").mkdir(parents=True)
    for key in KEYS:
        (tmp_path / "in" / key).write_text(BODY)
    now = datetime(2022, 2, 1, 22)
    single_partition_conf = {"spark.sql.shuffle.partitions": "1"}
    with large_batches(spark) as large_batch_count, session_settings(
        spark, single_partition_conf | chosen
    ):
        files_df = run_folder_report(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", now.date(), now
        )
        assert_rows(files_df, [(key, len(BODY), 100, 100, 100) for key in KEYS])
        assert spark.conf.get(BATCH_BYTES_CONF, None) == chosen.get(BATCH_BYTES_CONF)
    assert bool(large_batch_count.value) == bool(chosen)

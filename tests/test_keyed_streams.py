"""Running values on streams, and the table of current rows they keep."""

import pytest

from cellstream.plans import calls, words
from cellstream.sources.tables import read_table
from cellstream.streaming import keyed_table, running
from tests.compare import assert_same_rows

JOBS = {
    "running_duration_stream": ("call_log", "arrival_time", calls.RUNNING_DURATION_BY_STATION_SQL),
    "changelog_stream": ("call_log", "arrival_time", calls.CALL_TOTAL_CHANGELOG_SQL),
    "gap_since_previous_stream": ("call_log", "arrival_time", calls.GAP_SINCE_PREVIOUS_CALL_SQL),
    "gap_since_first_stream": ("call_log", "arrival_time", calls.GAP_SINCE_FIRST_CALL_SQL),
    "running_max_by_stream": ("call_log", "arrival_time", calls.RUNNING_MAX_BY_DURATION_SQL),
    "running_word_count_stream": ("text_lines", "line_id", words.RUNNING_WORD_COUNT_SQL),
}


@pytest.mark.parametrize("job", JOBS)
def test_running_values_equal_the_batch_after_a_restart(spark, sf_dir, duck, tmp_path, monkeypatch, job):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    table, order, sql = JOBS[job]
    rows = read_table(spark, sf_dir, table)
    cuts = rows.approxQuantile(order, [0.3, 0.6, 0.9], 0.001)
    source, checkpoint, target = (str(tmp_path / n) for n in ("source", "checkpoint", "target"))
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = rows if low is None else rows.where(f"{order} >= {low:.0f}")
        part = part if high is None else part.where(f"{order} < {high:.0f}")
        part.coalesce(1).write.mode("append").parquet(source)
        if low != cuts[0]:  # the second and third landing are read by one run
            found = getattr(running, job)(spark, source, checkpoint, target)
    assert_same_rows(found, duck, sql)


@pytest.mark.parametrize("every", [1, 3, 100])
def test_current_rows_are_the_newest_of_each_key(spark, tmp_path, monkeypatch, every):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", every)
    path = str(tmp_path / "table")
    assert keyed_table.current_rows(spark, path, ["k"]) is None
    expected = {}
    for n in range(7):
        changed = {k: None if k == n else 10 * n + k for k in range(n % 3, n + 1)}
        for _ in range(2):  # a batch may be run again
            keyed_table.write_changes(spark.createDataFrame(list(changed.items()), "k long, v long"), path, ["k"], n)
        expected.update(changed)
        assert {r.k: r.v for r in keyed_table.current_rows(spark, path, ["k"]).collect()} == expected

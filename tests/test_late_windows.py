"""Live windows with late calls, on landings cut in different ways and with a restart."""

import pytest

from cellstream.plans.windows import LATE_CALL_SIDE_OUTPUT_SQL, LATE_LONGEST_CALL_SQL
from cellstream.sources.tables import read_table
from cellstream.streaming import late_windows
from tests.compare import assert_same_rows


@pytest.mark.parametrize("cuts", [[0.5], [0.1, 0.15, 0.6]], ids=["two landings", "four landings"])
def test_updates_equal_a_replay(spark, sf_dir, duck, tmp_path, cuts):
    calls = read_table(spark, sf_dir, "call_log")
    edges = [float("-inf"), *calls.approxQuantile("arrival_time", cuts, 0.0001), float("inf")]
    for low, high in zip(edges, edges[1:]):
        calls.where(f"arrival_time >= {low:.0f} AND arrival_time < {high:.0f}" if abs(low) + abs(high) < float("inf") else
                    f"arrival_time < {high:.0f}" if high < float("inf") else f"arrival_time >= {low:.0f}").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        counts, late = late_windows.call_count_updates(spark, str(tmp_path / "in"), str(tmp_path / "counts"))
        longest, _ = late_windows.longest_call_updates(spark, str(tmp_path / "in"), str(tmp_path / "longest"))
    assert assert_same_rows(counts, duck, late_windows.LATE_WINDOW_UPDATES_SQL) > counts.where("late_seq IS NULL").count() > 0
    assert assert_same_rows(late, duck, LATE_CALL_SIDE_OUTPUT_SQL) > 0
    assert longest.where("late_seq IS NOT NULL").count() > 0
    assert_same_rows(late_windows.longest_calls(longest), duck, LATE_LONGEST_CALL_SQL)

"""Line numbers stay exact when files are cut into many ranges."""

from cellstream.sources.text import numbered_line_scan


def test_numbers_across_ranges(spark, tmp_path):
    files = {"long.txt": [f"line {n} " + "x" * (n % 50) for n in range(3000)], "gaps.txt": ["", "a", "", "", "é\r"], "one.txt": [""]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    (tmp_path / "empty.txt").write_text("")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "one.txt").write_text("no end")
    want = sorted([(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)] + [("one.txt", 1, "no end")])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, numbered_line_scan(spark, str(tmp_path)).collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

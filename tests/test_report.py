"""Report layout and ordering."""

import glob
import os

from reviewlens.sources import report


def test_blocks_and_order(spark, tmp_dir):
    recs = spark.createDataFrame(
        [(2, 1, 7, 0.5625, "Seven", 1.0), (2, 3, 9, 0.25, None, 1.0), (1, 1, 4, 2.0, "Four, Inc", 0.1 + 0.2),
         (10, 2, 5, 1e-05, "Five", None)],
        "user int, rank int, item int, score double, name string, mse double",
    )
    blocks = {r["user"]: r["block"] for r in report.format_report(recs).collect()}
    assert blocks[2] == (
        "Recommendations for User = 2\n7\t0.5625\tSeven\n9\t0.25\tnull\nMean Squared Error = 1.0\n-----###-----"
    )
    assert blocks[1].splitlines()[1] == "4\t2.0\tFour, Inc"
    assert blocks[1].splitlines()[2] == "Mean Squared Error = 0.30000000000000004"
    assert blocks[10].splitlines()[1:3] == ["5\t0.00001\tFive", "Mean Squared Error = null"]
    path = os.path.join(tmp_dir, "report")
    report.write_report(report.format_report(recs), path)
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))
    heads = [ln for ln in text.splitlines() if ln.startswith("Recommendations for User = ")]
    assert heads == [f"Recommendations for User = {u}" for u in (1, 2, 10)]

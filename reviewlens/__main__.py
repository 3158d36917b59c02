"""Command line: run one named job over a data folder and store its result.

    spark-submit --py-files reviewlens.zip -m reviewlens recommend_all /data/reviews /out/recommend_all
    python -m reviewlens current_reviews /data/reviews /tmp/current --show 5

The result DataFrame is written as Parquet to the output folder (``--show N`` prints rows
instead).  Jobs that write their own tables put them under ``<output>/work``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reviewlens.plans import businesses, exports, friends, history, ingest, nested, prepare, recommend, relational, sample, search, training, upkeep
from reviewlens.streaming import businesses as business_stream
from reviewlens.streaming import reviews as review_stream

MODULES = [
    ingest, sample, prepare, relational, nested, businesses, friends, history, search, upkeep, exports, training, recommend,
    review_stream, business_stream,
]


def jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir) plus optional settings, returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = str(sig.return_annotation) == "DataFrame"
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and optional and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="reviewlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--show", type=int, default=0, help="print N rows instead of writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reviewlens-{args.job}").getOrCreate()
    fn = available[args.job]
    kwargs = {}
    if "out_dir" in inspect.signature(fn).parameters:
        kwargs["out_dir"] = f"{args.output.rstrip('/')}/work"
    result = fn(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").parquet(f"{args.output.rstrip('/')}/result")


if __name__ == "__main__":
    main()

"""Run one job over a tables folder and write its result as Parquet.

    python -m drivelog <job> <tables_dir> <out_dir> [name=value ...]

Extra ``name=value`` pairs are passed to the job as keyword arguments (integers and floats are
converted), for example ``python -m drivelog fetch_frame_range /data/fleet /out/range
record_name=record_35 frame_start=100 frame_end=120``.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from drivelog.plans import fleet, recordings, serving, store, summaries

JOBS = {
    name: getattr(module, name)
    for module in (recordings, summaries, serving, store, fleet)
    for name in dir(module)
    if inspect.isfunction(getattr(module, name))
    and getattr(module, name).__module__ == module.__name__
    and list(inspect.signature(getattr(module, name)).parameters)[:2] == ["spark", "tables_dir"]
}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs: " + ", ".join(sorted(JOBS)))
        return 2
    job, tables_dir, out_dir = argv[:3]
    params = dict(a.split("=", 1) for a in argv[3:])
    spark = SparkSession.builder.appName(f"drivelog-{job}").getOrCreate()
    result = JOBS[job](spark, tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

"""Run one job from the command line and write its result as Parquet.

    python -m tierflow <plan>.<job> <tables folder> <output folder>

for example ``python -m tierflow weather.weather_gold_metric s3a://lake/raw s3a://lake/out/gold``.
Submit it with ``spark-submit`` on a cluster; the session must name a shared
``spark.checkpoint.dir`` for jobs that publish layers.
"""

from __future__ import annotations

import argparse
import importlib

from tierflow.session import build_session

PLANS = ("weather", "traffic", "sales", "prices", "campaign", "listings", "inventory")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tierflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plan.job, e.g. weather.weather_gold_metric")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    plan, _, job = args.job.partition(".")
    if plan not in PLANS or not job:
        parser.error(f"job must be one of {', '.join(p + '.<job>' for p in PLANS)}")
    fn = getattr(importlib.import_module(f"tierflow.plans.{plan}"), job)
    spark = build_session()
    fn(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

"""Command line for the jobs: ``python -m tarmac <job> --root <data root> ...``.

Jobs:

* ``reports``  raw flights -> clean layer and the four curated delay reports
* ``monthly``  clean layer -> monthly summary and month partitions
* ``model``    clean layer -> risk profiles, tuned classifier, predictions and metrics
* ``publish``  curated risk profiles -> catalog tables; prints the ten riskiest airlines
* ``lake``     all of these in turn
* ``load``     arrived flights -> clean layer and reports, each flight once
* ``stream-summary`` / ``stream-partitions``  landing folder -> monthly summary / month partitions
* ``stream-distinct``  landing folder -> a table in which every flight stands once
* ``stream-scores``    landing folder -> predicted delays, from the model that ``model`` saved

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set by ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarmac.plans import jobs as J
from tarmac.schema import FLIGHT_ARRIVALS
from tarmac.sources.layers import RAW, layer_path
from tarmac.streaming import monthly as ST
from tarmac.streaming.distinct import start_distinct_flights
from tarmac.streaming.scoring import start_scoring


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    reports = sub.add_parser("reports", help="clean raw flights and write the four delay reports")
    reports.add_argument("--root", required=True)
    reports.add_argument("--raw", help="raw flights folder; default <root>/raw/flight_records")
    reports.add_argument("--raw-format", default="parquet", choices=["parquet", "csv"])
    reports.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the written layers")

    monthly = sub.add_parser("monthly", help="monthly summary and month partitions of the clean layer")
    monthly.add_argument("--root", required=True)
    monthly.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the layers")

    model = sub.add_parser("model", help="fit, tune and evaluate the delay classifier")
    model.add_argument("--root", required=True)
    model.add_argument("--split", default="random", choices=["random", "keyed"])
    model.add_argument("--exact-candidates", action="store_true")
    model.add_argument("--seed", type=int, default=42)
    model.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the layers")

    publish = sub.add_parser("publish", help="publish the four risk profiles as catalog tables")
    publish.add_argument("--root", required=True)
    publish.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the layers")
    publish.add_argument("--location", help="folder for the published tables; default <root>/published")

    lake = sub.add_parser("lake", help="all batch jobs in turn, from raw flights to published tables")
    lake.add_argument("--root", required=True)
    lake.add_argument("--raw", help="raw flights folder; default <root>/raw/flight_records")
    lake.add_argument("--raw-format", default="parquet", choices=["parquet", "csv"])
    lake.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the layers")
    lake.add_argument("--location", help="folder for the published tables; default <root>/published")

    load = sub.add_parser("load", help="add arrived flights to a Parquet lake")
    load.add_argument("--root", required=True)
    load.add_argument("--arrivals", required=True, help="folder of arrived flight files")

    for name in ("stream-summary", "stream-partitions", "stream-distinct", "stream-scores"):
        stream = sub.add_parser(name, help="run a streaming job over a landing folder")
        stream.add_argument("--landing", required=True)
        stream.add_argument("--output", required=True)
        stream.add_argument("--checkpoint", required=True)
        stream.add_argument("--max-files-per-trigger", type=int)
        if name == "stream-scores":
            stream.add_argument("--model", required=True, help="folder of the saved model, <root>/curated/delay_model")
        stream.add_argument("--every", help="run continuously with this trigger interval, e.g. '5 minutes'")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> dict:
    args = parse(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    if args.job == "reports":
        raw = args.raw or layer_path(args.root, RAW, "flight_records")
        run = J.run_reports(spark, raw, args.root, args.raw_format, args.format)
        result = {"raw_rows": run.raw_rows, "clean_rows": run.clean_rows, "outputs": run.report_paths}
    elif args.job == "monthly":
        result = {"months": [r.asDict() for r in J.run_monthly(spark, args.root, args.format).collect()]}
    elif args.job == "model":
        run = J.run_model(spark, args.root, args.split, args.exact_candidates, args.seed, args.format)
        result = {"threshold": run.threshold, "evaluation": run.evaluation, "outputs": run.paths}
    elif args.job == "publish":
        top = J.run_publish(spark, args.root, args.location or f"{args.root.rstrip('/')}/published", args.format)
        hours = J.published_top_hours(spark)
        result = {"top_airlines": [r.asDict() for r in top.collect()], "top_hours": [r.asDict() for r in hours.collect()]}
    elif args.job == "lake":
        raw, location = args.raw or layer_path(args.root, RAW, "flight_records"), args.location or f"{args.root.rstrip('/')}/published"
        result = {"riskiest": [r.asDict() for r in J.run_lake(spark, raw, args.root, location, args.raw_format, args.format).collect()]}
    elif args.job == "load":
        reports = J.load_arrivals(spark, spark.read.schema(FLIGHT_ARRIVALS).parquet(args.arrivals), args.root)
        result = {"new_flights": reports.filter("report = 'airline'").agg({"new_flights": "sum"}).first()[0]}
    else:
        start = {
            "stream-summary": ST.start_monthly_summary,
            "stream-partitions": ST.start_month_partitions,
            "stream-distinct": start_distinct_flights,
            "stream-scores": lambda stream, *paths, **when: start_scoring(stream, args.model, *paths, **when),
        }[args.job]
        stream = ST.arrivals_stream(spark, args.landing, args.max_files_per_trigger)
        query = start(stream, args.output, args.checkpoint, available_now=args.every is None, processing_time=args.every)
        query.awaitTermination()
        result = {"output": args.output}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()

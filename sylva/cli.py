"""Command-line entry point for scheduled runs.

    python -m sylva.cli train-review-tree --input DATA --output OUT [--seed 42]
    python -m sylva.cli train-review-tree --input DATA --landing FILES --output OUT
    python -m sylva.cli run JOB --input DATA --output OUT

``train-review-tree`` trains the main review tree on the keyed train split of
the tables in ``--input`` and writes its node table to ``OUT/nodes``.
``run`` executes any job of ``sylva.jobs`` by name and writes its result to
``--output`` as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from sylva.sources.tables import read_domains

JOB_MODULES = ["reviews", "lines", "landing", "trees", "models", "weather", "streams", "selection"]


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"sylva.jobs.{module}")
        f = getattr(mod, name, None)
        if callable(f) and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]:
            return f
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sylva")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train-review-tree", help="train the main review tree")
    train.add_argument("--input", required=True, help="folder holding the Parquet tables")
    train.add_argument("--landing", help="train from the tab-separated landing files in this folder instead of the review table")
    train.add_argument("--output", required=True, help="folder for the node table")
    train.add_argument("--seed", type=int, default=42, help="seed of the keyed train/test split")
    run = sub.add_parser("run", help="run a job by name and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sylva-{args.command}").getOrCreate()
    if args.command == "train-review-tree":
        from sylva.jobs.trees import train_review_tree, train_tree_from_landing_files

        if args.landing:
            domains = read_domains(spark, args.input, "reviews")
            tree = train_tree_from_landing_files(spark, args.landing, domains, args.output, args.seed)
        else:
            tree = train_review_tree(spark, args.input, output=args.output, seed=args.seed)
        print(f"wrote {tree.count()} nodes to {args.output}/nodes")
    else:
        result = find_job(args.job)(spark, args.input)
        result.write.mode("overwrite").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")


if __name__ == "__main__":
    main()

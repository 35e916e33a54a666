"""Command-line interface. See `python -m creaseline --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creaseline.ingest.csv_lines import load_lines
from creaseline.ingest.landed_files import read_lines
from creaseline.plans.audit import audit_layers
from creaseline.plans.layers import Layers
from creaseline.plans.refresh import Refresh
from creaseline.registry import discover_queries
from creaseline.schemas import RAW_TABLES
from creaseline.session import build_session
from creaseline.sources.catalog import DEFAULT_FORMAT, Namespace


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    target = Namespace(spark, args.namespace, args.location, args.format)
    table = f"bronze_{args.kind}"
    loaded = load_lines(read_lines(spark, args.files), RAW_TABLES[table], target, table)
    return loaded.groupBy("status").count()


def _layers(spark: SparkSession, args: argparse.Namespace) -> Layers:
    bronze = Namespace(spark, args.namespace, args.location, args.format)

    def resolve_namespace(
        layer: str, name: str | None, location: str | None
    ) -> Namespace:
        if name or location:
            return Namespace(
                spark, name or f"{bronze.name}_{layer}", location, args.format
            )
        return bronze.layer(layer)

    silver = resolve_namespace("silver", args.silver, args.silver_location)
    return Layers(
        bronze, silver, resolve_namespace("gold", args.gold, args.gold_location)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layers = _layers(spark, args)
    refresh = Refresh(layers.bronze, args.resume, layers.silver, layers.gold)
    matches = args.matches or layers.bronze.find("bronze_matches")
    refresh.publish_silver(
        matches, args.deliveries or layers.bronze.find("bronze_deliveries")
    )
    refresh.publish_gold()
    return refresh.report()


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layers = _layers(spark, args)
    return audit_layers(layers.silver, layers.gold)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _layers(spark, args).rebuild(args.layer)
    return _audit(spark, args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = read_lines(spark, args.match_files), read_lines(spark, args.delivery_files)
    return _layers(spark, args).ingest(*lines)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = discover_queries()[args.query](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument("--namespace", required=True, help="NAME or CATALOG.NAME")
    base_parser.add_argument(
        "--location", help="folder of the namespace, if the catalog lacks it"
    )
    base_parser.add_argument(
        "--format", default=DEFAULT_FORMAT, help="table format (%(default)s)"
    )

    layer_parser = argparse.ArgumentParser(add_help=False, parents=[base_parser])
    for layer in ("silver", "gold"):
        layer_parser.add_argument(
            f"--{layer}", help=f"namespace of its own (NAMESPACE_{layer})"
        )
        layer_parser.add_argument(
            f"--{layer}-location", help="folder of that namespace"
        )

    parser = argparse.ArgumentParser(
        "creaseline", description="Ball-by-ball cricket analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe every query")

    run = commands.add_parser("run", help="run one query on a folder of raw tables")
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument("--output", help="new folder for the whole result, as Parquet")
    run.set_defaults(job=_run)

    load = commands.add_parser(
        "load", parents=[base_parser], help="load CSV files into a bronze table"
    )
    load.add_argument("kind", choices=["matches", "deliveries"])
    load.add_argument("files", help="a file, folder or pattern")
    load.set_defaults(job=_load)

    refresh = commands.add_parser(
        "refresh", parents=[layer_parser], help="rebuild silver and gold"
    )
    refresh.add_argument("--matches", help="bronze table (NAMESPACE.bronze_matches)")
    refresh.add_argument(
        "--deliveries", help="bronze table (NAMESPACE.bronze_deliveries)"
    )
    refresh.add_argument("--resume", action="store_true", help="finish the last run")
    refresh.set_defaults(job=_refresh)

    rebuild = commands.add_parser(
        "rebuild", parents=[layer_parser], help="rebuild one layer alone"
    )
    rebuild.add_argument("layer", choices=["silver", "gold"])
    rebuild.set_defaults(job=_rebuild)

    audit = commands.add_parser(
        "audit", parents=[layer_parser], help="check the published tables"
    )
    audit.set_defaults(job=_audit)

    ingest = commands.add_parser(
        "ingest", parents=[layer_parser], help="take CSV files up to gold"
    )
    ingest.add_argument("match_files")
    ingest.add_argument("delivery_files")
    ingest.set_defaults(job=_ingest)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:28} {query.__doc__}"
                for name, query in discover_queries().items()
            )
        )
    else:
        args.job(build_session(), args).show(truncate=False)

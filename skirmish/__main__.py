"""Command line: ``python -m skirmish`` with ``import``, ``filter-moves`` or ``analyse``."""

import argparse
import logging

from pyspark.sql import SparkSession

from skirmish.operators.tournaments import TOURNAMENT_DEPTH
from skirmish.plans.csv_import import import_csv_rosters
from skirmish.plans.full_analysis import full_analysis_run
from skirmish.sources.rosters import filter_csv_moves, read_large_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skirmish")
    subparsers = parser.add_subparsers(dest="command", required=True)

    import_cmd = subparsers.add_parser(
        "import", help="start a data folder from roster CSV files"
    )
    import_cmd.add_argument(
        "csv_path", help="a CSV file, or a folder or pattern of them"
    )
    import_cmd.add_argument("data_dir", help="the folder to write the tables to")
    import_cmd.add_argument("--move-cache", help="JSON move caches to start from")
    import_cmd.add_argument(
        "--one-roster",
        action="store_true",
        help="read the files as parts of one large roster",
    )

    filter_cmd = subparsers.add_parser(
        "filter-moves", help="copy CSV files with their legal moves"
    )
    filter_cmd.add_argument(
        "csv_path", help="a CSV file, or a folder or pattern of them"
    )
    filter_cmd.add_argument(
        "data_dir", help="the folder that holds the species responses"
    )
    filter_cmd.add_argument("output_dir", help="a new folder for the filtered CSV")

    analyse_cmd = subparsers.add_parser(
        "analyse", help="run the full analysis, or carry on with it"
    )
    analyse_cmd.add_argument("data_dir", help="the folder that holds the input tables")
    analyse_cmd.add_argument("output_dir", help="the folder for results and models")
    analyse_cmd.add_argument("--seed", type=int, default=42)
    analyse_cmd.add_argument(
        "--tournament-depth",
        type=int,
        default=TOURNAMENT_DEPTH,
        help="tree depth, at most 30",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skirmish").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("skirmish")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    if args.command == "import":
        import_csv_rosters(
            spark, args.csv_path, args.data_dir, args.move_cache, args.one_roster
        )
    elif args.command == "filter-moves":
        responses = spark.read.parquet(f"{args.data_dir}/species_responses.parquet")
        filter_csv_moves(
            read_large_files(spark, args.csv_path), responses, args.output_dir
        )
    else:
        outputs = full_analysis_run(
            spark, args.data_dir, args.output_dir, args.seed, args.tournament_depth
        )
        outputs.show(truncate=False)
        ranking = spark.read.parquet(f"{args.output_dir}/effectiveness_ranking")
        ranking.select("rank", "species", "effectiveness_score", "win_rate").sort(
            "rank"
        ).show(20)


if __name__ == "__main__":
    main()

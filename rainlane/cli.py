"""Command-line interface: one subcommand per job, with options mapped to the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.operators.matrices import DegenerateDataError
from rainlane.operators.scenarios import Conditions, Percentiles
from rainlane.operators.validation import InvalidInputError
from rainlane.plans import (
    dashboard,
    delivered_gold,
    end_to_end,
    factors,
    gold,
    ingest,
    models,
    profiles,
    risk,
    synthetic,
    traffic,
    updates,
    weather,
)
from rainlane.queries.registry import discover_queries
from rainlane.runtime import build_session
from rainlane.sources.csv_tables import MULTILINE_CONF_KEY
from rainlane.sources.files import write_parquet
from rainlane.streaming import ingest as live_ingest
from rainlane.streaming import pairing, summaries
from rainlane.streaming.feeds import FileSource, StreamSink

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_OUTPUT_TARGET_OPTIONS = ("every", "daily", "ids_per_partition", "retention_hours")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rainlane").setLevel(logging.INFO)
    settings = {MULTILINE_CONF_KEY: "true"} if options.pop("multiline_csv") else {}
    try:
        result = job(
            build_session(master=options.pop("master"), settings=settings), **options
        )
    except (InvalidInputError, DegenerateDataError) as exc:
        log.error("%s", exc)
        return 1
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        "rainlane", description="Traffic and weather jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    parser.add_argument(
        "--multiline-csv",
        action="store_true",
        help="CSV inputs hold line breaks inside quotes; each file is then read by one task",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, job: Job, *paths: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "'")
        sub = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        sub.set_defaults(job=job)
        for path in paths:
            sub.add_argument(path)
        return sub

    _add_preparation_commands(add_command)
    _add_analysis_commands(add_command)
    _add_streaming_commands(add_command)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=sorted(discover_queries()))
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="write the result here as Parquet")
    return parser


def _add_preparation_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    for name, job in [
        ("generate-traffic", synthetic.run_traffic_generation),
        ("generate-weather", synthetic.run_weather_generation),
    ]:
        sub = add_command(name, job, "output")
        sub.add_argument("--rows", type=int, required=True)
        sub.add_argument("--seed", type=int)

    sub = add_command("ingest", ingest.run_ingest, "source", "output")
    sub.add_argument("--kind", choices=ingest.SOURCE_COLUMNS)
    sub = add_command("check-uploads", ingest.run_upload_check, "source", "output")
    sub.add_argument("--strict", action="store_true")

    sub = add_command("clean-traffic", _clean_traffic, "source", "output")
    sub.add_argument(
        "--legacy", action="store_true", help="write the old one-city format"
    )
    sub.add_argument(
        "--drop-untimed", action="store_true", help="drop rows without a time"
    )
    sub.add_argument(
        "--by-city", action="store_true", help="fit statistics within each city"
    )
    sub.add_argument("--csv", action="store_true", help="also write silver as CSV")
    add_command("clean-weather", weather.run_weather_cleaning, "source", "output")

    merge = add_command("merge", gold.run_merge, "traffic", "weather", "output")
    merge.add_argument(
        "--zone", help="whose clocks zoned timestamps are read on; by default UTC"
    )
    merge.add_argument(
        "--legacy-ids", action="store_true", help="traffic ids in CSV are doubles"
    )
    sub = add_command(
        "merge-uploads",
        delivered_gold.run_delivered_merge,
        "traffic",
        "weather",
        "output",
    )
    sub.add_argument(
        "--strict", action="store_true", help="stop on absent columns or bad times"
    )
    for merge_parser in (merge, sub):
        merge_parser.add_argument(
            "--time-formats", nargs="+", help="further Spark datetime patterns"
        )
    add_command("city-hours", gold.run_city_hours, "traffic", "weather", "output")
    sub = add_command("export-months", gold.run_monthly_export, "source", "output")
    sub.add_argument(
        "--keep-others", action="store_true", help="replace only the source's months"
    )
    for sub in (
        add_command("upsert", updates.run_upsert, "traffic", "output"),
        add_command(
            "refresh-gold", updates.run_gold_refresh, "traffic", "weather", "output"
        ),
    ):
        sub.add_argument(
            "--updates", nargs="+", required=True, help="one path per batch"
        )
    add_command(
        "raw-to-risk", end_to_end.run_raw_to_risk, "traffic", "weather", "output"
    )


def _add_analysis_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    for name, job in [
        ("overview", profiles.run_overview),
        ("speed-quantiles", profiles.run_speed_quantiles),
        ("thresholds", risk.run_threshold_fit),
        ("scenario-rows", risk.run_scenario_export),
        ("factor-scores", factors.run_factor_scoring),
        ("city-factors", factors.run_city_factor_models),
        ("accident-model", models.run_accident_model),
        ("level-model", models.run_level_model),
        ("weather-regimes", models.run_weather_regimes),
    ]:
        add_command(name, job, "source", "output")
    sub = add_command("profile", profiles.run_raw_profile, "source", "output")
    sub.add_argument(
        "--brief", action="store_true", help="write only one row per column"
    )
    sub = add_command(
        "profile-uploads", profiles.run_delivery_profile, "source", "output"
    )
    sub.add_argument("--kind", choices=ingest.SOURCE_COLUMNS)
    add_command(
        "backtest",
        models.run_accident_backtest,
        "archive",
        "traffic",
        "weather",
        "output",
    )
    sub = add_command("box-plots", profiles.run_box_plots, "source", "output")
    sub.add_argument("--columns", nargs="+")
    sub = add_command("dashboard", dashboard.run_dashboard, "source", "output")
    sub.add_argument("--bins", type=int)

    sub = add_command("bootstrap", _bootstrap, "source", "output")
    sub.add_argument(
        "--scenario",
        nargs=2,
        action="append",
        metavar=("NAME", "CONDITION"),
        help="a SQL condition on a row; standard ones then run only if named",
    )
    sub.add_argument(
        "--standard", nargs="+", metavar="NAME", help="only these standard scenarios"
    )
    sub.add_argument("--iterations", type=int)
    sub.add_argument("--fraction", type=float)
    sub.add_argument("--seed", type=int)
    sub.add_argument("--brief", action="store_true", help="write only the summary")

    sub = add_command("simulate", _simulate, "source", "output")
    run_metavar = ("SCENARIO", "ITERATIONS", "FRACTION")
    sub.add_argument(
        "--run", nargs=3, action="append", required=True, metavar=run_metavar
    )
    sub.add_argument("--seed", type=int)

    sub = add_command("factors", factors.run_factor_analysis, "source", "output")
    sub.add_argument("--variables", nargs="+")
    sub.add_argument("--factors", type=int)
    sub.add_argument("--names", nargs="+")


def _add_streaming_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    def add_stream(
        name: str, job: Job, sources: Sequence[str], *paths: str
    ) -> argparse.ArgumentParser:
        def run(spark: SparkSession, output: str, **options) -> DataFrame:
            sink_options = {
                key: options.pop(key)
                for key in _OUTPUT_TARGET_OPTIONS
                if key in options
            }
            files_per_batch = options.pop("files")
            archive_dir = options.pop("move_finished_to", None)
            options.update(
                {
                    source: FileSource(options[source], files_per_batch, archive_dir)
                    for source in sources
                }
            )
            return job(StreamSink(spark, output, **sink_options), **options)

        run.__doc__ = job.__doc__
        sub = add_command(name, run, *sources, *paths, "output")
        sub.add_argument(
            "--files",
            type=int,
            default=FileSource.files_per_batch,
            help="files per batch",
        )
        sub.add_argument(
            "--move-finished-to", help="an archive folder for files that were read"
        )
        sub.add_argument("--every", help="keep running, e.g. every '5 minutes'")
        sub.add_argument(
            "--monthly", dest="daily", action="store_false", help="not by day"
        )
        sub.add_argument(
            "--ids-per-partition", type=int, help="width of the stored id ranges"
        )
        sub.add_argument(
            "--retention-hours", type=float, help="how long replaced files stay"
        )
        return sub

    sub = add_stream("stream-ingest", live_ingest.stream_csv_ingest, ["source"])
    sub.add_argument("--kind", choices=ingest.SOURCE_COLUMNS)
    add_stream(
        "stream-clean", live_ingest.stream_traffic_cleaning, ["source"], "history"
    )
    add_stream("stream-merge", pairing.stream_merge, ["traffic", "weather"])
    add_stream(
        "stream-risk", pairing.stream_daily_risk, ["traffic", "weather"], "archive"
    )
    add_stream("stream-hourly", summaries.stream_hourly_traffic, ["source"])
    add_stream(
        "stream-episodes", summaries.stream_weather_episodes, ["source"], "archive"
    )
    add_stream("stream-updates", summaries.stream_updates, ["source"])


def _clean_traffic(
    spark: SparkSession, legacy: bool = False, drop_untimed: bool = False, **options
) -> DataFrame:
    """Clean a raw traffic feed into ``silver``, and save the ``statistics`` fitted for it."""
    rules = traffic.LEGACY_RULES if legacy else traffic.DEFAULT_RULES
    rules = replace(rules, fill_times=not drop_untimed)
    return traffic.run_traffic_cleaning(spark, rules=rules, **options)


def _bootstrap(
    spark: SparkSession,
    scenario: Sequence[list[str]] = (),
    standard: Sequence[str] = (),
    **options
) -> DataFrame:
    """Bootstrap accident and congestion rates into ``summary``, ``rates`` and ``histograms``."""
    custom = {name: F.expr(condition) for name, condition in scenario}
    build_standard = (
        risk.select_standard_scenarios(standard)
        if custom or standard
        else risk.extreme_scenarios
    )

    def build_conditions(percentiles: Percentiles) -> Conditions:
        return {**build_standard(percentiles), **custom}

    return risk.run_bootstrap(spark, conditions=build_conditions, **options)


def _simulate(spark: SparkSession, run: Sequence[list[str]], **options) -> DataFrame:
    """Bootstrap standard scenarios by name, each with its own iterations and fraction."""
    runs = [
        risk.SimulationRun(name, int(iterations), float(fraction))
        for name, iterations, fraction in run
    ]
    return risk.run_simulation(spark, runs=runs, **options)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame:
    """Run a registered query on a directory containing the standard tables."""
    result = discover_queries()[name](spark, data_dir)
    return write_parquet(result, output) if output else result

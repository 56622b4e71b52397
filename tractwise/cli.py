"""Prepare public datasets for disaster analysis, and query them."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tractwise.jobs import all_jobs
from tractwise.plans import ingest
from tractwise.plans.features import load_features
from tractwise.plans.rebuild import DATASETS, FIRST_RUN, rebuild_all_datasets
from tractwise.plans.report_search import DEFAULT_HITS, search
from tractwise.session import build_session
from tractwise.sources.downloads import HttpDownloads
from tractwise.sources.feature_service import HttpPages
from tractwise.sources.inputs import create_literal_df
from tractwise.sources.shapefile import register_shapefile_reader
from tractwise.storage.files import FileStore
from tractwise.storage.folders import qualify
from tractwise.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tractwise").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tractwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(handler, *dir_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.strip("_"), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in dir_options:
            help_text = {
                "--input": "the folder of the input tables",
                "--output": "the warehouse folder",
            }[option]
            subparser.add_argument(option, required=True, help=help_text)
        return subparser

    add_command(_jobs)

    rebuild_parser = add_command(_rebuild, "--input", "--output")
    rebuild_parser.add_argument(
        "--datasets",
        nargs="+",
        choices=DATASETS,
        default=list(DATASETS),
        metavar="DATASET",
    )
    rebuild_parser.add_argument(
        "--run-id",
        default=FIRST_RUN,
        help="the same id resumes a run, a new one starts afresh",
    )

    run_parser = add_command(_run, "--input", "--output")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")

    services_parser = add_command(_services, "--output")
    services_parser.add_argument(
        "addresses",
        nargs="+",
        metavar="URL",
        help="the query address of a map service layer",
    )
    services_parser.add_argument(
        "--dataset",
        choices=ingest.FEATURE_DATASETS,
        help="type the features as this dataset",
    )

    links_parser = add_command(_links, "--output")
    links_parser.add_argument(
        "addresses", nargs="+", metavar="URL", help="the address of an index page"
    )

    load_parser = add_command(_load, "--output")
    load_parser.add_argument("dataset", choices=ingest.JSON_DATASETS)
    load_parser.add_argument("folder")
    load_parser.add_argument(
        "--pattern",
        default=r".*\.(geo)?json(\.gz)?",
        help="a regular expression for the whole path",
    )

    sql_parser = add_command(_sql, "--output")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show"
    )

    search_parser = add_command(_search, "--output")
    search_parser.add_argument("question")
    search_parser.add_argument("--limit", type=int, default=DEFAULT_HITS)

    add_command(_superseded, "--output")
    return parser


def _jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job_func in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job_func).splitlines()[0]}")


def _rebuild(arguments: argparse.Namespace) -> int:
    """Rebuild datasets from their raw sources, skipping those already completed in this run."""
    counts_df = rebuild_all_datasets(
        _session(),
        arguments.input,
        arguments.output,
        arguments.datasets,
        arguments.run_id,
    )
    row_counts = dict(sorted(counts_df.collect()))
    for dataset, row_count in row_counts.items():
        print(f"{dataset:28}{'failed' if row_count is None else row_count}")
    return int(None in row_counts.values())


def _run(arguments: argparse.Namespace) -> None:
    """Run one job and write its result to the table result_JOB."""
    warehouse = Warehouse(_session(), arguments.output)
    job_func = all_jobs()[arguments.job]
    writes_tables = "output_dir" in inspect.signature(job_func).parameters
    result_df = job_func(
        warehouse.spark,
        arguments.input,
        **({"output_dir": warehouse.root} if writes_tables else {}),
    )
    warehouse.table(f"result_{arguments.job}").replace(result_df).show()


def _services(arguments: argparse.Namespace) -> None:
    """Ingest all features from map services into a table."""
    warehouse = Warehouse(_session(), arguments.output)
    service_rows = [(arguments.dataset, url) for url in arguments.addresses]
    urls_df = create_literal_df(
        warehouse.spark, service_rows, "dataset string, service_url string"
    )
    if arguments.dataset:
        load_features(
            ingest.FEATURE_DATASETS[arguments.dataset], urls_df, HttpPages(), warehouse
        ).show()
    else:
        ingest.ingest_services(urls_df, HttpPages(), warehouse).show()


def _links(arguments: argparse.Namespace) -> None:
    """Download and ingest the life expectancy files linked from index pages."""
    warehouse = Warehouse(_session(), arguments.output)
    urls_df = create_literal_df(
        warehouse.spark, [(url,) for url in arguments.addresses], "url string"
    )
    ingest.ingest_linked_files(urls_df, HttpDownloads(), warehouse).show()


def _load(arguments: argparse.Namespace) -> None:
    """Load JSON files from a directory into a dataset's typed table."""
    warehouse = Warehouse(_session(), arguments.output)
    file_store = FileStore(qualify(warehouse.spark, arguments.folder))
    ingest.load_json_folder(
        file_store, arguments.pattern, arguments.dataset, warehouse
    ).show()


def _sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    warehouse = Warehouse(_session(), arguments.output)
    warehouse.register_views()
    register_shapefile_reader(warehouse.spark)
    warehouse.spark.sql(arguments.statement).show(arguments.rows, truncate=60)


def _search(arguments: argparse.Namespace) -> None:
    """Query the index built by the report_search_index job."""
    index_df = Warehouse(_session(), arguments.output).table("report_index").read()
    search(index_df, arguments.question, limit=arguments.limit).show(
        arguments.limit, truncate=200, vertical=True
    )


def _superseded(arguments: argparse.Namespace) -> None:
    """List the directories of superseded table versions, which are safe to delete."""
    warehouse = Warehouse(_session(), arguments.output)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).superseded_folders():
            print(folder)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()

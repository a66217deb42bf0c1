"""Command-line interface: run any job by name, or query the lake with SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crm_lake.jobs import JOBS
from crm_lake.plans.deals.report import register_views
from crm_lake.plans.defaults import EXAMPLE_OPTIONS
from crm_lake.session import build_session
from crm_lake.sources.catalog import ALL_TABLES
from crm_lake.sources.lake import has_table, read_history, read_table
from crm_lake.sources.provider import Provider, create_token_reader

# Parameters that only Python callers can supply.
_HOOK_PARAMETERS = ("fetch", "before_commit")
_PROVIDER_OPTIONS = {
    "retries": "how often a throttled or failed request is sent again",
    "first_delay": "seconds before the first retry, doubling after that, unless the provider names a wait",
    "timeout": "seconds that one request may take",
    "interval_header": "the header in which the provider states its rate-limit interval in milliseconds",
}


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run one SQL statement against the tables in `data_dir` and the `current_records` and `deal_report` views."""
    for table in ALL_TABLES:
        if has_table(spark, data_dir, table):
            read_table(spark, data_dir, table).createOrReplaceTempView(table.name)
    register_views(read_history(spark, data_dir))
    return spark.sql(statement)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job parameter as a CLI argument. If its default is only an example, the argument is required."""
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    if name == "provider":
        parser.add_argument(
            "--provider-url",
            required=True,
            help="the base address of the provider's API",
        )
        parser.add_argument(
            "--tokens-dir",
            required=True,
            help="a folder on every executor, a file per tenant",
        )
        for option, help_text in _PROVIDER_OPTIONS.items():
            option_default = getattr(Provider, option)
            parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(option_default),
                default=option_default,
                help=help_text,
            )
    elif default is parameter.empty and parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(flag, required=True)
    elif default is parameter.empty:
        parser.add_argument(name)
    elif default in EXAMPLE_OPTIONS:
        parser.add_argument(flag, required=True, help=f"such as {default}")
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, int | float):
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
    elif parameter.annotation in (Sequence[str], Sequence[str] | None):
        parser.add_argument(flag, nargs="+", default=default)
    elif name not in _HOOK_PARAMETERS:
        parser.add_argument(flag, default=default)


def _add_job(subparsers, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        _add_option(parser, parameter)
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print without --output"
    )
    parser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's parameters."""
    parser = argparse.ArgumentParser(prog="crm-lake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS.values(), sql):
        _add_job(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    show_limit = options.pop("show")
    if "provider_url" in options:
        provider_options = {option: options.pop(option) for option in _PROVIDER_OPTIONS}
        options["provider"] = Provider(
            options.pop("provider_url"),
            create_token_reader(options.pop("tokens_dir")),
            **provider_options,
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(show_limit, truncate=60)

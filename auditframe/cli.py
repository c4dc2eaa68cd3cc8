"""The command line: every job and report, for schedulers and for people."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditframe.audit import jobs
from auditframe.audit.ledger import OUTPUTS, SUMMARY, Ledger
from auditframe.audit.pools import get_traceable_components
from auditframe.audit.roster import build_audit_roster
from auditframe.catalog import Query, all_queries
from auditframe.functions.periods import is_period, previous_period
from auditframe.history.upkeep import migrate_ledger, upsert_summaries
from auditframe.joblog.events import REJECTED
from auditframe.joblog.reports import aggregate_run_events
from auditframe.plans.policy import (
    CAP,
    FILL,
    LEGACY,
    PAYOUT_LIMIT,
    STAGES,
    STANDARD,
    Policy,
)
from auditframe.session import build_session
from auditframe.sources.loads import compact
from auditframe.sources.store import Store
from auditframe.sources.tables import Sources, read_stream
from auditframe.streaming import monitors, opinions, pools
from auditframe.streaming.runner import Blocks
from auditframe.workload.feeds import consolidate
from auditframe.workload.matrix import refresh_matrix, store_matrix_of_feeds

EXIT_REJECTED = 3

_STREAMS = (
    "payment-pools",
    "pool-sizes",
    "fast-track-sample",
    "medical-pool",
    "workload",
    "runs",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 0, or 3 if the cap guard rejects an audit."""
    options = _build_parser().parse_args(argv)
    if options.command is _list:
        return _list()
    return options.command(build_session(options.master), options) or 0


def _audit(spark: SparkSession, options: Namespace) -> int:
    """Draw a month's sample and store it with its summary."""
    job = jobs.redraw_month if options.redraw else jobs.run_audit
    sources = _sources(spark, options)
    ledger = Ledger(spark, options.store)
    return _report_results(
        [job(sources, ledger, options.month, _build_policy(options), options.seed)]
    )


def _dry_run(spark: SparkSession, options: Namespace) -> int:
    """List what would block a month's audit, storing nothing."""
    stored, _ = Ledger(spark, options.store).outputs()
    blockers = jobs.dry_run(
        _sources(spark, options), stored, options.month, _build_policy(options)
    )
    _write_or_show(blockers, options)
    return 0 if blockers.isEmpty() else EXIT_REJECTED


def _backfill(spark: SparkSession, options: Namespace) -> int:
    """Audit every month that has candidates but nothing stored."""
    sources = _sources(spark, options)
    ledger = Ledger(spark, options.store)
    policy = _build_policy(options)
    return _report_results(
        jobs.backfill(sources, ledger, policy, options.seed, options.months_per_run)
    )


def _import_history(spark: SparkSession, options: Namespace) -> None:
    """Fill a new ledger from the audit_history and summary_history tables."""
    Ledger.create(spark, options.store).import_history(
        *_sources(spark, options).open(*OUTPUTS)
    )


def _delete_month(spark: SparkSession, options: Namespace) -> None:
    """Remove a month from both outputs of a ledger."""
    Ledger(spark, options.store).delete_period(options.month)


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Empty both outputs of a ledger, or start one without history."""
    Ledger.create(spark, options.store).reset()


def _migrate_amounts(spark: SparkSession, options: Namespace) -> None:
    """Turn a ledger's amounts from text into decimals."""
    migrate_ledger(Ledger(spark, options.store))


def _upsert_summaries(spark: SparkSession, options: Namespace) -> None:
    """Merge summary_history into a table of the latest summary per month and employee."""
    upsert_summaries(Store(spark, options.store), _sources(spark, options)[SUMMARY])


def _build_matrix(spark: SparkSession, options: Namespace) -> None:
    """Stack separate feed tables by position, and store the readings and their matrix."""
    feeds = [
        spark.read.parquet(at) if "/" in at else spark.table(at) for at in options.feeds
    ]
    store_matrix_of_feeds(Store(spark, options.store), feeds)


def _refresh_matrix(spark: SparkSession, options: Namespace) -> None:
    """Merge a delivery of workload feeds into a stored matrix."""
    readings = consolidate(_sources(spark, options)["workload_feeds"])
    refresh_matrix(Store(spark, options.store), options.name, readings)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a stored table current from files that arrive in INBOX/<table>/."""
    _start_stream(spark, options).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query."""
    query = all_queries()[options.name]
    stored = Ledger(spark, options.ledger).as_inputs() if options.ledger else {}
    arguments = {
        name: _parse_query_arg(query, name, text) for name, text in options.set
    }
    _write_or_show(
        query(spark, _sources(spark, options, **stored), **arguments), options
    )


def _list() -> int:
    """List the ready-made queries."""
    lines = (
        f"{name:32}{query.__doc__.splitlines()[0]}\n"
        for name, query in all_queries().items()
    )
    print("".join(lines), end="")
    return 0


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show or export a stored table."""
    if options.name in OUTPUTS:
        rows = Ledger(spark, options.store).outputs()[OUTPUTS.index(options.name)]
    else:
        rows = Store(spark, options.store).read(options.name)
    _write_or_show(rows, options)


def _runs(spark: SparkSession, options: Namespace) -> None:
    """Show a ledger's runs, with the error condition and SQLSTATE of those that failed."""
    _write_or_show(
        aggregate_run_events(Ledger(spark, options.store).log.events()).orderBy(
            "run_id"
        ),
        options,
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a stored table in evenly sized files."""
    compact(Store(spark, options.store).table(options.name))


def _start_stream(spark: SparkSession, options: Namespace) -> StreamingQuery:
    sources = _sources(spark, options)
    target = {"store": Store(spark, options.store), "every": options.every}
    by_id = target | ({"blocks": Blocks(*options.blocks)} if options.blocks else {})

    def arriving(table: str) -> DataFrame:
        return read_stream(
            spark, f"{options.inbox}/{table}", table, options.files_per_batch
        )

    match options.name:
        case "payment-pools":
            return pools.route_payments(arriving("payments"), **target)
        case "pool-sizes":
            streams = arriving("payments"), arriving("dashboard")
            return pools.count_pools(*streams, build_audit_roster(sources), **target)
        case "fast-track-sample":
            payments = arriving("payments")
            roster = build_audit_roster(sources)
            return pools.sample_fast_track(
                payments, roster, seed=options.seed, **target
            )
        case "medical-pool":
            streams = arriving("medical_decisions"), arriving("dashboard")
            return opinions.match_opinions(
                *streams, get_traceable_components(sources), **by_id
            )
        case "workload":
            return monitors.track_workload(arriving("workload_feeds"), **target)
        case _:
            return monitors.track_runs(arriving("run_events"), **by_id)


def _sources(spark: SparkSession, options: Namespace, **tables: DataFrame) -> Sources:
    return Sources(spark, options.sources, **(tables | dict(options.table)))


def _build_policy(options: Namespace) -> Policy:
    policy = (LEGACY if options.legacy else STANDARD).with_quotas(**dict(options.quota))
    return replace(
        policy,
        cap=options.cap,
        payout_limit=options.payout_limit,
        favourable_opinions_only=options.favourable_only,
    )


def _report_results(results: Sequence[jobs.AuditResult]) -> int:
    for result in results:
        verdict = result.verdict
        months = ", ".join(map(str, result.periods))
        print(
            f"run {result.run_id} for {months} {verdict.outcome}: {verdict.new_rows} cases drawn,"
            f" {verdict.groups_over_cap} employee-months over the cap"
        )
    return (
        EXIT_REJECTED
        if any(result.verdict.outcome == REJECTED for result in results)
        else 0
    )


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.format(options.format).option("header", True).save(options.output)
    else:
        rows.show(options.rows, truncate=40)


def _parse_query_arg(query: Query, name: str, text: str) -> object:
    """Read a query's argument as the type that its signature declares."""
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise SystemExit(
            f"{query.__name__} takes {', '.join(parameters) or 'nothing'}, not {name}"
        )
    declared = parameters[name].annotation
    kind = (get_args(declared) or [declared])[0]
    return datetime.fromisoformat(text) if kind is datetime else kind(text)


def _month(text: str) -> int:
    if not (text.isdecimal() and len(text) == 6 and is_period(int(text))):
        raise ArgumentTypeError("expected a month such as 201909")
    return int(text)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _quota(text: str) -> tuple[str, tuple[int | None, ...]]:
    stage, value = _pair(text)
    if stage not in STAGES or value.count("/") != 1:
        raise ArgumentTypeError("expected a quota such as refusal=3/1 or top_up=fill/0")
    return stage, tuple(FILL if n == "fill" else int(n) for n in value.split("/"))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="auditframe", description="Audit sampling and workload reports."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *option_groups: Callable) -> ArgumentParser:
        name = action.__name__.lstrip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(command=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    job = (_source_options, _store_option)
    audit = command(_audit, *job, _month_option, _policy_options, _seed_option)
    audit.add_argument("--redraw", action="store_true", help="replace the stored month")
    command(_dry_run, *job, _month_option, _policy_options, _output_options)
    backfill = command(_backfill, *job, _policy_options, _seed_option)
    backfill.add_argument("--months-per-run", type=int, default=12)
    command(_import_history, *job)
    command(_delete_month, _store_option).add_argument("month", type=_month)
    command(_reset, _store_option)
    command(_migrate_amounts, _store_option)
    command(_upsert_summaries, *job)
    matrix = command(_build_matrix, _store_option)
    matrix.add_argument(
        "feeds", nargs="+", metavar="FEED", help="Parquet path or catalog table"
    )
    command(_refresh_matrix, *job).add_argument(
        "name", help="name of the stored matrix"
    )
    command(_stream, *job, _stream_options, _seed_option)
    command(_query, _query_options, _source_options, _output_options)
    command(_list)
    command(_show, _store_option, _output_options).add_argument("name")
    command(_compact, _store_option).add_argument("name")
    command(_runs, _store_option, _output_options)
    return parser


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument("--sources", metavar="FOLDER", help="folder of <table>.parquet")
    _add_repeatable_option(
        parser,
        "--table",
        _pair,
        "NAME=DB.TABLE",
        "take an input table from the catalog",
    )


def _store_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", "--ledger", required=True, metavar="PATH", help="output folder"
    )


def _month_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--month", type=_month, default=previous_period(), help="default: last"
    )


def _seed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seed", type=int, default=0, help="the same seed repeats a draw"
    )


def _policy_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cap", type=int, default=CAP, help="cases per employee and month"
    )
    parser.add_argument("--payout-limit", type=Decimal, default=PAYOUT_LIMIT)
    _add_repeatable_option(
        parser, "--quota", _quota, "STAGE=REGULAR/MEDICAL", "numbers, or 'fill'"
    )
    parser.add_argument(
        "--favourable-only", action="store_true", help="skip opinions to refuse"
    )
    parser.add_argument(
        "--legacy", action="store_true", help="draw and count as past audits did"
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=_STREAMS)
    parser.add_argument("--inbox", required=True)
    parser.add_argument(
        "--every", help="such as '10 minutes'; default: catch up and stop"
    )
    parser.add_argument("--files-per-batch", type=int)
    text = "partition by blocks of 2**BITS ids, in COUNT folders at most"
    parser.add_argument(
        "--blocks", type=int, nargs=2, metavar=("BITS", "COUNT"), help=text
    )


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see 'list'"
    )
    parser.add_argument(
        "--ledger", metavar="PATH", help="take history and log from this ledger"
    )
    _add_repeatable_option(
        parser, "--set", _pair, "NAME=VALUE", "an argument, such as period=201908"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="write all rows to this new folder"
    )
    parser.add_argument(
        "--format", default="parquet", help="parquet, csv, json, orc, ..."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def _add_repeatable_option(
    parser: ArgumentParser, flag: str, kind: Callable, form: str, text: str
) -> None:
    parser.add_argument(
        flag, type=kind, action="append", default=[], metavar=form, help=text
    )

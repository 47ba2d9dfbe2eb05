"""Retail customer analytics on Spark: from point-of-sale exports to a star schema and scores."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.errors import DataError, AcceptanceCheckError
from tillhouse.jobs import (
    erasure,
    incremental,
    ingest,
    load,
    nightly,
    publish,
    repair,
    scoring,
    setup,
    verify,
)
from tillhouse.queries.catalog import QUERIES
from tillhouse.session import build_session
from tillhouse.sources.database import ENVIRONMENT_PREFIX, Database
from tillhouse.sources.dataset import read_raw, read_star
from tillhouse.sources.export_folder import ExportFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import (
    CustomerTotals,
    EngagementTiers,
    SubscriptionChanges,
)
from tillhouse.streaming.exports import ExportIngest
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.monitoring import DailyRevenue, QualityMonitor
from tillhouse.streaming.purchases import CleanPurchases, FactLoad

STREAMS: dict[str, Callable[[Warehouse], StreamJob]] = {
    ExportIngest.name: ExportIngest,
    CleanPurchases.name: lambda warehouse: CleanPurchases(
        warehouse, warehouse.raw.read()
    ),
    FactLoad.name: lambda warehouse: FactLoad(warehouse, warehouse.star()),
    CustomerTotals.name: CustomerTotals,
    DailyRevenue.name: DailyRevenue,
    QualityMonitor.name: lambda warehouse: QualityMonitor(
        warehouse, warehouse.raw.read()
    ),
    SubscriptionChanges.name: SubscriptionChanges,
    EngagementTiers.name: lambda warehouse: EngagementTiers(
        warehouse, warehouse.raw.read()
    ),
}

_ROWS_TO_SHOW = 100


def _setup(warehouse: Warehouse) -> None:
    """Create the namespaces, and drop and recreate all tables."""
    setup.reset_warehouse(warehouse)


def _adopt(warehouse: Warehouse, dataset: str) -> None:
    """Import a dataset's raw purchases and existing star schema, then score customers."""
    journal_entry = warehouse.journal.begin("adopt")
    warehouse.raw.replace(read_raw(warehouse.spark, dataset))
    setup.adopt_star(warehouse, read_star(warehouse.spark, dataset))
    incremental.refresh_features(warehouse)
    warehouse.journal.finish(journal_entry, warehouse.raw.version())


def _run(warehouse: Warehouse, exports: str, strict: bool) -> DataFrame:
    """Ingest CSV exports, clean them, score customers, load the star schema and verify it."""
    return load.csv_to_warehouse(
        warehouse, ExportFolder(warehouse.spark, exports), strict
    )


def _ingest(warehouse: Warehouse, exports: str, strict: bool) -> DataFrame:
    """Overwrite the raw table with the CSV exports that pass validation."""
    ingest.ingest_exports(warehouse, ExportFolder(warehouse.spark, exports), strict)
    return warehouse.export_verdicts.read()


def _load(warehouse: Warehouse, strict: bool, resume: bool) -> DataFrame:
    """Rebuild the star schema and the customer features from the raw table."""
    return load.FullLoad.from_raw_table(warehouse, strict, resume).run()


def _read(warehouse: Warehouse, path: str, schema: StructType) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


def _nightly(warehouse: Warehouse, feed: str) -> DataFrame:
    """Load a feed with the same results as a full load, preserving existing surrogate keys."""
    return nightly.nightly_load(warehouse, _read(warehouse, feed, schemas.FEED))


def _update(warehouse: Warehouse, feed: str) -> DataFrame:
    """Merge a feed into an imported star schema, upserting and rescoring customers."""
    return incremental.apply_feed(warehouse, _read(warehouse, feed, schemas.FEED))


def _release(warehouse: Warehouse, corrections: str) -> DataFrame:
    """Apply corrections to quarantined purchases and load those that now pass validation."""
    return nightly.release_rejected(
        warehouse, _read(warehouse, corrections, schemas.CORRECTIONS)
    )


def _settle(warehouse: Warehouse) -> DataFrame:
    """Move streamed facts into the star schema, including pending rows whose keys now resolve."""
    FactLoad(warehouse, warehouse.star()).settle()
    return verify.verify_load(warehouse)


def _erase(warehouse: Warehouse, requests: str) -> DataFrame:
    """Delete the listed customers from all tables and report the rows and revenue removed."""
    return erasure.erase_customers(
        warehouse, _read(warehouse, requests, schemas.ERASURE_REQUESTS)
    )


def _train(warehouse: Warehouse, feed: str, models: str) -> None:
    """Train the churn, spend and subscription models on the raw table and a feed not yet loaded."""
    scoring.train_models(
        warehouse.purchases(), _read(warehouse, feed, schemas.FEED), models
    )


def _score(warehouse: Warehouse, models: str) -> DataFrame:
    """Score all customers with the saved models and write the predictions."""
    return scoring.store_predictions(warehouse, warehouse.purchases(), models)


def _repair(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the dimensions and remap fact foreign keys to the surviving rows."""
    verify.require_loaded(warehouse)
    repair.deduplicate_dimensions(warehouse)
    return verify.verify_load(warehouse)


def _validate(warehouse: Warehouse) -> DataFrame:
    """Report row counts, nulls, revenue, dimension sizes and segment sizes."""
    return verify.validate_warehouse(warehouse)


def _accept(warehouse: Warehouse) -> None:
    """Show the acceptance checks and the ordered validation reports, and fail if any check fails."""
    checks_df = verify.accept_warehouse(warehouse)
    report_df = verify.validate_warehouse(warehouse)
    checks_df.show()
    report_df.show(report_df.count(), truncate=False)
    if failed_checks := [
        check.check_name for check in checks_df.filter("NOT passed").collect()
    ]:
        raise AcceptanceCheckError(f"failed checks: {', '.join(failed_checks)}")


def _publish(warehouse: Warehouse) -> DataFrame:
    """Publish the seven tables to the database at TILLHOUSE_JDBC_URL."""
    database = Database.from_environment()
    if database is None:
        raise SystemExit(f"error: {ENVIRONMENT_PREFIX}URL is not set")
    return publish.publish_warehouse(warehouse, database)


def _extract(warehouse: Warehouse, target: str) -> None:
    """Denormalize the star schema into a Parquet extract for BI, overwriting the previous one."""
    verify.require_loaded(warehouse)
    publish.write_extract(warehouse.star(), target)


def _obsolete(warehouse: Warehouse) -> None:
    """List superseded and uncommitted write directories. Delete them only when no job is running."""
    for table in warehouse.data_tables():
        for path in table.obsolete_paths():
            print(path)


def _sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL on raw.transactions and the analytics tables."""
    verify.require_loaded(warehouse)
    warehouse.register_views()
    return warehouse.spark.sql(statement)


def _stream(
    warehouse: Warehouse, job: str, landing: str, every: str | None
) -> DataFrame:
    """Run a streaming job on files arriving in a landing directory."""
    stream = STREAMS[job](warehouse)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    stream.start(stream.watch(landing), **trigger).awaitTermination()
    return stream.result()


def _query(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a predefined query against a warehouse or a dataset directory."""
    return QUERIES[name](warehouse.spark, warehouse.root)


_ARGUMENTS = {
    "dataset": {"help": "a folder of Parquet tables, as described in the README"},
    "exports": {"help": "a CSV file or a folder of them"},
    "feed": {"help": "a Parquet file or folder of feed rows"},
    "corrections": {"help": "a Parquet file or folder of corrections to raw rows"},
    "requests": {"help": "a Parquet file or folder with a customer_id column"},
    "models": {"help": "the folder of the stored models"},
    "target": {"help": "the folder for the extract"},
    "statement": {"help": "one SQL statement"},
    "job": {"choices": STREAMS},
    "landing": {"help": "the folder to watch"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of those below"},
    "--strict": {
        "action": "store_true",
        "help": "stop at a refused file or a rejected row",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the tables that a stopped load finished",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
}
_COMMANDS = {
    "setup": (_setup,),
    "adopt": (_adopt, "dataset"),
    "run": (_run, "exports", "--strict"),
    "ingest": (_ingest, "exports", "--strict"),
    "load": (_load, "--strict", "--resume"),
    "nightly": (_nightly, "feed"),
    "update": (_update, "feed"),
    "release": (_release, "corrections"),
    "settle": (_settle,),
    "erase": (_erase, "requests"),
    "train": (_train, "feed", "models"),
    "score": (_score, "models"),
    "repair": (_repair,),
    "validate": (_validate,),
    "accept": (_accept,),
    "publish": (_publish,),
    "extract": (_extract, "target"),
    "obsolete": (_obsolete,),
    "sql": (_sql, "statement"),
    "stream": (_stream, "job", "landing", "--every"),
    "query": (_query, "name"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("warehouse", help="the warehouse's folder")
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    subparsers.choices["query"].epilog = "\n".join(
        f"{n:30} {q.__doc__}" for n, q in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or write its result, and return the exit code."""
    arguments = vars(_parser().parse_args(argv))
    action, root, output = (
        arguments.pop(name) for name in ("action", "warehouse", "output")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = action(Warehouse(build_session(), root), **arguments)
        if result_df is not None and output:
            result_df.write.parquet(output)
        elif result_df is not None:
            result_df.show(_ROWS_TO_SHOW, truncate=60)
    except (DataError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0

"""Jobs that precompute a store for all companies and serve per-company lookups from that store alone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.companies import latest_names
from ledgerloom.operators.ratings import answer_requests, rate
from ledgerloom.operators.reports import chart_tables
from ledgerloom.operators.risk import assess_risk
from ledgerloom.plans.statements import statement_panel
from ledgerloom.session import run_concurrently, create_small_dataframe
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_table
from ledgerloom.stores.publication import SHARD_COMPANIES, Publication

EXAMPLE_REQUESTS = ("ZOVA9", "C2BW8", "NOSUCH", "N48GH", "zova9", "ZOVA9")


def prepare_lookups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shard_companies: int = SHARD_COMPANIES,
) -> DataFrame:
    """Store the panel and display data of all companies for lookups, and return their scores.

    Writes ``publication``: the ``panel`` and all ``publish_display`` outputs, sharded by symbol.
    """
    publication = Publication(Output(spark, output_dir), shard_companies)
    ratings = materialize(rate(statement_panel(spark, input_dir)), "ratings")
    publication.replace(
        ratings, latest_names(read_table(spark, input_dir, "companies"))
    )
    return publication.table("scores").read()


def look_up_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    symbols: Sequence[str] = EXAMPLE_REQUESTS,
    documents: bool = False,
    charts: bool = False,
) -> DataFrame:
    """Look up the stored panel rows and ratings for each requested symbol.

    ``input_dir`` is the output directory of ``prepare_lookups``, ``merge_delivery`` or ``refresh_and_republish``. Reads
    only the shards for these symbols and no input tables. Writes and returns ``answers``, and reports misses in
    ``unknown_symbols``. With ``documents``, also writes ``requested_snapshots`` and ``requested_trends``. With
    ``charts``, also writes ``risk_assessment`` and the trend, metric, radar, structure and benchmark tables.
    """
    publication = Publication(Output(spark, input_dir))
    output = Output(spark, output_dir)
    requests = create_small_dataframe(
        spark, "request_no int, symbol string", enumerate(symbols, 1)
    )
    panel, scores = (
        publication.table(name).look_up(symbols) for name in ("panel", "scores")
    )
    write_tasks = [
        partial(output.parquet, "answers", answer_requests(requests, panel, scores)),
        partial(
            output.csv,
            "unknown_symbols",
            requests.join(scores, "symbol", "anti").select(requests.columns),
        ),
    ]
    for name in ("snapshots", "trends") if documents else ():
        write_tasks.append(
            partial(
                output.json,
                f"requested_{name}",
                publication.table(name).look_up(symbols),
            )
        )
    if charts:
        tables = chart_tables(panel) | {"risk_assessment": assess_risk(panel)}
        write_tasks += [
            partial(output.parquet, name, df) for name, df in tables.items()
        ]
    return run_concurrently(spark, *write_tasks)[0]


def prepare_and_look_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    symbols: Sequence[str] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Run ``prepare_lookups`` for all companies, then run ``look_up_companies`` on its output."""
    store_dir = Output(spark, output_dir).location
    prepare_lookups(spark, input_dir, store_dir)
    return look_up_companies(spark, store_dir, store_dir, symbols=symbols)

"""Report on selected companies without processing the whole market."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators import reports
from ledgerloom.operators.lines import valid_lines
from ledgerloom.operators.panel import reported_levels, yearly_growth
from ledgerloom.plans.segments import stored_assignments
from ledgerloom.plans.statements import company_history
from ledgerloom.session import run_concurrently, create_small_dataframe
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_table

EXAMPLE_WATCHLIST = (
    "ZOVA9",
    "C2BW8",
    "CZ7ZP",
    "HJGT6",
    "N02KC",
    "N48GH",
    "ZOVA9",
    "NOSUCH",
)


def report_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    symbols: Sequence[str] = EXAMPLE_WATCHLIST,
    charts: bool = False,
) -> DataFrame:
    """Report the score, risks, segment and key indicators of the requested companies.

    Writes ``company_report`` and ``symbols_without_panel``, and returns the former. With ``charts``, also writes the
    trend, metric, radar, growth, structure and benchmark tables. The symbol filter is pushed down to every table scan.

    If the panel job's output in ``input_dir`` is up to date, metrics are read from it. In that case only the growth
    chart reads statement lines, because it must distinguish a missing year from a zero value.
    """
    output = Output(spark, output_dir)
    is_requested = col("symbol").isin(list(symbols))
    companies = read_table(spark, input_dir, "companies").where(is_requested)
    panel = materialize(company_history(spark, input_dir, symbols=symbols), "requested")
    symbols_df = create_small_dataframe(
        spark, "symbol string", [(symbol,) for symbol in dict.fromkeys(symbols)]
    )
    assignments = stored_assignments(spark, input_dir).where(is_requested)

    tables = {
        "company_report": reports.company_reports(panel, companies, assignments),
        "symbols_without_panel": symbols_df.join(panel, "symbol", "anti"),
    }
    if charts:
        lines = read_table(spark, input_dir, "statement_lines").where(is_requested)
        tables |= reports.chart_tables(panel) | {
            "growth_series": yearly_growth(reported_levels(valid_lines(lines)))
        }
    return run_concurrently(
        spark, *(partial(output.parquet, name, df) for name, df in tables.items())
    )[0]

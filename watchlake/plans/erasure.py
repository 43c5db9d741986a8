"""Account erasure across all lake tables that contain user-level data."""

import logging
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    length,
    lit,
    lower,
    octet_length,
    translate,
    trim,
    when,
)

from watchlake.functions.events import has_user
from watchlake.plans.all_time import compact_user_partitions
from watchlake.plans.gold import update_gold
from watchlake.plans.silver import get_affected_dates
from watchlake.sources.lake import Lake
from watchlake.sources.parquet_table import ParquetTable
from watchlake.sources.scratch import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Counts of accounts requested for erasure and of rows deleted from each layer."""

    accounts: int
    bronze_rows: int
    silver_rows: int


def account() -> Column:
    """Normalize `user_id` to an account ID by trimming spaces and lowercasing ASCII letters."""
    user_id = trim("user_id")
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = length(user_id) == octet_length(user_id)
    ascii_lowered = translate(user_id, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(user_id)).otherwise(ascii_lowered)


def find_dormant_accounts(bronze: DataFrame, since: str) -> DataFrame:
    """Return each `account` with no records ingested at or after `since`."""
    return (
        bronze.filter(has_user())
        .groupBy(account().alias("account"))
        .agg(bool_and(col("_ingestion_ts") < since).alias("is_dormant"))
        .filter("is_dormant")
        .select("account")
    )


def erase_accounts(lake: Lake, accounts: DataFrame) -> ErasureReport:
    """Delete the accounts' rows and update Gold as if they had never existed.

    Bronze is erased last, so retrying an interrupted erasure finds the same accounts and dates.
    The account list and all staged copies are deleted at the end.
    """
    lake.bronze.recover()
    with Workspace(lake.spark) as workspace:
        accounts = workspace.save(accounts.select("account").distinct())
        bronze_dates = get_affected_dates(
            _join_accounts(lake.bronze.read(), accounts, "left_semi")
        )
        silver_rows, silver_dates = _erase_from_table(lake.silver, accounts)
        if affected_dates := sorted({*bronze_dates, *silver_dates}):
            update_gold(lake, affected_dates)
            compact_user_partitions(lake.tallies)
        _erase_from_table(lake.quarantine, accounts)
        _erase_from_table(lake.increments, accounts)
        report = ErasureReport(
            accounts.count(), _erase_from_table(lake.bronze, accounts)[0], silver_rows
        )
    log.info("%s", report)
    return report


def _erase_from_table(
    table: ParquetTable, accounts: DataFrame
) -> tuple[int, list[str]]:
    """Delete the accounts' rows and return the deleted row count and the rewritten partitions."""
    table.recover()
    rows_to_delete = _join_accounts(table.read(), accounts, "left_semi")
    partition_col = col(table.partition_by) if table.partition_by else lit(None)
    counts = dict(
        rows_to_delete.groupBy(partition_col.cast("string")).count().collect()
    )
    row_count = sum(counts.values())
    if not row_count:
        return 0, []
    if table.partition_by is None:
        table.rewrite(_join_accounts(table.read(), accounts, "left_anti"))
        return row_count, []
    partitions = sorted(value for value in counts if value is not None)
    table.rewrite(
        _join_accounts(table.read_partitions(partitions), accounts, "left_anti"),
        partitions,
    )
    return row_count, partitions


def _join_accounts(df: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    return df.join(accounts, account() == col("account"), how)

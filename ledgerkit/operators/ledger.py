"""Ledger assembly: stage each source as a scenario and append them.

The ledger is one wide, sparse fact. Each source scenario fills its own
amount columns and leaves the others null:

* actuals (``typ`` "Utfall") from the posting extract,
* budget and forecast rows ("Budget"),
* opening balances ("Ingående balans"),
* the order list ("Beställarlistan"), whose case number becomes the voucher
  text so that postings can be matched to orders.

Assembly is narrow: every step is a projection or a union, so it runs in
the scan tasks with no shuffle, and rows are never dropped or deduplicated
(repeated source rows stay repeated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.conform import MONEY, date_from_text_key, date_to_text_key, to_money, whole_to_long
from ledgerkit.sources.schemas import DIMENSION_KEYS

# Scenario labels of the ledger's typ column.
ACTUAL = "Utfall"
BUDGET = "Budget"
OPENING_BALANCE = "Ingående balans"
ORDER_LIST = "Beställarlistan"

AMOUNT_COLUMNS: tuple[str, ...] = (
    "actual", "amount_t0", "amount_t1", "amount_t2", "amount_proj_orig", "amount_proj_run", "match_dw",
    "match_dw_ubw", "amount_orig", "budget_t0", "budget_t1", "budget_t2", "opening_balance", "order_amount",
)

# Column order and types of the stored ledger.
LEDGER_TYPES: dict[str, str] = {
    "typ": "string", "posting_date": "date", "time_sk": "string", "posting_period": "bigint",
    "voucher_no": "bigint",
    **{k: "bigint" for k in DIMENSION_KEYS},
    **{a: "decimal(18,2)" for a in AMOUNT_COLUMNS},
    "version": "string", "voucher_text": "string", "web_url": "string", "code_part_lg": "string",
    "followup_code": "string",
}
LEDGER_COLUMNS: tuple[str, ...] = tuple(LEDGER_TYPES)

# Budget amounts and fields the ledger does not carry.
BUDGET_DROPPED = ("budget", "budget_proj_orig", "budget_proj_run", "voucher_no", "seq_no", "transaction_ts",
                  "created_ts")
# Load audit fields of the posting extract that the ledger does not carry.
ACTUAL_DROPPED = ("created_ts", "transaction_ts", "seq_no")

STAGED_BUDGET_COLUMNS: tuple[str, ...] = (
    "typ", "time_sk", "posting_date", *DIMENSION_KEYS, "budget_t0", "budget_t1", "budget_t2", "version",
    "voucher_text", "code_part_lg",
)


def tag_scenario(df: DataFrame, label: str) -> DataFrame:
    """Add the constant scenario column ``typ``."""
    return df.withColumn("typ", F.lit(label))


def _key(df: DataFrame, name: str):
    """A dimension key as long; double keys convert only when whole."""
    dtype = dict(df.dtypes).get(name)
    if dtype is None:
        return F.lit(None).cast("bigint")
    if dtype in ("double", "float"):
        return whole_to_long(F.col(name))
    return F.col(name).try_cast("bigint")


def to_ledger_schema(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select every ledger column in order and type, missing ones as null, and the ``extra`` columns as they are."""
    present = set(df.columns)
    cols = []
    for name, dtype in LEDGER_TYPES.items():
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif name in DIMENSION_KEYS:
            cols.append(_key(df, name).alias(name))
        elif name == "time_sk":  # a key that is no date becomes null
            cols.append(date_to_text_key(date_from_text_key(F.col(name))).alias(name))
        elif dtype == "decimal(18,2)":
            cols.append(to_money(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*cols, *extra)


def stage_actuals(postings: DataFrame) -> DataFrame:
    """Actuals in ledger form: tagged, audit fields dropped, date part of the posting time."""
    staged = tag_scenario(postings, ACTUAL).drop(*ACTUAL_DROPPED)
    staged = staged.withColumn("posting_date", F.to_date("posting_ts"))
    return to_ledger_schema(staged)


def stage_budget(budget: DataFrame) -> DataFrame:
    """Budget rows staged for the ledger.

    Tagged "Budget"; the unused amounts and audit fields are dropped; the
    three budget amounts become decimal(18,2); ``version`` is kept here, and
    versions are not filtered, so overlapping versions of a month all stay.
    """
    staged = tag_scenario(budget, BUDGET).drop(*BUDGET_DROPPED)
    cols = []
    for name in STAGED_BUDGET_COLUMNS:
        if name == "posting_date":
            cols.append(F.to_date("posting_ts").alias(name))
        elif name == "time_sk":
            cols.append(F.col("time_sk").try_cast("bigint").alias(name))
        elif name in DIMENSION_KEYS:
            cols.append(_key(staged, name).alias(name))
        elif name.startswith("budget_"):
            cols.append(to_money(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return staged.select(*cols)


def stage_opening_balances(opening: DataFrame) -> DataFrame:
    staged = tag_scenario(opening, OPENING_BALANCE).withColumn("posting_date", F.to_date("posting_ts"))
    return to_ledger_schema(staged.withColumn("time_sk", F.col("time_sk").cast("string")))


def stage_orders(orders: DataFrame) -> DataFrame:
    """Order-list rows in ledger form; the case number is the voucher text."""
    staged = (tag_scenario(orders, ORDER_LIST)
              .withColumn("posting_date", F.to_date("registered_ts"))
              .drop("voucher_text")
              .withColumnRenamed("case_no", "voucher_text"))
    return to_ledger_schema(staged)


def append_tables(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping repeats; a column a side lacks is null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def build_ledger(actuals: DataFrame, budget: DataFrame | None = None, opening: DataFrame | None = None,
                 orders: DataFrame | None = None) -> DataFrame:
    """The multi-scenario ledger from its raw sources.

    The budget's ``version`` is dropped, so several versions of one month add
    up in the ledger, as they do in the report model.
    """
    parts = [stage_actuals(actuals)]
    if budget is not None:
        staged = stage_budget(budget).drop("version").withColumn("time_sk", F.col("time_sk").cast("string"))
        parts.append(to_ledger_schema(staged))
    if opening is not None:
        parts.append(stage_opening_balances(opening))
    if orders is not None:
        parts.append(stage_orders(orders))
    return append_tables(*parts).select(*LEDGER_COLUMNS)


def postings(actuals: DataFrame, keys: tuple[str, ...] | list[str] = (), extra: tuple[str, ...] | list[str] = ()
             ) -> DataFrame:
    """Posting rows for reporting: keys as long, amount, posting date and month.

    ``amount`` is ``actual`` as decimal(18,2). Repeated rows stay (each
    counts); rows with no posting time keep a null date and fall outside
    every period. Only the requested columns are selected, so the scan reads
    nothing else.
    """
    date = F.to_date("posting_ts")
    return actuals.select(
        *[_key(actuals, k).alias(k) for k in keys],
        *extra,
        to_money(F.col("actual")).alias("amount"),
        date.alias("posting_date"),
        F.trunc(date, "month").alias("month"),
    )


__all__ = [
    "ACTUAL", "BUDGET", "OPENING_BALANCE", "ORDER_LIST", "AMOUNT_COLUMNS", "LEDGER_COLUMNS", "LEDGER_TYPES",
    "MONEY", "STAGED_BUDGET_COLUMNS", "append_tables", "build_ledger", "postings", "stage_actuals",
    "stage_budget", "stage_opening_balances", "stage_orders", "tag_scenario", "to_ledger_schema",
]

"""Dimension loads and the lookups that attach attributes to the ledger.

The small dimensions share one member table keyed by a surrogate key that is
unique across all of them; accounts, the P&L layout and properties have
their own tables. All are fixed code lists whose size does not grow with the
ledger, so lookups are broadcast hash joins: the ledger is never shuffled to
be enriched. The broadcast is still guarded by a row-count check (one small
job for all lookups of a query); a dimension above the limit is joined through
a shuffle that deals the postings of frequent keys, and those without a key,
to many tasks (``spread_lookup``).

Lookups are left joins, so a posting whose key is null or has no member keeps
its row with null attributes (the report model's unknown member). Only the
dimensions a query asks for are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.sources.conform import text_to_long
from ledgerkit.sources.readers import read_table

# Largest dimension (rows) that is broadcast to every task of a join.
BROADCAST_MAX_ROWS = 2_000_000

# Ledger key column of each member dimension.
MEMBER_KEYS: dict[str, str] = {
    "cost_centre": "cost_centre_sk", "followup": "followup_sk", "counterparty": "counterparty_sk",
    "project": "project_sk", "activity": "activity_sk", "voucher_type": "voucher_type_sk",
    "function": "function_sk", "vat_code": "vat_code_sk", "vat_system": "vat_system_sk", "kind": "kind_sk",
    "segment": "segment_sk", "supplier": "supplier_sk", "company": "company_sk", "customer": "customer_sk",
}

MEMBER_ATTRIBUTES = ("code", "code2", "name", "label", "parent_code", "adm_op_id", "property_no",
                     "elimination_level", "bas_mgmt", "bas_mgmt_ext", "bas_2998", "bas_au", "bas_ops", "status")
ACCOUNT_ATTRIBUTES = ("account_no", "account_name", "account_label", "account2_no", "account_type",
                      "rr_lev1_id", "rr_lev1_name", "rr_lev2_id", "rr_lev2_name", "rr_lev3_id", "rr_lev3_name",
                      "br_lev1_name", "pnl_group", "cost_type", "bas_mgmt", "bas_mgmt_ext", "bas_2998", "bas_au",
                      "bas_ops", "bas_lth", "bas_adm")
PNL_ATTRIBUTES = ("row_index", "pnl_descr", "is_subtotal")


def attribute_name(dimension: str, attribute: str) -> str:
    """Name of an attached attribute: ``<dimension>_<attribute>``.

    Attributes that already carry the dimension's name keep it
    (``account_no``, ``account2_no``, ``pnl_descr``); the counterparty's
    number is ``counterparty_no``.
    """
    if attribute.startswith(dimension):
        return attribute
    return f"{dimension}_{attribute}"


def _resolve(name: str) -> tuple[str, str]:
    """Map an attribute column name back to (dimension, source attribute)."""
    if name == "counterparty_no":
        return "counterparty", "no"
    for dim in sorted([*MEMBER_KEYS, "account", "pnl"], key=len, reverse=True):
        if name.startswith(dim):
            rest = name[len(dim):].lstrip("_")
            attrs = PNL_ATTRIBUTES if dim == "pnl" else ACCOUNT_ATTRIBUTES if dim == "account" else MEMBER_ATTRIBUTES
            if rest in attrs:
                return dim, rest
            if name in attrs:
                return dim, name
    raise KeyError(f"unknown attribute {name!r}")


def count_rows_of(frames: Sequence[DataFrame]) -> list[int]:
    """Row counts of several frames from one small job."""
    if not frames:
        return []
    tagged = None
    for i, frame in enumerate(frames):
        part = frame.select(F.lit(i).alias("i"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = {row["i"]: row["n"] for row in tagged.groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [counts.get(i, 0) for i in range(len(frames))]


def checked_broadcasts(frames: Sequence[DataFrame], max_rows: int = BROADCAST_MAX_ROWS,
                       known_rows: Sequence[int | None] | None = None) -> list[DataFrame]:
    """Mark each frame for broadcast when its row count is within ``max_rows``.

    Counts not given in ``known_rows`` come from one small job. A frame
    above the limit is returned unmarked and joins through a shuffle.
    """
    if not frames:
        return []
    known = list(known_rows) if known_rows is not None else [None] * len(frames)
    missing = [i for i, n in enumerate(known) if n is None]
    for i, n in zip(missing, count_rows_of([frames[i] for i in missing])):
        known[i] = n
    return [F.broadcast(f) if known[i] <= max_rows else f for i, f in enumerate(frames)]


def spread_lookup(fact: DataFrame, lookup: DataFrame, key: str, shares: int = 200) -> DataFrame:
    """Left join of ``fact`` with a large ``lookup`` (its key is ``_key``) through a shuffle that no key can skew.

    A key that stands on more than one in ``shares`` rows is hot, so there are
    fewer than ``shares`` of them. Their rows are dealt to ``shares`` tasks by a
    hash of the whole row, and only their lookup entries are repeated to meet
    them. Rows without a key match nothing and are dealt out the same way.
    """
    counts = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = [r[key] for r in counts.filter(F.col("n") * shares > counts.agg(F.sum("n").alias("n")).scalar()).collect()]
    dealt = F.pmod(F.xxhash64(*fact.columns), F.lit(shares)).cast("int")
    salted = fact.withColumn("_salt", F.when(F.col(key).isNull() | F.col(key).isin(hot), dealt).otherwise(0))
    salts = F.when(F.col("_key").isin(hot), F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0)))
    entries = lookup.withColumn("_entry_salt", F.explode(salts))
    on = (salted[key] == entries["_key"]) & (salted["_salt"] == entries["_entry_salt"])
    return salted.join(entries, on, "left").drop("_salt", "_entry_salt", "_key")


def members(dim_members: DataFrame, dimension: str) -> DataFrame:
    """The members of one small dimension."""
    return dim_members.filter(F.col("dimension") == dimension)


def account_pnl_mapping(accounts: DataFrame, pnl_rows: DataFrame) -> DataFrame:
    """Each account with its P&L row, matched on P&L group ignoring case.

    The P&L layout is reduced to one row per lower-cased description first,
    so the link can never multiply accounts.
    """
    layout = (pnl_rows.filter(F.col("pnl_descr").isNotNull())
              .groupBy(F.lower("pnl_descr").alias("_pnl_key"))
              .agg(F.min_by(F.struct("pnl_descr", "row_index", "is_subtotal"), F.col("row_index")).alias("_p"))
              .select("_pnl_key", "_p.pnl_descr", "_p.row_index", "_p.is_subtotal"))
    # Both sides are short code lists; the planner broadcasts by their size estimate.
    joined = accounts.join(layout, F.lower(accounts["pnl_group"]) == layout["_pnl_key"], "left")
    return joined.drop("_pnl_key")


def load_counterparties(dim_members: DataFrame) -> DataFrame:
    """Counterparty dimension with its number converted to long (null when not a number)."""
    return members(dim_members, "counterparty").select(
        F.col("member_sk").alias("counterparty_sk"),
        text_to_long(F.col("code")).alias("counterparty_no"),
        F.col("name").alias("counterparty_name"),
        F.col("label").alias("counterparty_label"),
        "elimination_level", "bas_mgmt", "bas_mgmt_ext", "bas_2998", "bas_au", "bas_ops",
    )


def load_customers(dim_members: DataFrame) -> DataFrame:
    """Customer dimension without customers whose number is the empty string (null numbers stay)."""
    return (members(dim_members, "customer")
            .filter(~F.col("code").eqNullSafe(F.lit("")))
            .select(F.col("member_sk").alias("customer_sk"), F.col("code").alias("customer_no"),
                    F.col("name").alias("customer_name"), F.col("label").alias("customer_label"),
                    "created_ts", "modified_ts"))


def current_rows(history: DataFrame, flag: str = "current_row") -> DataFrame:
    """The current version of each entry of a history dimension (``flag = 1``)."""
    return history.filter(F.col(flag) == 1)


# Row counts of dimension sources already checked in this application, by
# (application id, source folder): {"accounts": n, "member:<dimension>": n}.
# Dimensions are snapshot code lists, so one check per session and folder
# serves every report; the count only decides broadcast vs shuffle join.
_SIZE_CHECKS: dict[tuple[str, str], dict[str, int]] = {}


def _dimension_sizes(spark: SparkSession, base_dir: str, accounts: DataFrame,
                     dim_members: DataFrame) -> dict[str, int]:
    key = (spark.sparkContext.applicationId, base_dir)
    if key not in _SIZE_CHECKS:
        per_dim = dim_members.groupBy(F.concat(F.lit("member:"), F.col("dimension")).alias("k"))
        both = per_dim.agg(F.count(F.lit(1)).alias("n")).unionByName(
            accounts.agg(F.lit("accounts").alias("k"), F.count(F.lit(1)).alias("n")))
        _SIZE_CHECKS[key] = {r["k"]: r["n"] for r in both.collect()}
    return _SIZE_CHECKS[key]


@dataclass
class Dimensions:
    """The dimension tables of the ledger, ready to attach to postings."""

    accounts: DataFrame
    dim_members: DataFrame
    pnl_rows: DataFrame | None = None
    properties: DataFrame | None = None
    sizes: dict[str, int] | None = None

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str, with_pnl: bool = True,
             with_properties: bool = False) -> "Dimensions":
        accounts = read_table(spark, base_dir, "accounts")
        dim_members = read_table(spark, base_dir, "dim_members")
        return cls(
            accounts=accounts,
            dim_members=dim_members,
            pnl_rows=read_table(spark, base_dir, "pnl_rows") if with_pnl else None,
            properties=read_table(spark, base_dir, "properties") if with_properties else None,
            sizes=_dimension_sizes(spark, base_dir, accounts, dim_members),
        )

    def _account_frame(self, attrs: Iterable[str]) -> DataFrame:
        attrs = list(dict.fromkeys(attrs))
        account_attrs = [a for a in attrs if a[0] == "account"]
        pnl_attrs = [a for a in attrs if a[0] == "pnl"]
        base = self.accounts
        if pnl_attrs:
            if self.pnl_rows is None:
                raise ValueError("P&L attributes need the pnl_rows table")
            base = account_pnl_mapping(base, self.pnl_rows)
        cols = [F.col("account_sk").alias("_key")]
        cols += [F.col(src).alias(attribute_name(dim, src)) for dim, src in account_attrs]
        cols += [F.col(src).alias(attribute_name("pnl", src)) for dim, src in pnl_attrs]
        return base.select(*cols)

    def _member_frame(self, dimension: str, attrs: Iterable[str]) -> DataFrame:
        cols = [F.col("member_sk").alias("_key")]
        for src in dict.fromkeys(attrs):
            if src == "no":
                cols.append(text_to_long(F.col("code")).alias(f"{dimension}_no"))
            else:
                cols.append(F.col(src).alias(attribute_name(dimension, src)))
        return members(self.dim_members, dimension).select(*cols)

    def attach(self, fact: DataFrame, attributes: Iterable[str],
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """Left-join the named attributes onto ``fact``.

        ``attributes`` are names such as ``account_no``, ``pnl_row_index``,
        ``cost_centre_code``, ``followup_bas_ops`` or ``counterparty_no``.
        The fact must carry the matching keys as long (``account_sk``,
        ``cost_centre_sk``, ...). Row count and amounts are preserved.
        """
        wanted: dict[str, list[tuple[str, str]]] = {}
        for name in dict.fromkeys(attributes):
            dim, src = _resolve(name)
            group = "account" if dim in ("account", "pnl") else dim
            wanted.setdefault(group, []).append((dim, src))
        plan: list[tuple[str, DataFrame]] = []
        known: list[int | None] = []
        sizes = self.sizes or {}
        for group, attrs in wanted.items():
            if group == "account":
                plan.append(("account_sk", self._account_frame(attrs)))
                known.append(sizes.get("accounts"))
            else:
                plan.append((MEMBER_KEYS[group], self._member_frame(group, [s for _, s in attrs])))
                known.append(sizes.get(f"member:{group}", 0 if self.sizes is not None else None))
        missing = [i for i, n in enumerate(known) if n is None]
        for i, n in zip(missing, count_rows_of([plan[i][1] for i in missing])):
            known[i] = n
        out = fact
        for (key, frame), rows in zip(plan, known):
            if rows > max_rows:
                out = spread_lookup(out, frame, key)
            else:
                out = out.join(F.broadcast(frame), out[key] == frame["_key"], "left").drop(frame["_key"])
        return out


__all__ = [
    "ACCOUNT_ATTRIBUTES", "BROADCAST_MAX_ROWS", "Dimensions", "MEMBER_ATTRIBUTES", "MEMBER_KEYS",
    "PNL_ATTRIBUTES", "account_pnl_mapping", "attribute_name", "checked_broadcasts", "count_rows_of", "current_rows",
    "load_counterparties", "load_customers", "members", "spread_lookup",
]

"""Queries that match transactions to the contracts table.

Addresses match exactly (case, spaces and '' kept); a NULL recipient matches
nothing. The contracts table may list an address several times (repeats,
redeployments): "rows" queries count every listing, "distinct" queries count
a transaction once per address.

Plan choice (see `ledgerlens.operators.joins`): when contracts has at most
`broadcast_limit` rows, its per-address listing counts are broadcast and the
transactions are matched map-side, so the only shuffle is the small final
aggregate. Otherwise transactions are first aggregated per recipient (and
month), then joined one-to-one with the listing counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import ascii_lower, month_label, ratio, row_count
from ledgerlens.operators import DEFAULT_BROADCAST_ROWS, fits_broadcast, listings, top_k, top_k_per_group
from ledgerlens.plans.common import MONTH, dated, labelled, usable, with_wei


def _listing(contracts: DataFrame, broadcast_limit: int) -> tuple[DataFrame, bool]:
    small = fits_broadcast(contracts.select("address"), broadcast_limit)
    lst = listings(contracts)
    return (F.broadcast(lst) if small else lst), small


def _matched_sums(rows: DataFrame, contracts: DataFrame, keys: list[str], sums: dict[str, F.Column],
                  broadcast_limit: int, distinct: bool) -> DataFrame:
    """Per `keys` (which may include `address`), sums over transaction-contract matches.

    `sums` maps an output name to a per-row numeric expression; each match
    counts once per listing, or once per address when `distinct`.
    """
    lst, small = _listing(contracts, broadcast_limit)
    other = [k for k in keys if k != "address"]
    if small:
        matched = rows.join(lst, rows["to_address"] == lst["address"])
        parts = dict(sums)
    else:
        pre = rows.groupBy("to_address", *other).agg(*[F.sum(e).alias(n) for n, e in sums.items()])
        matched = pre.join(lst, pre["to_address"] == lst["address"])
        parts = {name: F.col(name) for name in sums}
    weight = F.lit(1) if distinct else F.col("listings")
    return matched.groupBy(*keys).agg(*[F.sum(expr * weight).alias(name) for name, expr in parts.items()])


def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10, distinct: bool = False,
                           broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`address, total_wei` of the `k` contract rows (or addresses, when `distinct`) that received most wei.

    Without `distinct` every contracts row of an address is its own result
    row, as an inner join with the contracts table gives. Ties go to the smaller address.
    """
    rows = usable(tx).where(F.col("to_address").isNotNull())
    lst, small = _listing(contracts, broadcast_limit)
    if small:
        totals = (rows.join(lst, rows["to_address"] == lst["address"])
                  .groupBy("address", "listings").agg(F.sum("wei").alias("total_wei")))
    else:
        per_recipient = rows.groupBy("to_address").agg(F.sum("wei").alias("total_wei"))
        totals = per_recipient.join(lst, per_recipient["to_address"] == lst["address"])
    if not distinct:
        # One result row per listing; an address can fill at most k places.
        totals = totals.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least("listings", F.lit(k)))))
    return top_k(totals.select("address", "total_wei"), k, F.col("total_wei").desc(), F.col("address").asc())


def top_contracts_by_value_distinct(tx: DataFrame, contracts: DataFrame, k: int = 10,
                                    broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return top_contracts_by_value(tx, contracts, k, distinct=True, broadcast_limit=broadcast_limit)


def _gas_rows(tx: DataFrame) -> DataFrame:
    return dated(tx).where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull()
                           & F.col("to_address").isNotNull())


def monthly_contract_gas(tx: DataFrame, contracts: DataFrame, distinct: bool = False,
                         broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, total_gas, tx_count, avg_gas` of transactions sent to contracts.

    Each transaction-contract pair is a match, so a contract listed twice
    doubles its transactions; `distinct=True` counts each transaction once.
    """
    sums = _matched_sums(_gas_rows(tx), contracts, [MONTH],
                         {"total_gas": F.col("gas"), "tx_count": F.lit(1).cast("bigint")},
                         broadcast_limit, distinct)
    return labelled(sums.withColumn("avg_gas", ratio("total_gas", "tx_count")),
                    "total_gas", "tx_count", "avg_gas")


def monthly_contract_gas_distinct(tx: DataFrame, contracts: DataFrame,
                                  broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    return monthly_contract_gas(tx, contracts, distinct=True, broadcast_limit=broadcast_limit)


def top_contracts_by_gas(tx: DataFrame, contracts: DataFrame, k: int = 10,
                         broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`address, total_gas, tx_count` of the `k` contract addresses given the most gas."""
    sums = _matched_sums(_gas_rows(tx), contracts, ["address"],
                         {"total_gas": F.col("gas"), "tx_count": F.lit(1).cast("bigint")},
                         broadcast_limit, distinct=True)
    return top_k(sums, k, F.col("total_gas").desc(), F.col("address").asc())


def top_contracts_by_tx_count(tx: DataFrame, contracts: DataFrame, k: int = 10,
                              broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`address, tx_count` of the `k` contract addresses that received the most transactions."""
    rows = dated(tx).where(F.col("to_address").isNotNull())
    sums = _matched_sums(rows, contracts, ["address"], {"tx_count": F.lit(1).cast("bigint")},
                         broadcast_limit, distinct=True)
    return top_k(sums, k, F.col("tx_count").desc(), F.col("address").asc())


def top_contracts_by_value_per_month(tx: DataFrame, contracts: DataFrame, k: int = 3,
                                     broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, rank, address, total_wei`: per month the `k` contract addresses that received most wei."""
    rows = usable(tx).where(F.col("to_address").isNotNull())
    sums = _matched_sums(rows, contracts, [MONTH, "address"], {"total_wei": F.col("wei")},
                         broadcast_limit, distinct=True)
    ranked = top_k_per_group(sums, [MONTH], k, F.col("total_wei").desc(), F.col("address").asc())
    return labelled(ranked, "rank", "address", "total_wei")


def monthly_contract_share(tx: DataFrame, contracts: DataFrame,
                           broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, tx_count, contract_tx_count, contract_share` over all dated rows."""
    rows = dated(tx)
    lst, small = _listing(contracts, broadcast_limit)
    addresses = lst.select(F.col("address").alias("_contract"))
    if small:
        flagged = rows.join(addresses, rows["to_address"] == addresses["_contract"], "left")
        agg = flagged.groupBy(MONTH).agg(row_count().alias("tx_count"),
                                         F.count("_contract").alias("contract_tx_count"))
    else:
        pre = rows.groupBy("to_address", MONTH).agg(row_count().alias("n"))
        flagged = pre.join(addresses, pre["to_address"] == addresses["_contract"], "left")
        agg = flagged.groupBy(MONTH).agg(
            F.sum("n").alias("tx_count"),
            F.coalesce(F.sum(F.when(F.col("_contract").isNotNull(), F.col("n"))), F.lit(0))
            .cast("bigint").alias("contract_tx_count"))
    agg = agg.withColumn("contract_share", ratio("contract_tx_count", "tx_count"))
    return labelled(agg, "tx_count", "contract_tx_count", "contract_share")


def idle_contracts(tx: DataFrame, contracts: DataFrame,
                   broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`address, listings`: contract addresses no dated transaction was sent to."""
    received = dated(tx).where(F.col("to_address").isNotNull()).select("to_address")
    lst, small = _listing(contracts, broadcast_limit)
    if small:
        # Only the contracts that did receive something leave the map side.
        hit = received.join(lst.select("address"), received["to_address"] == F.col("address"),
                            "left_semi").distinct()
    else:
        hit = received.distinct()
    return lst.join(hit, lst["address"] == hit["to_address"], "left_anti").select("address", "listings")


def monthly_ledger_summary(tx: DataFrame, contracts: DataFrame,
                           broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per month: activity, exact value, mean gas price and contract traffic.

    `tx_count` equals `monthly_tx_count` and `avg_value_wei` equals `monthly_avg_value`.
    """
    rows = with_wei(tx).withColumn("_price", F.col("gas_price").cast("decimal(38,0)"))
    lst, small = _listing(contracts, broadcast_limit)
    addresses = lst.select(F.col("address").alias("_contract"))
    sums = {
        "tx_count": F.lit(1).cast("bigint"),
        "total_wei": F.col("wei"),
        "value_rows": F.col("wei").isNotNull().cast("bigint"),
        "price_sum": F.col("_price"),
        "price_rows": F.col("_price").isNotNull().cast("bigint"),
    }
    if small:
        base = rows.join(addresses, rows["to_address"] == addresses["_contract"], "left")
        parts = dict(sums)
    else:
        base = (rows.groupBy("to_address", MONTH).agg(*[F.sum(e).alias(n) for n, e in sums.items()])
                .join(addresses, F.col("to_address") == addresses["_contract"], "left"))
        parts = {n: F.col(n) for n in sums}
    is_contract = F.col("_contract").isNotNull()
    agg = base.groupBy(MONTH).agg(
        *[F.sum(e).alias(n) for n, e in parts.items()],
        F.sum(F.when(is_contract, parts["tx_count"]).otherwise(0)).alias("contract_tx_count"))
    return agg.select(
        month_label(MONTH).alias("month"),
        F.col("tx_count").cast("bigint").alias("tx_count"),
        F.coalesce(F.col("total_wei"), F.lit(0).cast("decimal(38,0)")).alias("total_wei"),
        ratio("total_wei", "value_rows").alias("avg_value_wei"),
        ratio("price_sum", "price_rows").alias("avg_gas_price"),
        F.col("contract_tx_count").cast("bigint").alias("contract_tx_count"),
    )


def contract_kinds(contracts: DataFrame) -> DataFrame:
    """`address, kind`: 'erc721' if any listing is flagged ERC-721, else 'erc20' if any is ERC-20, else 'other'."""
    flags = contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.bool_or(F.coalesce("is_erc721", F.lit(False))).alias("_721"),
        F.bool_or(F.coalesce("is_erc20", F.lit(False))).alias("_20"))
    kind = F.when(F.col("_721"), "erc721").when(F.col("_20"), "erc20").otherwise("other")
    return flags.select("address", kind.alias("kind"))


def token_contract_monthly(tx: DataFrame, contracts: DataFrame,
                           broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`month, kind, tx_count, total_wei` of dated transactions sent to ERC-20, ERC-721 and other contracts.

    Each transaction counts once, under its address's kind; total_wei sums
    the usable values (0 when none).
    """
    kinds = contract_kinds(contracts)
    small = fits_broadcast(contracts.select("address"), broadcast_limit)
    rows = with_wei(tx).where(F.col("to_address").isNotNull())
    zero = F.lit(0).cast("decimal(38,0)")
    if small:
        matched = rows.join(F.broadcast(kinds), rows["to_address"] == kinds["address"])
        agg = matched.groupBy(MONTH, "kind").agg(row_count().alias("tx_count"),
                                                 F.coalesce(F.sum("wei"), zero).alias("total_wei"))
    else:
        pre = rows.groupBy("to_address", MONTH).agg(row_count().alias("n"), F.sum("wei").alias("w"))
        matched = pre.join(kinds, pre["to_address"] == kinds["address"])
        agg = matched.groupBy(MONTH, "kind").agg(F.sum("n").alias("tx_count"),
                                                 F.coalesce(F.sum("w"), zero).alias("total_wei"))
    return labelled(agg, "kind", "tx_count", "total_wei")


def bytecode_clone_families(tx: DataFrame, contracts: DataFrame,
                            broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`code_hash, addresses, listings, total_wei` of bytecode shared by two or more contract addresses.

    Bytecode is keyed by its SHA-256, so the long text is hashed once per
    contract row and never shuffled. `listings` counts contracts rows,
    `total_wei` the exact usable wei received by the family's addresses
    (each transaction once per address; 0 when none).
    """
    coded = (contracts.where(F.col("address").isNotNull() & F.col("bytecode").isNotNull())
             .select("address", F.sha2("bytecode", 256).alias("code_hash")))
    families = (coded.groupBy("code_hash")
                .agg(F.count_distinct("address").alias("addresses"), row_count().alias("listings"))
                .where(F.col("addresses") >= 2))
    members = coded.join(families.select("code_hash"), "code_hash", "left_semi").distinct()
    received = usable(tx).where(F.col("to_address").isNotNull())
    if fits_broadcast(contracts.select("address"), broadcast_limit):
        received = received.join(F.broadcast(members.select("address").distinct()),
                                 received["to_address"] == F.col("address"), "left_semi")
    per_address = received.groupBy("to_address").agg(F.sum("wei").alias("wei"))
    family_wei = (members.join(per_address, members["address"] == per_address["to_address"])
                  .groupBy("code_hash").agg(F.sum("wei").alias("total_wei")))
    return (families.join(family_wei, "code_hash", "left")
            .select("code_hash", "addresses", "listings",
                    F.coalesce("total_wei", F.lit(0).cast("decimal(38,0)")).alias("total_wei")))


def contract_function_calls(tx: DataFrame, contracts: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`address, selector, tx_count, callers, declared`: the functions called on each contract.

    A call's input begins with 0x and eight hex digits, the function's selector, in
    any letter case. `declared` tells whether a listing of the address names it.
    Calls are first summed per caller, so the callers of a busy contract are
    counted by many tasks.
    """
    calls = dated(tx).where(F.col("to_address").isNotNull() & F.substring("input", 1, 10).rlike("^0[xX][0-9a-fA-F]{8}"))
    addresses = contracts.where(F.col("address").isNotNull()).select(F.col("address").alias("to_address")).distinct()
    small = fits_broadcast(contracts.select("address"), broadcast_limit)
    if small:
        calls = calls.join(F.broadcast(addresses), "to_address", "left_semi")
    per_caller = (calls.groupBy("to_address", ascii_lower(F.substring("input", 1, 10)).alias("selector"), "from_address")
                  .agg(row_count().alias("n")))
    called = per_caller.groupBy("to_address", "selector").agg(F.sum("n").alias("tx_count"), F.count("from_address").alias("callers"))
    if not small:
        called = called.join(addresses, "to_address", "left_semi")
    declared = (contracts.select(F.col("address").alias("to_address"), F.explode(F.split("function_sighashes", ",")).alias("selector"))
                .select("to_address", ascii_lower(F.trim("selector")).alias("selector"), F.lit(True).alias("named")).distinct())
    return called.join(declared, ["to_address", "selector"], "left").select(
        F.col("to_address").alias("address"), "selector", "tx_count", "callers", F.coalesce("named", F.lit(False)).alias("declared"))

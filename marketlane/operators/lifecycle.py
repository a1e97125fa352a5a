"""Order lifecycle: judging payment, pickup and delivery commands.

Judging against a snapshot applies one ordered rule list per action to the
command joined with its order's state.  Replaying a log exploits that an
order's state only moves forward through at most three accepted commands:
the first acceptable payment, the first acceptable pickup after it and the
first acceptable delivery after that.  Each milestone is a per-order ``min``
over commands that pass every check not involving state, restricted to those
after the previous milestone, so the replay is three grouped aggregations
(partial aggregation absorbs hot orders) rather than a sequential loop.  The
state in front of any command follows from the milestones before its seq, and
the same rule lists then give its verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.functions import jsonkind as K
from marketlane.functions.lineage import cut
from marketlane.functions.rules import first_failure
from marketlane.operators.orders import ADDRESS, WEI_PER_UNIT, normal_address

STAGE_PAID, STAGE_IN_DELIVERY, STAGE_DELIVERED = 1, 2, 3


def order_state(shop_orders: DataFrame, escrow_contracts: DataFrame) -> DataFrame:
    """Per escrow row: status and price from the order, stage and addresses."""
    return escrow_contracts.select("order_id", "stage", "customer_address", "courier_address").join(
        shop_orders.select("order_id", "status", "price"), "order_id", "left"
    ).select(
        "order_id", F.col("status").alias("init_status"), F.col("stage").alias("init_stage"),
        F.col("courier_address").alias("init_courier"), "customer_address",
        (F.col("price") * F.lit(WEI_PER_UNIT)).cast("decimal(38,0)").alias("amount_wei"),
        F.lit(True).alias("known"),
    )


def parse_commands(order_commands: DataFrame) -> DataFrame:
    """Distinct commands with the order id and courier address typed."""
    K.enable_json_parsing(order_commands.sparkSession)
    rows = order_commands.dropDuplicates(["seq"])
    v = K.parse(F.col("body"))
    idv = K.field(F.col("v"), "$.id")
    addr = K.field(F.col("v"), "$.address")
    out = rows.withColumn("v", v).withColumn("lits", K.literals(F.col("body"), "id string, address string")) \
        .withColumn("is_obj", K.is_object(F.col("v")))
    out = out.withColumn("id_present", F.col("is_obj") & idv.isNotNull()) \
        .withColumn("id_ok", F.col("id_present") & F.coalesce(K.is_nonnegative_integer(idv, F.col("lits.id")), F.lit(False))) \
        .withColumn("order_id", F.when(F.col("id_ok"), K.as_long(idv))) \
        .withColumn("addr_kind", F.when(F.col("is_obj"), K.kind(addr, F.col("lits.address")))) \
        .withColumn("addr", F.when(F.col("is_obj"), K.as_string(addr)))
    hex_part = F.regexp_replace(F.lower(F.col("addr")), "^0x", "")
    out = out.withColumn("addr_missing", ~F.col("is_obj") | (F.col("addr_kind") == "absent") | (F.col("addr") == "")) \
        .withColumn("addr_ok", F.coalesce(F.col("addr").rlike(ADDRESS) & (F.regexp_replace(hex_part, "0", "") != ""),
                                          F.lit(False)))
    return out.drop("v", "lits")


def with_state(commands: DataFrame, state: DataFrame) -> DataFrame:
    """Join commands to order state; commands without an id skip the join."""
    keyed = commands.where(F.col("order_id").isNotNull()).join(state, "order_id", "left")
    loose = commands.where(F.col("order_id").isNull())
    out = keyed.unionByName(loose, allowMissingColumns=True)
    return out.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def flag_commands(df: DataFrame) -> DataFrame:
    """Checks that do not depend on the order's current state."""
    signed = F.col("has_keys") & F.col("has_passphrase") & F.col("signer").isNotNull()
    funds = F.coalesce(F.col("balance_wei"), F.lit(0)) >= F.col("amount_wei") + F.coalesce(F.col("fee_wei"), F.lit(0))
    base = F.col("id_ok") & F.col("known")
    own = F.lower(F.col("signer")) == F.lower(F.col("customer_address"))
    return df.withColumn("pay_ok", F.coalesce((F.col("action") == "pay") & base & signed & funds, F.lit(False))) \
        .withColumn("pick_ok", F.coalesce((F.col("action") == "pickup") & base & F.col("addr_ok"), F.lit(False))) \
        .withColumn("del_ok", F.coalesce((F.col("action") == "deliver") & base & signed & own, F.lit(False)))


def judge(df: DataFrame, status: Column, stage: Column, courier: Column) -> DataFrame:
    """Verdict of each command against the given state columns."""
    def eq(c, v):
        return F.coalesce(c == v, F.lit(False))

    missing_id = ~F.col("id_present")
    bad_id = ~F.col("id_ok") | ~F.col("known")
    keys = [(~F.col("has_keys"), "KEYS", "Missing keys."),
            (~F.col("has_passphrase"), "PASS", "Missing passphrase."),
            (F.col("signer").isNull(), "CRED", "Invalid credentials.")]
    funds_short = F.coalesce(F.col("balance_wei"), F.lit(0)) < F.col("amount_wei") + F.coalesce(F.col("fee_wei"), F.lit(0))
    _, pay = first_failure(
        [(missing_id, "ID", "Missing order id."), (bad_id, "BADID", "Invalid order id.")] + keys +
        [(~eq(stage, 0), "DONE", "Transfer already complete."), (funds_short, "FUNDS", "Insufficient funds")])
    _, pick = first_failure([
        (missing_id, "ID", "Missing order id."), (bad_id | ~eq(status, "CREATED"), "BADID", "Invalid order id."),
        (F.col("addr_missing"), "NOADDR", "Missing address."), (~F.col("addr_ok"), "ADDR", "Invalid address."),
        (~eq(stage, 1), "UNPAID", "Transfer not complete."), (courier.isNotNull(), "TAKEN", "Delivery not complete.")])
    own = F.coalesce(F.lower(F.col("signer")) == F.lower(F.col("customer_address")), F.lit(False))
    _, dlv = first_failure(
        [(missing_id, "ID", "Missing order id."), (bad_id | ~eq(status, "PENDING"), "BADID", "Invalid order id.")]
        + keys + [(~own, "OWNER", "Invalid customer account."), (eq(stage, 0), "UNPAID", "Transfer not complete."),
                  (~eq(stage, 2), "UNDELIVERED", "Delivery not complete.")])
    action = F.col("action")
    message = F.when(action == "pay", pay).when(action == "pickup", pick).when(action == "deliver", dlv) \
        .otherwise(F.lit("Unknown action."))
    out = df.withColumn("message", message).withColumn("accepted", F.col("message").isNull())
    new_stage = F.when(action == "pay", 1).when(action == "pickup", 2).when(action == "deliver", 3)
    return out.withColumn("stage_before", F.when(F.col("known"), stage).cast("int")) \
        .withColumn("stage_after", F.when(F.col("known"), F.when(F.col("accepted"), new_stage).otherwise(stage)).cast("int")) \
        .withColumn("courier", F.when(F.col("accepted") & (action == "pickup"), normal_address(F.col("addr"))))


def check_commands(order_commands: DataFrame, shop_orders: DataFrame, escrow_contracts: DataFrame,
                   action: str) -> DataFrame:
    """Judge commands of one action against the given snapshot alone."""
    cmds = parse_commands(order_commands.where(F.col("action") == action))
    df = with_state(cmds, order_state(shop_orders, escrow_contracts))
    return judge(df, F.col("init_status"), F.col("init_stage"), F.col("init_courier"))


@dataclass
class Replay:
    verdicts: DataFrame    # every command with its verdict and state before and after
    milestones: DataFrame  # per order: state plus m1/m2/m3 structs (seq, ts[, addr])
    state: DataFrame       # final state per escrow row


def replay_orders(order_commands: DataFrame, shop_orders: DataFrame, escrow_contracts: DataFrame) -> Replay:
    return replay_from_state(parse_commands(order_commands), order_state(shop_orders, escrow_contracts))


def replay_from_state(commands: DataFrame, state: DataFrame) -> Replay:
    """Replay parsed commands over a state table shaped like :func:`order_state`."""
    # Commands are parsed once and milestones found once, however many results are made of them.
    cmds = cut(flag_commands(with_state(cut(commands.drop("body")), state)))
    c = F.col
    pays = cmds.where(c("pay_ok") & (c("init_stage") == 0)).groupBy("order_id") \
        .agg(F.min_by(F.struct("seq", "ts"), "seq").alias("m1"))
    picks = cmds.where(c("pick_ok") & (c("init_status") == "CREATED") & c("init_courier").isNull()
                       & c("init_stage").isin(0, 1)).join(pays, "order_id", "left") \
        .where((c("init_stage") == 1) | (c("m1").isNotNull() & (c("seq") > c("m1.seq")))) \
        .groupBy("order_id").agg(F.min_by(F.struct("seq", "ts", normal_address(c("addr")).alias("addr")), "seq").alias("m2"))
    dels = cmds.where(c("del_ok")).join(picks, "order_id", "left") \
        .where((c("m2").isNotNull() & (c("seq") > c("m2.seq")))
               | ((c("init_status") == "PENDING") & (c("init_stage") == 2))) \
        .groupBy("order_id").agg(F.min_by(F.struct("seq", "ts"), "seq").alias("m3"))
    milestones = cut(state.join(pays, "order_id", "left").join(picks, "order_id", "left").join(dels, "order_id", "left"))

    s = c("seq")
    m = milestones.select("order_id", "m1", "m2", "m3")
    keyed = cmds.where(c("order_id").isNotNull()).join(m, "order_id", "left")
    loose = cmds.where(c("order_id").isNull())
    j = keyed.unionByName(loose, allowMissingColumns=True)

    def before(name):
        return F.coalesce(c(f"{name}.seq") < s, F.lit(False))

    stage = F.when(before("m3"), 3).when(before("m2"), 2).when(before("m1"), 1).otherwise(c("init_stage"))
    status = F.when(before("m3"), "COMPLETE").when(before("m2"), "PENDING").otherwise(c("init_status"))
    courier = F.when(before("m2"), c("m2.addr")).otherwise(c("init_courier"))
    j = j.withColumn("cur_stage", stage).withColumn("cur_status", status).withColumn("cur_courier", courier)
    verdicts = judge(j, c("cur_status"), c("cur_stage"), c("cur_courier"))

    final = milestones.select(
        "order_id",
        F.when(c("m3").isNotNull(), "COMPLETE").when(c("m2").isNotNull(), "PENDING").otherwise(c("init_status")).alias("status"),
        F.when(c("m3").isNotNull(), 3).when(c("m2").isNotNull(), 2).when(c("m1").isNotNull(), 1)
        .otherwise(c("init_stage")).cast("int").alias("stage"),
        F.when(c("m2").isNotNull(), c("m2.addr")).otherwise(c("init_courier")).alias("courier_address"),
        (c("m1").isNotNull().cast("long") + c("m2").isNotNull().cast("long") + c("m3").isNotNull().cast("long"))
        .alias("accepted_commands"),
        F.greatest(c("m1.seq"), c("m2.seq"), c("m3.seq")).alias("last_seq"),
    )
    return Replay(verdicts, milestones, final)


def replay_rows(replay: Replay) -> DataFrame:
    return replay.verdicts.select("seq", "order_id", "accepted", "message", "action", "stage_before", "stage_after")


def owner_wallet(accounts: DataFrame) -> Column:
    return accounts.where(F.col("role_id") == 1).agg(F.min(F.lower(F.col("wallet")))).scalar()


def floor_percent(wei: Column, pct: int) -> Column:
    """floor(wei x pct / 100) in exact decimal arithmetic (``div`` would wrap)."""
    x = wei * F.lit(pct)
    return ((x - F.pmod(x, F.lit(100))) / F.lit(100)).cast("decimal(38,0)")


def escrow_transfers(replay: Replay, accounts: DataFrame, owner_pct: int = 80) -> DataFrame:
    """Every payment into escrow and payout from it, with the time of its command."""
    v = replay.verdicts.where(F.col("accepted"))
    pays = v.where(F.col("action") == "pay").select(
        "ts", "seq", F.lit("payment").alias("kind"), "order_id", F.lower(F.col("signer")).alias("payer"),
        F.lit("escrow").alias("payee"), F.col("amount_wei").alias("wei"))
    dels = v.where(F.col("action") == "deliver")
    owner = floor_percent(F.col("amount_wei"), owner_pct)
    shares = dels.select(
        "ts", "seq", "order_id", F.inline(F.array(
            F.struct(F.lit("owner_share").alias("kind"), owner_wallet(accounts).alias("payee"), owner.alias("wei")),
            F.struct(F.lit("courier_share").alias("kind"), F.lower(F.col("cur_courier")).alias("payee"),
                     (F.col("amount_wei") - owner).cast("decimal(38,0)").alias("wei")))))
    shares = shares.select("ts", "seq", "kind", "order_id", F.lit("escrow").alias("payer"), "payee", "wei")
    return pays.unionByName(shares)


def escrow_settlement(replay: Replay, accounts: DataFrame, owner_pct: int = 80) -> DataFrame:
    return escrow_transfers(replay, accounts, owner_pct).drop("ts")


def wallet_statement(transfers: DataFrame) -> DataFrame:
    """Per wallet and day with a transfer: balance before, wei received and paid, balance after.

    A missing wallet is 'unknown'.  Transfers are added up per day before balances
    run over the days, so the wallet that every transfer passes is no longer than others.
    """
    none = F.lit(0).cast("decimal(38,0)")
    moves = transfers.select(F.to_date("ts").alias("day"), F.inline(F.array(
        F.struct(F.coalesce("payee", F.lit("unknown")).alias("wallet"), F.col("wei").alias("received"), none.alias("paid")),
        F.struct(F.coalesce("payer", F.lit("unknown")).alias("wallet"), none.alias("received"), F.col("wei").alias("paid")))))
    daily = moves.groupBy("wallet", "day").agg(F.sum("received").alias("received"), F.sum("paid").alias("paid"))
    change = F.col("received") - F.col("paid")
    closing = F.sum(change).over(Window.partitionBy("wallet").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("closing", closing).select(
        "wallet", "day", *[c.cast("decimal(38,0)").alias(n) for n, c in (
            ("opening", F.col("closing") - change), ("received", F.col("received")), ("paid", F.col("paid")),
            ("closing", F.col("closing")))])


def courier_earnings(settlement: DataFrame, final_state: DataFrame) -> DataFrame:
    shares = settlement.where(F.col("kind") == "courier_share").groupBy(F.col("payee").alias("courier_address")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("wei").alias("wei"))
    holding = final_state.where((F.col("stage") == 2) & F.col("courier_address").isNotNull()) \
        .groupBy(F.lower(F.col("courier_address")).alias("courier_address")).agg(F.count(F.lit(1)).alias("in_delivery"))
    j = shares.join(holding, "courier_address", "full")
    return j.select("courier_address", F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
                    F.coalesce("wei", F.lit(0)).cast("decimal(38,0)").alias("wei"),
                    F.coalesce("in_delivery", F.lit(0)).cast("long").alias("in_delivery"))


def command_rejection_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("action", "message").agg(
        F.countDistinct("seq").alias("commands"), F.countDistinct("order_id").alias("orders"))


def delivery_times(replay: Replay) -> DataFrame:
    m = replay.milestones.where(F.col("m3").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("m1.ts"), F.col("m3.ts"))
    return m.select("order_id", F.col("m1.ts").alias("paid_at"), F.col("m2.ts").alias("picked_at"),
                    F.col("m3.ts").alias("delivered_at"), (micros / F.lit(3.6e9)).alias("hours_to_deliver"))


def escrow_reconciliation(settlement: DataFrame, final_state: DataFrame) -> DataFrame:
    per = settlement.groupBy("order_id").agg(
        F.sum(F.when(F.col("kind") == "payment", F.col("wei")).otherwise(0)).alias("paid_in"),
        F.sum(F.when(F.col("kind") != "payment", F.col("wei")).otherwise(0)).alias("paid_out"))
    return per.join(final_state.select("order_id", F.col("stage").alias("final_stage")), "order_id", "left").select(
        "order_id", F.col("paid_in").cast("decimal(38,0)").alias("paid_in"),
        F.col("paid_out").cast("decimal(38,0)").alias("paid_out"),
        (F.col("paid_in") - F.col("paid_out")).cast("decimal(38,0)").alias("held"), "final_stage")


def payment_shortfalls(replay: Replay) -> DataFrame:
    v = replay.verdicts.where(F.col("message") == "Insufficient funds")
    bal = F.coalesce(F.col("balance_wei"), F.lit(0)).cast("decimal(38,0)")
    need = (F.col("amount_wei") + F.coalesce(F.col("fee_wei"), F.lit(0))).cast("decimal(38,0)")
    return v.select("seq", "order_id", "signer", bal.alias("balance_wei"), need.alias("needed_wei"),
                    (need - bal).cast("decimal(38,0)").alias("shortfall_wei"))


def order_status_merge(shop_orders: DataFrame, final_state: DataFrame) -> DataFrame:
    st = final_state.select("order_id", F.col("status").alias("new_status"))
    return shop_orders.join(st, "order_id", "left").select(
        "order_id", "created_at", "price", F.coalesce("new_status", "status").alias("status"), "email", "address")

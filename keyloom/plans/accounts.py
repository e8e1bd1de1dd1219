"""Account jobs for people: daily statements, unusual amounts and a replay that refuses overdrafts.

All take the ``bank_transactions`` topic table and use its accepted records with a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom import session
from keyloom.operators.folds import ordered_fold
from keyloom.plans.transactions import TOPIC_TABLE, decoded_accepted
from keyloom.sources import landing


def account_statements(df: DataFrame) -> DataFrame:
    """Per account and UTC day of the transactions' own time: opening balance, money in and out, closing balance.

    Transactions are summed per day before the window, which then holds one row per account and day.
    """
    days = decoded_accepted(df, skip_null_keys=True).groupBy("key", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(F.greatest("amount", F.lit(0))).alias("money_in"),
        F.sum(F.least("amount", F.lit(0))).alias("money_out"),
    )
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = days.withColumn("opening_balance", F.coalesce(F.sum(F.col("money_in") + F.col("money_out")).over(earlier), F.lit(0)))
    closing = F.col("opening_balance") + F.col("money_in") + F.col("money_out")
    return opened.select("key", "day", "count", "opening_balance", "money_in", "money_out", closing.alias("closing_balance"))


def medians(values: DataFrame, name: str) -> DataFrame:
    """Per key the value of rank n/2, rounded up, as ``name``, and n as ``records``. values: key and value.

    Equal values are counted first; the window then streams over the distinct values of a key in order.
    """
    counts = values.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("key").agg(F.sum("n").alias("records"))
    ranked = counts.withColumn("rank", F.sum("n").over(Window.partitionBy("key").orderBy("value")))
    upper = ranked.join(totals, "key").where(F.col("rank") * 2 >= F.col("records"))
    return upper.groupBy("key", "records").agg(F.min("value").alias(name))


def unusual_transactions(df: DataFrame, least_records: int = 10, times: int = 10) -> DataFrame:
    """Transactions further from their account's median amount than ``times`` the median distance.

    Accounts with fewer than ``least_records`` transactions have none. Distances are decimals: those of
    64-bit amounts need not fit 64 bits.
    """
    rows = decoded_accepted(df, skip_null_keys=True).select("partition", "offset", "key", "amount")
    usual = medians(rows.select("key", F.col("amount").alias("value")), "usual_amount").where(F.col("records") >= least_records)
    distance = F.abs(F.col("amount").cast("decimal(20,0)") - F.col("usual_amount"))
    far = rows.join(usual.drop("records"), "key").withColumn("distance", distance)
    spread = medians(far.select("key", F.col("distance").alias("value")), "spread").drop("records")
    unusual = far.join(spread, "key").where(F.col("distance") > F.col("spread") * times)
    return unusual.select("partition", "offset", "key", "amount", "usual_amount", F.col("spread").cast("long").alias("spread"))


def refuse_overdraft(state: dict, record: dict) -> dict:
    """Apply a record, which sums up ``count`` transactions, unless the balance would fall below 0."""
    amount, count = int(record["amount"]), int(record["count"])
    if state["balance"] + amount < 0:
        return {**state, "refused": state["refused"] + count, "refused_total": state["refused_total"] + amount}
    return {**state, "applied": state["applied"] + count, "balance": state["balance"] + amount}


def decide_overdraft(state: dict, record: dict) -> dict:
    """``refuse_overdraft`` as a decision on each transaction: whether it is applied, and the balance after it."""
    balance = state["balance"] + int(record["amount"])
    return {"applied": True, "balance": balance} if balance >= 0 else {"applied": False, "balance": state["balance"]}


def _only_risky_rows(rows: DataFrame, bits: int) -> DataFrame:
    """``rows`` (key, partition, offset, amount) with a ``count``, where each run of offsets that can't overdraw is one row: its sum.

    Refused amounts are negative, so a balance is never lower than what it would be if each overdraft were only filled up to 0. That lower
    bound needs no replay: it follows from each run's sum and its lowest partial sum. A run that stays at 0
    or above from there is applied whole, whatever was refused before.
    """
    run = ["key", "partition", "run"]
    within = Window.partitionBy(run).orderBy("offset")
    summed = rows.withColumn("run", F.shiftright("offset", bits)).withColumn("so_far", F.sum("amount").over(within))
    runs = summed.groupBy(run).agg(F.min("offset").alias("offset"), F.sum("amount").alias("amount"), F.count("*").alias("count"), F.min("so_far").alias("lowest"))
    earlier = Window.partitionBy("key").orderBy("partition", "run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("amount").over(earlier), F.lit(0)))
    filled = F.least(F.lit(0), F.min(F.col("before") + F.col("lowest")).over(earlier))
    runs = runs.withColumn("risky", F.col("before") - filled + F.col("lowest") < 0)
    columns = ["key", "partition", "offset", "amount", "count"]
    risky = summed.join(runs.where("risky").select(run), run, "left_semi").withColumn("count", F.lit(1).cast("long"))
    return runs.where("NOT risky").select(columns).unionByName(risky.select(columns))


def replay_without_overdraft(df: DataFrame, bits: int = 16) -> DataFrame:
    """Per account, its transactions replayed in log order: those applied and refused, the balance and the sum refused.

    Runs of up to ``2**bits`` offsets are summed up by many tasks, also those of one busy account. Only where the balance could fall below 0
    are transactions taken one by one.
    """
    rows = decoded_accepted(df, skip_null_keys=True).select("key", "partition", "offset", "amount")
    start = {"applied": 0, "refused": 0, "balance": 0, "refused_total": 0}
    folded = ordered_fold(_only_risky_rows(rows, bits), ["key"], ["partition", "offset"], start, refuse_overdraft)
    state = F.from_json("state", ", ".join(f"{name} long" for name in start))
    return folded.select("key", state.alias("s")).select("key", "s.*")


def statement_corrections(df: DataFrame) -> DataFrame:
    """Daily statements that were incomplete when issued, at the end of their day: late transactions, the balance as issued and as it stands now.

    A transaction is late for each statement from its own day to the day before it arrived. So it opens a span of days at its day and closes it at
    its arrival; sums over days then give each statement's late records, with one row per account and day in the window.
    """
    rows = decoded_accepted(df, True, "timestamp").select("key", F.to_date("time").alias("day"), F.to_date("timestamp").alias("arrived"), "amount")
    late = F.col("arrived") > F.col("day")
    change = lambda day, count, amount, statement: F.struct(
        day.alias("day"), count.cast("long").alias("late"), amount.cast("long").alias("late_amount"),
        (F.col("amount") if statement else F.lit(0)).cast("long").alias("amount"), F.lit(statement).alias("statement"),
    )
    opened = change(F.col("day"), late.cast("long"), F.when(late, F.col("amount")).otherwise(0), True)
    closed = change(F.col("arrived"), F.lit(-1), -F.col("amount"), False)
    changes = rows.select("key", F.inline(F.when(late, F.array(opened, closed)).otherwise(F.array(opened))))
    days = changes.groupBy("key", "day").agg(*(F.sum(c).alias(c) for c in ("late", "late_amount", "amount")), F.max("statement").alias("statement"))
    so_far = Window.partitionBy("key").orderBy("day")
    found = days.select("key", "day", "statement", *(F.sum(c).over(so_far).alias(c) for c in ("late", "late_amount", "amount")))
    return found.where("statement AND late > 0").selectExpr("key", "day", "late AS late_records", "amount - late_amount AS issued_balance", "amount AS closing_balance")


def _transactions(spark: SparkSession, root: str) -> DataFrame:
    session.ensure_conf(spark)
    return landing.topic_table(spark, root, TOPIC_TABLE)


def query_account_statements(spark: SparkSession, root: str) -> DataFrame:
    return account_statements(_transactions(spark, root))


def query_unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    return unusual_transactions(_transactions(spark, root))


def query_replay_without_overdraft(spark: SparkSession, root: str) -> DataFrame:
    return replay_without_overdraft(_transactions(spark, root))


def query_statement_corrections(spark: SparkSession, root: str) -> DataFrame:
    return statement_corrections(_transactions(spark, root))

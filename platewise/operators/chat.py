"""The analytics chat log: message intake, conversation index, context windows,
transcripts and the audit of SQL the assistant ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.sql_audit import ALLOWED_TABLES, audit_label
from platewise.operators.ranking import rank_within
from platewise.operators.silver import GOLD_ITEM_COLUMNS, GOLD_ORDER_COLUMNS
from platewise.operators.vendors import METADATA_COLUMNS

ROLES = ("user", "ai")
MESSAGE_COLUMNS = ("message_id", "conversation_id", "account_id", "role", "content", "created_at")
DEFAULT_TITLE = "New Conversation"
TITLE_CHARS = 50


def _message_checks(messages: DataFrame, threads: DataFrame) -> DataFrame:
    owners = threads.select("conversation_id", "account_id", F.lit(True).alias("_owned")).distinct()
    joined = messages.join(owners, ["conversation_id", "account_id"], "left")
    reason = (
        F.when(F.col("content").isNull() | (F.col("content") == ""), F.lit("empty content"))
        .when(~F.col("role").isin(*ROLES), F.lit("unknown role"))
        .when(F.col("_owned").isNull(), F.lit("conversation not owned by sender"))
    )
    return joined.withColumn("reason", reason).drop("_owned")


def message_ingest(messages: DataFrame, threads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into accepted and quarantined (with a reason).

    Accepted: content neither null nor empty, role exactly 'user' or 'ai',
    and a thread with the same conversation_id and account_id.
    """
    checked = _message_checks(messages, threads)
    accepted = checked.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS, "reason")
    return accepted, rejected


def accepted_messages(messages: DataFrame, threads: DataFrame, *more: str) -> DataFrame:
    """Accepted messages only, as a semi-join on (conversation_id, account_id); with ``more`` of their columns."""
    ok = messages.where(
        F.col("content").isNotNull() & (F.col("content") != "") & F.col("role").isin(*ROLES)
    )
    return ok.join(threads.select("conversation_id", "account_id"), ["conversation_id", "account_id"], "left_semi").select(
        *MESSAGE_COLUMNS, *more
    )


def conversation_index(threads: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per account, conversations by latest activity with a title from the first user message.

    Per conversation the aggregate keeps only the earliest user message and
    the latest AI time, so a long conversation costs one row, not its history.
    The per-account rank is computed without gathering an account in one task.
    """
    per_conv = accepted.groupBy("conversation_id").agg(
        F.min_by(
            F.col("content"),
            F.when(F.col("role") == "user", F.struct("created_at", "message_id")),
        ).alias("first_user_content"),
        F.max(F.when(F.col("role") == "ai", F.col("created_at"))).alias("last_ai_at"),
    )
    joined = threads.select("account_id", "conversation_id", "created_at").join(per_conv, "conversation_id", "left")
    title = F.coalesce(F.substring(F.col("first_user_content"), 1, TITLE_CHARS), F.lit(DEFAULT_TITLE))
    updated = F.greatest(F.col("created_at"), F.col("last_ai_at"))
    out = joined.select("account_id", "conversation_id", title.alias("title"), "created_at", updated.alias("updated_at"))
    # one account may own a large share of all conversations: rank by a
    # range-partitioned sort rather than a window holding the account in one task
    ranked = rank_within(out, "account_id", [F.col("updated_at").desc(), F.col("conversation_id").asc()])
    return ranked.select("account_id", "conversation_id", "title", "created_at", "updated_at", "rank")


def conversation_context(accepted: DataFrame, n: int = 5) -> DataFrame:
    """The last n accepted messages of every conversation, numbered oldest first.

    ``row_number() <= n`` is planned as a window group limit, so each
    conversation's tail is cut to n rows before the shuffle as well as after.
    """
    newest_first = Window.partitionBy("conversation_id").orderBy(F.col("created_at").desc(), F.col("message_id").desc())
    tail = accepted.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= n)
    oldest_first = Window.partitionBy("conversation_id").orderBy(F.col("_rn").desc())
    out = tail.withColumn("pos", F.row_number().over(oldest_first).cast("int"))
    return out.select("conversation_id", "pos", "message_id", "role", "content", "created_at")


def conversation_transcript(threads: DataFrame, accepted: DataFrame, account_id: str) -> DataFrame:
    """Every conversation of one account with its accepted messages, oldest first."""
    convs = threads.where(F.col("account_id") == account_id).select("conversation_id")
    msgs = accepted.join(convs, "conversation_id", "left_semi")
    grouped = msgs.groupBy("conversation_id").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "message_id", "role", "content"))).alias("_m")
    )
    messages = F.transform(
        F.col("_m"),
        lambda m: F.struct(
            m["message_id"].alias("message_id"),
            m["role"].alias("role"),
            m["content"].alias("content"),
            m["created_at"].alias("created_at"),
        ),
    )
    return grouped.select("conversation_id", messages.alias("messages"))


def sql_log_audit(messages: DataFrame) -> DataFrame:
    """Label every logged SQL text with the first read-only rule it fails."""
    logged = messages.where(F.col("metadata.sql").isNotNull())
    return logged.select("message_id", "conversation_id", audit_label(F.col("metadata.sql")).alias("label"))


def schema_usage(messages: DataFrame) -> DataFrame:
    """How many valid logged queries name each table and field, and when last; names never used have 0.

    A name counts once per message, as a whole word in any case.
    """
    gold = {*GOLD_ORDER_COLUMNS, *GOLD_ITEM_COLUMNS}
    names = [("table", name, name.startswith("ai_")) for name in ALLOWED_TABLES]
    names += [("field", name, name in gold) for name in sorted(gold.union(METADATA_COLUMNS))]
    known = messages.sparkSession.createDataFrame(names, "kind string, name string, in_gold boolean")
    sql = F.col("metadata.sql")
    words = F.array_distinct(F.transform(F.regexp_extract_all(sql, F.lit("[A-Za-z0-9_]+"), F.lit(0)), F.lower))
    used = messages.where(audit_label(sql) == "valid").select(F.explode(words).alias("name"), "created_at")
    counts = used.groupBy("name").agg(F.count(F.lit(1)).alias("queries"), F.max("created_at").alias("last_used"))
    return known.join(counts, "name", "left").select(
        "kind", "name", "in_gold", F.coalesce("queries", F.lit(0).cast("long")).alias("queries"), "last_used"
    )


def response_report(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """Per UTC day: questions asked, how many were answered, how fast, and how many answers ran SQL that breaks the rules.

    A question is answered if the next accepted message of its conversation is the
    assistant's; the answer counts on the question's day. ``p95_seconds`` is the least
    time that 95 of 100 answers don't exceed.
    """
    accepted = accepted_messages(messages, threads, "metadata.sql")
    in_turn = Window.partitionBy("conversation_id").orderBy("created_at", "message_id")
    following = F.lead(F.struct("role", "created_at", "sql")).over(in_turn)
    questions = accepted.withColumn("next", following).where(F.col("role") == "user")
    answered = F.coalesce(F.col("next.role") == "ai", F.lit(False))
    seconds = F.when(answered, (F.unix_micros("next.created_at") - F.unix_micros("created_at")) / 1e6)
    sql = F.col("next.sql")
    refused = answered & sql.isNotNull() & (audit_label(sql) != "valid")
    judged = questions.select(F.to_date("created_at").alias("day"), answered.alias("answered"), refused.alias("refused"), seconds.alias("seconds"))
    return judged.groupBy("day").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_if("answered").alias("answered"),
        F.count_if("refused").alias("refused_sql"),
        F.avg("seconds").alias("mean_seconds"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds)").cast("double").alias("p95_seconds"),
    )

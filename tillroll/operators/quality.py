"""Load rules checked on an incoming batch before anything is written.

Spark's Parquet tables enforce neither NOT NULL, keys nor foreign keys, so
the load jobs check them on the batch: required values, key uniqueness
within the batch and against stored rows, references to known customers,
and value types and lengths. Each check returns the offending rows or
counts; a load writes only when every count is zero.

Checks aggregate before they join: incoming lines are first counted per
customer, so a customer holding a large share of the lines never becomes a
hot join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import strict_iso_date, trimmed_blank
from tillroll.functions.text import MAX_TEXT_LENGTH, over_length

#: Required columns of the landed sales lines and user records.
SALES_REQUIRED = ("order_id", "customer_id", "product_id", "quantity", "price", "order_date")
USERS_REQUIRED = ("id", "email")
USER_TEXT_COLUMNS = ("name", "username", "email")
USER_TUPLE = ("id", "name", "username", "email")


def missing_value(df: DataFrame, column: str) -> Column:
    """NULL, or for the raw ``order_date`` text also empty or blank."""
    if column == "order_date" and dict(df.dtypes).get(column) == "string":
        return trimmed_blank(column)
    return F.col(column).isNull()


def bad_order_date(column: str = "order_date") -> Column:
    """Non-blank order date text that is not a real YYYY-MM-DD date."""
    return ~trimmed_blank(column) & strict_iso_date(column).isNull()


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def invalid_sales_line(df: DataFrame) -> Column:
    """A landed sales line that breaks a NOT NULL or date rule."""
    return any_of([missing_value(df, c) for c in SALES_REQUIRED]) | bad_order_date()


def line_rejection_reason() -> Column:
    """Why a landed sales line cannot be loaded, NULL when it can: the first
    missing required value ('missing_<column>'), else 'bad_order_date'."""
    reason = F.lit(None).cast("string")
    for name in ("order_id", "customer_id", "product_id", "quantity", "price"):
        reason = F.when(reason.isNull() & F.col(name).isNull(),
                        F.lit(f"missing_{name}")).otherwise(reason)
    reason = F.when(reason.isNull() & trimmed_blank("order_date"),
                    F.lit("missing_order_date")).otherwise(reason)
    return F.when(reason.isNull() & strict_iso_date("order_date").isNull(),
                  F.lit("bad_order_date")).otherwise(reason)


def accepted_users(users: DataFrame) -> DataFrame:
    """(id, name, username, email) of each user id that can become a customer:
    all its records agree, it has an email, and no text is over the limit."""
    tuples = F.struct("name", "username", "email")
    return (user_batch(users).filter(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("tuples"), F.max(tuples).alias("user"))
            .filter(F.col("tuples") == 1).select("id", "user.*")
            .filter(F.col("email").isNotNull() & ~F.coalesce(
                any_of([over_length(c) for c in USER_TEXT_COLUMNS]), F.lit(False))))


def rejected_lines(incoming: DataFrame, customers: DataFrame) -> DataFrame:
    """Every landed sales line with ``reason``: the first of 'missing_value',
    'bad_order_date' and 'unknown_customer' (not in ``customers``) that keeps it
    from being loaded, or NULL."""
    missing = F.when(any_of([missing_value(incoming, c) for c in SALES_REQUIRED]), "missing_value")
    bad_date = F.when(bad_order_date(), "bad_order_date")
    known = customers.select(F.col("id").alias("customer_id")).distinct().withColumn("_known", F.lit(True))
    unknown = F.when(F.col("_known").isNull(), "unknown_customer")
    return incoming.join(known, "customer_id", "left").select(
        *incoming.columns, F.coalesce(missing, bad_date, unknown).alias("reason"))


def rejected_column(rows: DataFrame) -> Column:
    """The column behind the ``reason`` of a line from :func:`rejected_lines`."""
    missing = F.coalesce(*[F.when(missing_value(rows, c), c) for c in SALES_REQUIRED])
    return F.when(F.col("reason") == "missing_value", missing).when(
        F.col("reason") == "bad_order_date", "order_date").when(F.col("reason") == "unknown_customer", "customer_id")


def rejected_users(users: DataFrame, stored: DataFrame) -> DataFrame:
    """The user records that neither become customers nor equal a stored one,
    with ``reason`` and ``column_name``.

    Reasons, the first that applies: 'missing_value' (no id or email),
    'too_long' (a text over the limit), 'stored_key' (the id is stored with
    other values), 'repeated_key' (records of one id differ).
    """
    batch = user_batch(users)
    counts = batch.groupBy("id").agg(F.count("*").alias("_tuples"))
    same = F.struct(*USER_TUPLE[1:])
    known = stored.select("id", same.alias("_stored"))
    missing = F.coalesce(*[F.when(F.col(c).isNull(), c) for c in USERS_REQUIRED])
    too_long = F.coalesce(*[F.when(over_length(c), c) for c in USER_TEXT_COLUMNS])
    judged = users.join(counts, "id", "left").join(known, "id", "left").where(
        F.col("_stored").isNull() | (F.col("_stored") != same))
    reason = F.when(missing.isNotNull(), "missing_value").when(too_long.isNotNull(), "too_long").when(
        F.col("_stored").isNotNull(), "stored_key").when(F.col("_tuples") > 1, "repeated_key")
    return judged.select(*users.columns, reason.alias("reason"), F.coalesce(missing, too_long, F.lit("id")).alias(
        "column_name")).where("reason is not null")


def not_null_violations(incoming: DataFrame, users: DataFrame) -> DataFrame:
    """Per (table, required column): rows where the value is missing.

    Blank order-date text counts as missing. Only columns with at least one
    violation are listed. One pass per table.
    """
    def counts(df: DataFrame, table: str, required) -> DataFrame:
        wide = df.agg(*[F.count_if(missing_value(df, c)).alias(c) for c in required])
        long = wide.unpivot([], list(required), "column_name", "violations")
        return long.select(F.lit(table).alias("table_name"), "column_name", "violations")

    both = counts(incoming, "incoming_sales", SALES_REQUIRED).unionByName(
        counts(users, "user_payloads", USERS_REQUIRED))
    return both.filter(F.col("violations") > 0)


def user_batch(users: DataFrame) -> DataFrame:
    """Distinct (id, name, username, email) tuples, compared exactly."""
    return users.select(*USER_TUPLE).distinct()


def primary_key_violations(users: DataFrame, stored: DataFrame) -> DataFrame:
    """Customer ids the batch repeats with different values ('repeated') or
    that are already stored ('stored'). An id can have both rows."""
    batch = user_batch(users)
    repeated = (batch.groupBy("id").agg(F.count(F.lit(1)).alias("tuples"))
                .filter(F.col("tuples") >= 2)
                .select("id", F.lit("repeated").alias("reason")))
    ids = batch.select("id").distinct()
    stored_ids = stored.select("id").distinct()
    already = ids.join(stored_ids, "id", "left_semi").select("id", F.lit("stored").alias("reason"))
    return repeated.unionByName(already)


def _lines_per_customer(incoming: DataFrame) -> DataFrame:
    return (incoming.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines")))


def _known_customer_ids(stored: DataFrame, users: DataFrame) -> DataFrame:
    return stored.select("id").unionByName(users.select("id")).distinct()


def foreign_key_orphans(incoming: DataFrame, stored: DataFrame, users: DataFrame) -> DataFrame:
    """Incoming lines whose customer is neither stored nor in the user batch,
    counted per customer id. NULL customer ids are not-null violations, not
    orphans."""
    known = _known_customer_ids(stored, users).withColumnRenamed("id", "customer_id")
    return _lines_per_customer(incoming).join(known, "customer_id", "left_anti")


def type_violations(incoming: DataFrame, users: DataFrame) -> DataFrame:
    """Values that do not fit their column: order dates that are not real
    YYYY-MM-DD dates (after trimming), and user texts over the length limit.
    One row per (table, column, offending value) with the number of rows."""
    dates = (incoming.filter(bad_order_date())
             .groupBy(F.col("order_date").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("incoming_sales").alias("table_name"),
                     F.lit("order_date").alias("column_name"), "value", "rows"))
    texts = users.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in USER_TEXT_COLUMNS])).alias("t")).select("t.*")
    long_texts = (texts.filter(over_length("value", MAX_TEXT_LENGTH))
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit("user_payloads").alias("table_name"), "column_name", "value", "rows"))
    return dates.unionByName(long_texts)


def customer_batch_violations(users: DataFrame, stored: DataFrame) -> DataFrame:
    """Per (id, rule) violations of the user batch before it is appended.

    Rules: 'not_null' (email missing), 'too_long' (a text over the limit),
    'repeated_key' (an id with several distinct tuples), 'stored_key' (an
    id already stored).
    """
    batch = user_batch(users)
    too_long = any_of([over_length(c) for c in USER_TEXT_COLUMNS])
    row_rules = batch.select("id", F.explode(F.array(
        F.when(F.col("email").isNull(), F.lit("not_null")),
        F.when(too_long, F.lit("too_long")),
    )).alias("rule")).filter(F.col("rule").isNotNull())
    keys = primary_key_violations(users, stored).select(
        "id", F.concat(F.col("reason"), F.lit("_key")).alias("rule"))
    return row_rules.unionByName(keys).distinct()


def batch_validation_report(incoming: DataFrame, users: DataFrame,
                            stored: DataFrame) -> DataFrame:
    """Every load rule over the incoming sales and user batches: six rows of
    (table, rule, violations). The load may write only if all are zero.

    Each input is read once. User records are folded to distinct tuples
    with their multiplicity, which gives the row counts of the row rules,
    the tuples per id of the key rule, and the batch's ids. Sales lines are
    folded to one row per customer, so the foreign-key lookup joins
    per-customer counts, not lines.
    """
    too_long = any_of([over_length(c) for c in USER_TEXT_COLUMNS])
    tuples = users.groupBy(*USER_TUPLE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("email").isNull()).alias("no_email"),
        F.max(too_long).alias("too_long"))
    stored_ids = stored.select("id").distinct().withColumn("stored", F.lit(True))
    per_id = tuples.groupBy("id").agg(
        F.count(F.lit(1)).alias("tuples"),
        F.sum(F.when(F.col("no_email"), F.col("rows")).otherwise(0)).alias("no_email_rows"),
        F.sum(F.when(F.col("too_long"), F.col("rows")).otherwise(0)).alias("too_long_rows"),
    ).join(stored_ids, "id", "left")
    user_counts = per_id.agg(
        F.coalesce(F.sum("no_email_rows"), F.lit(0)).cast("long").alias("not_null"),
        F.coalesce(F.sum("too_long_rows"), F.lit(0)).cast("long").alias("type"),
        F.count_if((F.col("tuples") >= 2) | F.col("stored").isNotNull()).alias("primary_key"))

    not_null_sales = any_of([missing_value(incoming, c) for c in SALES_REQUIRED])
    per_customer = incoming.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(not_null_sales).alias("not_null"),
        F.count_if(bad_order_date()).alias("type"))
    known = (per_id.select("id").unionByName(stored_ids.select("id")).distinct()
             .select(F.col("id").alias("customer_id"), F.lit(True).alias("known")))
    checked = per_customer.join(known, "customer_id", "left")
    sales_counts = checked.agg(
        F.coalesce(F.sum("not_null"), F.lit(0)).cast("long").alias("not_null"),
        F.coalesce(F.sum("type"), F.lit(0)).cast("long").alias("type"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNotNull() & F.col("known").isNull(),
                                F.col("lines"))), F.lit(0)).cast("long").alias("foreign_key"))
    sales_rows = sales_counts.unpivot([], ["not_null", "type", "foreign_key"], "rule", "violations")
    user_rows = user_counts.unpivot([], ["not_null", "type", "primary_key"], "rule", "violations")
    return (sales_rows.select(F.lit("incoming_sales").alias("table_name"), "rule", "violations")
            .unionByName(user_rows.select(F.lit("user_payloads").alias("table_name"), "rule",
                                          "violations")))


LANDED_SALES_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "price",
                        "order_date", "source_file", "landed_at")


def landing_file_stats(incoming: DataFrame) -> DataFrame:
    """Per landed file: lines, distinct lines, lines failing the load rules,
    and the first and last landing time.

    Rows are first folded to distinct lines with their multiplicity (exact
    repeats collapse map-side), then summed per file.
    """
    invalid = invalid_sales_line(incoming)
    distinct_lines = incoming.groupBy(*LANDED_SALES_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.max(invalid.cast("int")).alias("invalid"))
    return distinct_lines.groupBy("source_file").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("copies") * F.col("invalid")).cast("long").alias("invalid_lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))

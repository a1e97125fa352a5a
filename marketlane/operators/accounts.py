"""Account tables: sign-ups, logins, deletions, merges and role checks.

Sequential effects are computed in closed form.  Per email, a sign-up is
accepted only when no account holds the email at that moment, and a deletion
only when one does.  For a single log, the state before an event is decided by
the previous sign-up-or-deletion of the same email, so ``lag`` over the email's
events reproduces serial processing exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.ids import dense_index
from marketlane.functions.rules import first_failure, is_blank

# Endpoint -> role whose claim it requires.
ENDPOINT_ROLES = {
    "update": "owner", "product_statistics": "owner", "category_statistics": "owner",
    "search": "customer", "order": "customer", "status": "customer", "delivered": "customer",
    "pay": "customer",
    "orders_to_deliver": "courier", "pick_up_order": "courier",
}
ROLE_IDS = {"register_customer": 2, "register_courier": 3}
DENIED = "Missing Authorization Header"

# Characters with a digit value: decimal digits (Nd) and the other digit
# forms (superscripts, subscripts, circled and parenthesised digits, ...).
DIGIT = ("[\\p{Nd}"
         "\u00b2-\u00b3\u00b9\u1369-\u1371\u19da\u2070\u2074-\u2079\u2080-\u2089"
         "\u2460-\u2468\u2474-\u247c\u2488-\u2490\u24ea\u24f5-\u24fd\u24ff\u2776-\u277e"
         "\u2780-\u2788\u278a-\u2792\U00010a40-\U00010a43\U00010e60-\U00010e68"
         "\U00011052-\U0001105a\U0001f100-\U0001f10a"
         "]")

# Valid when the email *begins* with local@domain.tld (tld at least two chars).
EMAIL_PREFIX = r"^[^@]+@[^@]+\.[^@]{2,}"


def required_role(endpoint: Column) -> Column:
    expr = None
    for ep, role in ENDPOINT_ROLES.items():
        expr = (F.when(endpoint == ep, F.lit(role)) if expr is None else expr.when(endpoint == ep, F.lit(role)))
    return expr


def role_allowed(endpoint: Column, roles: Column) -> Column:
    return F.coalesce(F.array_contains(roles, required_role(endpoint)), F.lit(False))


def role_check(api_calls: DataFrame) -> DataFrame:
    allowed = role_allowed(F.col("endpoint"), F.col("roles"))
    return api_calls.select("seq", "endpoint", allowed.alias("allowed"),
                            F.when(~allowed, F.lit(DENIED)).alias("message"))


def endpoint_denials(api_calls: DataFrame) -> DataFrame:
    checked = api_calls.select("endpoint", F.to_date("ts").alias("day"),
                               role_allowed(F.col("endpoint"), F.col("roles")).alias("allowed"))
    return checked.groupBy("endpoint", "day").agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(~F.col("allowed"), 1)).alias("denied")
    )


def email_valid(email: Column) -> Column:
    return email.rlike(EMAIL_PREFIX)


def password_valid(password: Column) -> Column:
    n = F.length(password)
    return (
        (n >= 8) & (n <= 256)
        & password.rlike(r"\p{IsLowercase}")
        & password.rlike(r"\p{IsUppercase}")
        & password.rlike(DIGIT)
    )


def _distinct_seq(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["seq"])


def signup_rules(rows: DataFrame) -> DataFrame:
    """Stateless rules of a sign-up: missing fields, email, password."""
    rules = [(is_blank(F.col(f)), "MISSING", f"Field {f} is missing.")
             for f in ("forename", "surname", "email", "password")]
    rules += [(~email_valid(F.col("email")), "EMAIL", "Invalid email."),
              (~password_valid(F.col("password")), "PASSWORD", "Invalid password.")]
    _, message = first_failure(rules)
    return rows.withColumn("pre_message", message)


def _signups(auth_requests: DataFrame) -> DataFrame:
    rows = _distinct_seq(auth_requests.where(F.col("action").isin(*ROLE_IDS)))
    role = F.when(F.col("action") == "register_customer", 2).otherwise(3).cast("long")
    return signup_rules(rows.withColumn("role_id", role)).withColumn("email_key", F.lower(F.col("email")))


def account_registration(auth_requests: DataFrame, accounts: DataFrame):
    """Judge sign-ups in seq order; returns (verdicts, new account rows)."""
    signups = _signups(auth_requests)
    taken = accounts.select(F.lower(F.col("email")).alias("email_key")).distinct().withColumn("taken", F.lit(True))
    judged = signups.join(taken, "email_key", "left")
    # Among otherwise valid sign-ups of a free email, the first by seq wins.
    ok = F.col("pre_message").isNull() & F.col("taken").isNull()
    first = judged.where(ok).groupBy("email_key").agg(F.min("seq").alias("first_seq"))
    judged = judged.join(first, "email_key", "left")
    message = F.when(F.col("pre_message").isNotNull(), F.col("pre_message")) \
        .when(F.col("taken") | (F.col("seq") != F.col("first_seq")), F.lit("Email already exists."))
    judged = judged.withColumn("message", message).withColumn("accepted", F.col("message").isNull())
    first_id = accounts.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar() + 1
    accepted = dense_index(judged.where("accepted"), ["seq"], "user_id", start=first_id)
    verdicts = judged.where(~F.col("accepted")).withColumn("user_id", F.lit(None).cast("long")) \
        .unionByName(accepted, allowMissingColumns=True)
    out = verdicts.select("seq", "email", "accepted", "message", "role_id", "user_id")
    new_rows = accepted.select("user_id", "email", "credential", "forename", "surname",
                               F.lit(None).cast("string").alias("wallet"), "role_id")
    return out, new_rows


def judge_logins(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Login rows with ``message`` (null if accepted) and the account they match; also for streams."""
    _, pre = first_failure([
        (is_blank(F.col("email")), "MISSING", "Field email is missing."),
        (is_blank(F.col("password")), "MISSING", "Field password is missing."),
        (~email_valid(F.col("email")), "EMAIL", "Invalid email."),
    ])
    # Emails are unique ignoring case, so at most one account matches.
    acc = accounts.select(
        F.lower(F.col("email")).alias("acc_email"), F.col("credential").alias("acc_credential"),
        "user_id", F.col("forename").alias("acc_forename"), F.col("surname").alias("acc_surname"), "role_id",
    )
    matched = rows.withColumn("pre", pre).withColumn("email_key", F.when(F.col("pre").isNull(), F.lower("email"))) \
        .join(acc, (F.col("email_key") == F.col("acc_email")) & (F.col("credential") == F.col("acc_credential")), "left")
    return matched.withColumn("message", F.coalesce(
        F.col("pre"), F.when(F.col("user_id").isNull(), F.lit("Invalid credentials."))))


def login_audit(auth_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    matched = judge_logins(_distinct_seq(auth_requests.where(F.col("action") == "login")), accounts)
    role_name = F.when(F.col("role_id") == 1, "owner").when(F.col("role_id") == 2, "customer") \
        .when(F.col("role_id") == 3, "courier")
    ok = F.col("message").isNull()
    return matched.select(
        "seq", ok.alias("accepted"), "message",
        F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok, F.col("acc_forename")).alias("forename"),
        F.when(ok, F.col("acc_surname")).alias("surname"),
        F.when(ok, F.array(role_name)).alias("roles"),
    )


def account_deletion(auth_requests: DataFrame, accounts: DataFrame):
    """Bulk delete by email; returns (verdicts, remaining accounts)."""
    rows = _distinct_seq(auth_requests.where(F.col("action") == "delete")) \
        .select("seq", "email", F.lower(F.col("email")).alias("email_key"))
    acc = accounts.select(F.lower(F.col("email")).alias("email_key"), "user_id")
    # Only the first deletion of an existing email is accepted.
    firsts = rows.where(~is_blank(F.col("email"))).groupBy("email_key").agg(F.min("seq").alias("first_seq"))
    judged = rows.join(firsts, "email_key", "left").join(acc, "email_key", "left")
    ok = F.col("user_id").isNotNull() & (F.col("seq") == F.col("first_seq"))
    verdicts = judged.select(
        "seq", "email", ok.alias("accepted"), F.when(~ok, F.lit("Unknown user.")).alias("message"),
        F.when(ok, F.col("user_id")).alias("user_id"),
    )
    removed = verdicts.where("accepted").select("user_id")
    remaining = accounts.join(removed, "user_id", "left_anti")
    return verdicts, remaining


def account_merge(auth_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply sign-ups and deletions in seq order; return the final accounts.

    New holders get user ids above all existing ones, in the order they signed up.

    After any valid sign-up an email exists and after any deletion it does
    not, accepted or not.  So per email: if the last event is a deletion the
    email is gone; otherwise its holder is the first sign-up after the last
    deletion, or, with no deletion at all, the original account if there was
    one and else the first sign-up.  Each of these is a grouped aggregate.
    """
    signups = _signups(auth_requests).where(F.col("pre_message").isNull()).select(
        "seq", "email_key", F.lit("R").alias("kind"), "email", "forename", "surname", "credential", "role_id")
    deletes = _distinct_seq(auth_requests.where(F.col("action") == "delete")) \
        .where(~is_blank(F.col("email"))).select(
            "seq", F.lower(F.col("email")).alias("email_key"), F.lit("D").alias("kind"),
            "email", "forename", "surname", "credential", F.lit(None).cast("long").alias("role_id"))
    events = signups.unionByName(deletes)
    summary = events.groupBy("email_key").agg(
        F.max_by("kind", "seq").alias("last_kind"),
        F.max(F.when(F.col("kind") == "D", F.col("seq"))).alias("last_delete"))
    existing = accounts.select(F.lower(F.col("email")).alias("email_key")).distinct().withColumn("exists0", F.lit(True))
    holder = signups.join(summary.select("email_key", "last_delete"), "email_key") \
        .where(F.col("last_delete").isNull() | (F.col("seq") > F.col("last_delete"))) \
        .groupBy("email_key").agg(F.min_by(F.struct("seq", "email", "forename", "surname", "credential", "role_id"),
                                           "seq").alias("a"))
    fate = summary.join(existing, "email_key", "left").join(holder, "email_key", "left")
    takes_over = (F.col("last_kind") == "R") & (F.col("last_delete").isNotNull() | F.col("exists0").isNull())
    registered = fate.where(takes_over).select(
        F.col("a.email").alias("email"), F.col("a.forename").alias("forename"), F.col("a.surname").alias("surname"),
        F.col("a.credential").alias("credential"), F.col("a.role_id").alias("role_id"),
        F.lit("registered").alias("origin"), F.col("a.seq").alias("registered_seq"),
        F.lit(None).cast("string").alias("wallet"))
    first_id = accounts.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar() + 1
    registered = dense_index(registered, ["registered_seq"], "user_id", start=first_id)
    gone = fate.where((F.col("last_kind") == "D") | takes_over).select("email_key")
    kept = accounts.withColumn("email_key", F.lower(F.col("email"))).join(gone, "email_key", "left_anti").select(
        "email", "forename", "surname", "credential", "role_id",
        F.lit("existing").alias("origin"), F.lit(None).cast("long").alias("registered_seq"), "wallet", "user_id")
    return kept.unionByName(registered)

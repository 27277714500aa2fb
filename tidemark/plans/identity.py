"""Identity resolution: customer ids that share an email address or a phone
number belong to one person, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import digits_only, email_key, is_address_shaped, month_label, parse_timestamp, round_half_up
from tidemark.functions.text import trim_unicode
from tidemark.operators.components import component_sizes, connected_components
from tidemark.operators.joins import skew_safe_join
from tidemark.plans.customers import EMAIL_PLACEHOLDER
from tidemark.plans.reports import customer_values
from tidemark.sources.sinks import replace_table

MIN_PHONE_DIGITS = 10


def contact_keys(raw: DataFrame, placeholder: str = EMAIL_PLACEHOLDER,
                 min_phone_digits: int = MIN_PHONE_DIGITS) -> DataFrame:
    """``(customer_id, key)`` for every linking contact of every raw row.

    Emails link by their trimmed lower-case form, except blanks and the
    placeholder; phones link by their digits when there are enough of them.
    """
    ids = raw.where(F.col("customer_id").isNotNull())
    email = email_key("email")
    phone = digits_only("phone")
    email_link = F.when(email.isNotNull() & (email != "") & (email != placeholder.lower()),
                        F.concat(F.lit("email:"), email))
    phone_link = F.when(F.length(phone) >= min_phone_digits, F.concat(F.lit("phone:"), phone))
    return (ids.select("customer_id", F.explode(F.array(email_link, phone_link)).alias("key"))
               .where(F.col("key").isNotNull()))


def identity_resolution_components(raw: DataFrame) -> DataFrame:
    """One row per non-NULL customer id with its component (smallest id in
    it) and the component's size."""
    nodes = raw.where(F.col("customer_id").isNotNull()).select("customer_id")
    components = connected_components(nodes, contact_keys(raw), node="customer_id", key="key")
    return (component_sizes(components, node="customer_id")
            .select("customer_id", F.col("component").alias("component_id"), "component_size"))


def person_lifetime_value(raw_customers: DataFrame, dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Lifetime value per resolved person.

    Customer ids that share an email or phone (transitively) are one person,
    identified by the smallest id.  Per person: the number of ids, the valid
    fact orders (with an order id) and the exact USD value of all ids, rounded
    half away from zero (NULL when no id has an order), and the earliest
    signup among the ids.  Values are summed per customer before they meet
    the components, so no customer's orders move as rows.
    """
    people = identity_resolution_components(raw_customers).select("customer_id", "component_id")
    values = customer_values(dim, fact).where(F.col("customer_id").isNotNull())
    joined = skew_safe_join(values, people, ["customer_id"], shuffle=True)
    return (joined.groupBy(F.col("component_id").alias("person_id"))
                  .agg(F.count(F.lit(1)).alias("customer_ids"),
                       F.sum("total_orders_placed").cast("long").alias("total_orders_placed"),
                       F.sum("value_exact").alias("_value"),
                       F.min("signup_date").alias("first_signup"))
                  .select("person_id", "customer_ids", "total_orders_placed",
                          round_half_up("_value", 2).alias("lifetime_value_usd"),
                          month_label("first_signup").alias("first_cohort")))


def person_records(raw: DataFrame, people: DataFrame) -> DataFrame:
    """One record per person with the best contact details of all accounts.

    ``people`` holds ``customer_id, person_id``.  Name, email and phone are
    chosen separately: the usable value that arrived last, on a tie the
    smallest.  Usable are a non-empty name, an address-shaped email other than
    the placeholder and a phone of 10 or 11 digits.
    """
    name, email, phone = trim_unicode("full_name"), email_key("email"), digits_only("phone")
    usable = {"full_name": F.when(name != "", name),
              "email": F.when(is_address_shaped(email) & (email != EMAIL_PLACEHOLDER), email),
              "phone": F.when(F.length(phone).between(10, 11), phone)}
    age = (-F.unix_micros("ingested_at")).alias("age")
    latest = [F.min(F.when(value.isNotNull(), F.struct(age, value.alias("value"))))["value"].alias(column)
              for column, value in usable.items()]
    rows = skew_safe_join(raw, people, ["customer_id"])
    details = rows.groupBy("person_id").agg(*latest, F.min(parse_timestamp("signup_date")).alias("signup_date"))
    accounts = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("account_count"))
    # Both sides are grouped by person already, so a merge moves no rows and broadcasts none.
    return details.join(accounts.hint("merge"), "person_id")


def merge_person_accounts(spark: SparkSession, raw: DataFrame, fact: DataFrame, target_dir: str) -> DataFrame:
    """Write ``dim_persons``, ``person_accounts`` (customer id to person id) and
    ``fct_orders`` with a ``person_id`` under ``target_dir``; return the persons.

    ``person_id`` is the smallest customer id of the person, and NULL for orders
    of unknown customers.
    """
    paths = {name: f"{target_dir.rstrip('/')}/{name}" for name in ("person_accounts", "fct_orders", "dim_persons")}
    replace_table(identity_resolution_components(raw).select("customer_id", F.col("component_id").alias("person_id")),
                  paths["person_accounts"])
    people = spark.read.parquet(paths["person_accounts"])
    replace_table(skew_safe_join(fact, people, ["customer_id"], "left"), paths["fct_orders"])
    ordered = (spark.read.parquet(paths["fct_orders"]).where(F.col("person_id").isNotNull())
                    .groupBy("person_id").agg(F.count(F.lit(1)).alias("order_rows")))
    persons = person_records(raw, people).join(ordered.hint("merge"), "person_id", "left")
    replace_table(persons.withColumn("order_rows", F.coalesce("order_rows", F.lit(0))), paths["dim_persons"])
    return spark.read.parquet(paths["dim_persons"])

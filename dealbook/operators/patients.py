"""Recognises the same patient behind several contacts by shared phone numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealbook.operators.components import components
from dealbook.session import stored

LEAST_DIGITS = 10


def _contact(contact_id: F.Column) -> F.Column:
    return F.struct(F.col("branch").alias("branch"), contact_id.alias("id"))


def phone_numbers(digits: F.Column) -> F.Column:
    """A phone's digits in one form: the trunk prefix 8 of 11 digits counts as the
    country code 7; null for numbers that are too short to tell people apart."""
    plain = F.regexp_replace(digits, r"\P{Nd}", "")
    national = (F.length(plain) == 11) & plain.startswith("8")
    return F.when(F.length(plain) >= LEAST_DIGITS, F.when(national, F.concat(F.lit("7"), F.substr(plain, F.lit(2)))).otherwise(plain))


def _lead_contacts(leads: DataFrame) -> DataFrame:
    return leads.filter("contact_id is not null").select("id", _contact(F.col("contact_id")).alias("contact"))


def patients(contacts: DataFrame, phones: DataFrame, leads: DataFrame) -> DataFrame:
    """Every contact with its patient, the smallest contact by branch and id that
    shared phones lead to; both are structs of branch and id. For the arguments see
    `patient_revenue`."""
    own = _lead_contacts(leads)
    everyone = contacts.select(_contact(F.col("id")).alias("contact")).union(own.select("contact")).distinct()
    # Stored, as finding the components reads it many times.
    digits = phones.select("branch", "entity_id", "digits").distinct()
    digits = stored(phones.sparkSession, digits, "contact-phones")
    shared = components(digits.select(_contact(F.col("entity_id")).alias("node"), phone_numbers(F.col("digits")).alias("grp")))
    return everyone.join(shared.withColumnRenamed("node", "contact"), "contact", "left").select(
        "contact", F.coalesce("component", "contact").alias("patient")
    )


def patient_revenue(contacts: DataFrame, phones: DataFrame, leads: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per patient: its smallest contact by branch and id, and its contacts,
    leads, paying leads and paid amount.

    contacts: branch, id; repeats count once. phones: branch, entity_id, digits.
    leads: one row per lead with branch, id and contact_id, its first listed
    contact, which needs no record of its own; null for none. ledger: branch, id,
    kind, amount. Contacts that share a phone are one patient, also through others
    and across branches; one without a phone stands alone.
    """
    amount = F.coalesce("amount", F.lit(0))
    paid = ledger.filter("kind = 'paid'").groupBy("branch", "id").agg(
        F.sum(amount).alias("paid"), F.coalesce(F.bool_or(F.col("amount") > 0), F.lit(False)).alias("pays")
    )
    by_contact = (
        _lead_contacts(leads)
        .select("id", "contact", "contact.branch")
        .join(paid, ["branch", "id"], "left")
        .groupBy("contact")
        .agg(F.count("*").alias("leads"), F.count_if("pays").alias("paying_leads"), F.sum("paid").alias("paid"))
    )
    return (
        patients(contacts, phones, leads)
        .join(by_contact, "contact", "left")
        .groupBy("patient")
        .agg(
            F.count("*").alias("contacts"),
            F.coalesce(F.sum("leads"), F.lit(0)).alias("leads"),
            F.coalesce(F.sum("paying_leads"), F.lit(0)).alias("paying_leads"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("paid"),
        )
        .select(
            F.col("patient.branch").alias("patient_branch"), F.col("patient.id").alias("patient_id"),
            "contacts", "leads", "paying_leads", "paid",
        )
    )


def retention(contacts: DataFrame, phones: DataFrame, leads: DataFrame, ledger: DataFrame) -> DataFrame:
    """For the patients who first paid in a month (first_month): how many there are,
    and per month from then on (months_later) how many paid and their revenue.

    Takes what `patient_revenue` takes, the ledger with pay_date. Only an amount above
    0 makes a patient one who paid; revenue also holds refunds. Months in which nobody
    of the group paid have no row.
    """
    amount = F.coalesce("amount", F.lit(0))
    # One row per lead and month before any join, so that a patient's many payments travel as one.
    paid = ledger.filter("kind = 'paid' and pay_date is not null").groupBy("branch", "id", F.trunc("pay_date", "month").alias("month")).agg(
        F.sum(amount).alias("paid"), F.bool_or(amount > 0).alias("pays")
    )
    months = (
        paid.join(_lead_contacts(leads).select("id", "contact", "contact.branch"), ["branch", "id"])
        .join(patients(contacts, phones, leads), "contact")
        .groupBy("patient", "month")
        .agg(F.sum("paid").alias("paid"), F.bool_or("pays").alias("pays"))
    )
    first = F.min(F.when(F.col("pays"), F.col("month"))).over(Window.partitionBy("patient"))
    groups = (
        months.withColumn("first_month", first)
        .filter("month >= first_month")
        .groupBy("first_month", "month")
        .agg(F.count_if("pays").alias("paying_patients"), F.sum("paid").alias("revenue"))
    )
    # All patients of a group pay in its first month.
    everyone = F.max(F.when(F.col("month") == F.col("first_month"), F.col("paying_patients"))).over(Window.partitionBy("first_month"))
    return groups.withColumn("patients", everyone).filter("paying_patients > 0").select(
        "first_month",
        F.months_between("month", "first_month").cast("int").alias("months_later"),
        "patients",
        "paying_patients",
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
    )

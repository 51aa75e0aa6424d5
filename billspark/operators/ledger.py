"""Cheque register and journal account totals of cheque-paid journal entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.functions.words import number_words


def account_label(c) -> F.Column:
    """Printed account label: the text before the first ' - ' (all of it if absent)."""
    return F.substring_index(c, " - ", 1)


def account_rows(entries: DataFrame) -> DataFrame:
    """One row per account line of each journal entry."""
    return entries.select("name", F.explode("accounts").alias("a")).select(
        "name", F.col("a.account").alias("account"),
        F.col("a.debit_in_account_currency").alias("debit"),
        F.col("a.credit_in_account_currency").alias("credit"))


def journal_account_totals(entries: DataFrame) -> DataFrame:
    """Per entry and full account name: sum of debit + credit, NULL as 0."""
    rows = account_rows(entries)
    return rows.groupBy("name", "account").agg(
        F.sum(F.coalesce("debit", F.lit(0)) + F.coalesce("credit", F.lit(0)))
        .cast("decimal(38,2)").alias("total")).select(
        "name", "account", account_label(F.col("account")).alias("label"), "total")


def cheque_register(entries: DataFrame) -> DataFrame:
    """One printable register row per cheque; a missing or zero amount is an error."""
    amount = F.round(F.col("cheque_amount"), 2)
    missing = F.col("cheque_amount").isNull() | (F.col("cheque_amount") == 0)
    text = F.format_number(amount, 2)
    cents = F.substring_index(text, ".", -1)
    words = F.concat(number_words(F.floor(F.abs(amount))), F.lit(" PESOS CON "), cents,
                     F.lit("/100"))
    labels = F.array_join(F.array_distinct(F.transform(
        F.coalesce(F.col("accounts"), F.array()), lambda a: account_label(a["account"]))), ", ")
    return entries.select(
        "name", "cheque_no", "cheque_date",
        F.date_format("cheque_date", "ddMMyyyy").alias("date_digits"),
        "beneficiario", "user_remark",
        F.when(~missing, text).alias("amount_text"),
        F.when(~missing, cents).alias("cents"),
        F.when(~missing, words).alias("amount_words"),
        labels.alias("accounts"),
        F.when(missing, F.lit("missing amount")).alias("error"))


def bank_reconciliation_list(entries: DataFrame) -> DataFrame:
    """Cheque-paid journal entries as a reconciliation list."""
    return entries.where(F.col("cheque_no").isNotNull() & (F.col("cheque_no") != "")).select(
        "name", "cheque_no", "cheque_date", "cheque_amount", "beneficiario")


def remove_bank_entries(entries: DataFrame, selected: DataFrame) -> DataFrame:
    """Drop the selected rows (by entry name) from a reconciliation list."""
    return entries.join(selected.select("name").distinct(), "name", "left_anti")

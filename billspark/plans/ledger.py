"""Cheque jobs: register, account totals and the bank reconciliation list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billspark.operators import ledger as ops
from billspark.sources.tables import Tables


def cheque_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable register row per cheque, with the amount in words."""
    return ops.cheque_register(Tables(spark, data_dir).cheque_entry)


def journal_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit plus credit per cheque entry and full account name."""
    return ops.journal_account_totals(Tables(spark, data_dir).cheque_entry)


def bank_entry_removal(spark: SparkSession, data_dir: str, selected: DataFrame) -> DataFrame:
    """The reconciliation list of cheque-paid entries without the selected rows."""
    entries = ops.bank_reconciliation_list(Tables(spark, data_dir).cheque_entry)
    return ops.remove_bank_entries(entries, selected)


# Debit plus credit per entry and full account name.
JOURNAL_ACCOUNT_TOTALS_SQL = """
WITH a AS (SELECT name, unnest(accounts) AS a FROM cheque_entry)
SELECT name, a.account AS account,
       CASE WHEN strpos(a.account, ' - ') > 0 THEN split_part(a.account, ' - ', 1)
            ELSE a.account END AS label,
       CAST(sum(coalesce(a.debit_in_account_currency, 0)
                + coalesce(a.credit_in_account_currency, 0)) AS DECIMAL(38,2)) AS total
FROM a GROUP BY name, a.account
"""

# Cheque register columns other than the amount in words.
CHEQUE_REGISTER_FIGURES_SQL = r"""
WITH l AS (SELECT name, list_distinct_ordered AS labels FROM (
             SELECT name, array_agg(label ORDER BY pos) AS list_distinct_ordered FROM (
               SELECT name, label, min(pos) AS pos FROM (
                 SELECT name, CASE WHEN strpos(a.account, ' - ') > 0
                                   THEN split_part(a.account, ' - ', 1) ELSE a.account END
                          AS label, pos
                 FROM (SELECT name, unnest(accounts) AS a,
                              generate_subscripts(accounts, 1) AS pos FROM cheque_entry))
               WHERE label IS NOT NULL GROUP BY name, label) GROUP BY name))
SELECT c.name, c.cheque_no, c.cheque_date, strftime(c.cheque_date, '%d%m%Y') AS date_digits,
       c.beneficiario, c.user_remark,
       CASE WHEN coalesce(c.cheque_amount, 0) <> 0
            THEN format('{:,.2f}', CAST(c.cheque_amount AS DOUBLE)) END AS amount_text,
       CASE WHEN coalesce(c.cheque_amount, 0) <> 0
            THEN right(printf('%.2f', CAST(c.cheque_amount AS DOUBLE)), 2) END AS cents,
       coalesce(array_to_string(l.labels, ', '), '') AS accounts,
       CASE WHEN coalesce(c.cheque_amount, 0) = 0 THEN 'missing amount' END AS error
FROM cheque_entry c LEFT JOIN l ON l.name = c.name
"""

"""Declared schemas of the billing tables.

Money is ``decimal(18,2)``, percents ``decimal(9,2)``.  Tables are read with
these schemas, never inferred, so a column that changes type upstream fails
loudly at the scan instead of silently changing arithmetic.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
PCT = "decimal(9,2)"
SUM_MONEY = "decimal(38,2)"

_DDL = {
    "sales_invoice": (
        "name string, seq bigint, customer string, customer_group string, "
        "posting_date date, docstatus int, is_return boolean, naming_series string, "
        "ncf string, tipo_de_factura string, ars string, nss string, tax_id string, "
        "medico string, autorization string, referido boolean, centro_de_salud string, "
        "selling_price_list string, cobertura decimal(9,2), monto_reclamado decimal(18,2), "
        "monto_autorizado decimal(18,2), diferencia decimal(18,2), copago decimal(18,2), "
        "base_amount decimal(18,6), payment_status string, tipo_de_anulacion string, "
        "amended_from string"
    ),
    "sales_invoice_item": (
        "parent string, idx int, item_code string, item_name string, description string, "
        "item_group string, uom string, qty decimal(9,2), rate decimal(18,2), "
        "amount decimal(18,2), discount_percentage decimal(9,2), cobertura decimal(9,2), "
        "claimed_amount decimal(18,2), authorized_amount decimal(18,2), "
        "difference_amount decimal(18,2), copago decimal(18,2), adjustment decimal(18,2), "
        "paid_sales_invoices string, print_qty int"
    ),
    "invoice_payment": (
        "parent string, idx int, mode_of_payment string, amount decimal(18,2)"
    ),
    "billing_customer": (
        "name string, customer_name string, customer_group string, naming_series string, "
        "tax_id string, tipo_rnc string, ars string, nss string, gender string, edad int, "
        "date_of_birth date, amount_based_on string"
    ),
    "medico": (
        "name string, nombre_completo string, referido decimal(9,2), exequatur string, "
        "telefono string, especialidad string, centro string"
    ),
    "service_item": (
        "item_code string, item_name string, description string, item_group string, "
        "income_account string"
    ),
    "item_price": (
        "price_list string, item_code string, currency string, price_list_rate decimal(18,2)"
    ),
    "pricing_rule": (
        "idx int, rule_type string, item string, item_group string, discount decimal(9,2), "
        "day string"
    ),
    "doc_event": (
        "seq bigint, event_time timestamp, doctype string, docname string, action string, "
        "is_return boolean, customer_group string, reason string"
    ),
    "legacy_invoice": (
        "extract string, row_no bigint, posting_date string, fecha string, ars string, "
        "customer string, paciente string, servicio string, ncf string, factura string, "
        "reclamado double, pagado double, diferencia double, autorizado double"
    ),
    "legacy_tariff": "cups bigint, item string, price string",
    "cheque_entry": (
        "name string, cheque_no string, cheque_date date, cheque_amount decimal(18,2), "
        "beneficiario string, user_remark string, "
        "accounts array<struct<account: string, debit_in_account_currency: decimal(18,2), "
        "credit_in_account_currency: decimal(18,2)>>"
    ),
}

TABLES = tuple(_DDL)

# Read by jobs, but no part of the billing tables' backups: what users and insurers send in,
# and records of centres, suppliers, users and the like.
_OTHER_DDL = {
    "master_record": (
        "name string, doctype string, first_name string, last_name string, email string, "
        "username string, tax_id string, tipo_rnc string, telefono string, direccion string, "
        "is_group boolean, parent_item_group string, default_income_account string, "
        "is_default boolean"
    ),
    "claim_payment": "payment_id bigint, claim string, received_on date, amount decimal(18,2)",
    "user_selection": (
        "selection_id bigint, kind string, payer string, is_return boolean, posting_date date, "
        "documents string"
    ),
}

# Custom invoice columns added on top of the host application's invoice,
# with the default each gets when an older table lacks it.  None is NULL.
INVOICE_CUSTOM_DEFAULTS = {
    "tipo_de_factura": "",
    "ncf": None,
    "ars": None,
    "nss": None,
    "medico": None,
    "autorization": "",
    "cobertura": None,
    "monto_reclamado": 0,
    "monto_autorizado": 0,
    "diferencia": 0,
    "copago": 0,
    "base_amount": None,
    "payment_status": "UNPAID",
    "referido": False,
    "centro_de_salud": None,
    "tipo_de_anulacion": None,
}

# Custom customer columns; all default to NULL.
CUSTOMER_CUSTOM_DEFAULTS = {"tipo_rnc": None, "ars": None, "nss": None, "edad": None,
                            "amount_based_on": None}

CUSTOM_DEFAULTS = {"sales_invoice": INVOICE_CUSTOM_DEFAULTS,
                   "billing_customer": CUSTOMER_CUSTOM_DEFAULTS}


def schema(table: str) -> StructType:
    """The declared ``StructType`` of a billing table."""
    return StructType.fromDDL(ddl(table))


def ddl(table: str) -> str:
    """The declared schema of a table as a DDL string."""
    return _DDL[table] if table in _DDL else _OTHER_DDL[table]

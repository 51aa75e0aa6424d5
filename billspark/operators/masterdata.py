"""Master data: pickers (search), eligibility, customer defaults, price lists
and the normalization of names, codes, tax ids, phones and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billspark.functions import text

CLAIM_ITEM = "Consultas"
RENT_ITEM = "ALQUILER"
PRICE_SEARCH_LIMIT = 20
NEW_LIST_CURRENCY = "DOP"
NEW_LIST_COUNTRY = "República Dominicana"

# Tax id types by code.
TAX_ID_TYPES = {"1": "RNC", "2": "CEDULA", "3": "PASAPORTE"}


# --- search -------------------------------------------------------------------------------

def customer_search(customers: DataFrame, txt: str | None = "",
                    customer_group: str | None = "Clientes") -> DataFrame:
    """Customers of a group whose key fits the ordered-word pattern, by name."""
    group = customer_group or "Clientes"
    hits = customers.where((F.col("customer_group") == group)
                           & text.matches_search("name", txt))
    return hits.select("name", "customer_group").distinct().orderBy("name")


def billed_insurer_search(invoices: DataFrame, txt: str | None = "",
                          customer_group: str | None = "Clientes") -> DataFrame:
    """Insurers on invoices of a customer group fitting the pattern, labelled as payers."""
    hits = invoices.where((F.col("customer_group") == F.lit(customer_group))
                          & F.col("ars").isNotNull() & text.matches_search("ars", txt))
    return hits.select("ars").distinct().select(
        "ars", F.lit("Proveedores").alias("customer_group")).orderBy("ars")


def billable_items(items: DataFrame) -> DataFrame:
    """Items for an invoice without insurer: all but the claim and rent items."""
    return items.where(~F.col("item_code").isin(CLAIM_ITEM, RENT_ITEM)).select("item_code")


def eligible_items(items: DataFrame, prices: DataFrame, invoice_type: str,
                   ars: str | None = None) -> DataFrame:
    """Item codes allowed on an invoice of the given type and insurer."""
    if invoice_type in ("Clientes Seguros", "Meds", "Servimerd"):
        if ars:
            return prices.where(F.col("price_list") == ars).select("item_code").distinct()
        return billable_items(items).distinct()
    if invoice_type == "Proveedores":
        kept = items.where(F.col("item_name") == CLAIM_ITEM)
    elif invoice_type == "Alquiler":
        kept = items.where(F.col("item_name") == RENT_ITEM)
    else:
        kept = items.where(~F.coalesce(F.col("item_name").isin(CLAIM_ITEM, RENT_ITEM),
                                       F.lit(False)))
    return kept.select("item_code").distinct()


def item_price_search(prices: DataFrame, txt: str | None = "", ars: str | None = None,
                      k: int = PRICE_SEARCH_LIMIT) -> DataFrame:
    """First ``k`` matching items of each price list, with a printable price label.

    The per-list limit is a ranked window with a row filter, which Spark runs
    as a partial top-k on each task before the shuffle.
    """
    hits = prices.where(text.matches_search("item_code", txt))
    if ars:
        hits = hits.where(F.col("price_list") == ars)
    order = Window.partitionBy("price_list").orderBy(
        F.col("item_code").asc_nulls_last(), F.col("price_list_rate").asc_nulls_last(),
        F.col("currency").asc_nulls_last())
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    price = F.round(F.col("price_list_rate"), 2).cast("decimal(38,2)").cast("string")
    label = F.when(F.col("currency").isNull() | F.col("price_list_rate").isNull(), F.lit(None)) \
        .otherwise(F.concat(F.col("currency"), F.lit(" $ "), price))
    return ranked.select(F.col("price_list").alias("ars"), F.col("rank").cast("int"),
                         F.col("item_code").alias("item"), label.alias("label"))


# --- eligibility and defaults -------------------------------------------------------------

def required_group(tipo) -> F.Column:
    """Customer group an invoice type requires."""
    return (F.when(tipo == "Proveedores", F.lit("Proveedores"))
            .when(tipo == "Alquiler", F.lit("Alquiler")).otherwise(F.lit("Clientes")))


def eligible_customers(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Whether each invoice's customer is in the group its invoice type requires."""
    groups = customers.select(F.col("name").alias("customer"),
                              F.col("customer_group").alias("_group"))
    df = invoices.select("name", "customer",
                         required_group(F.col("tipo_de_factura")).alias("required_group"))
    df = df.join(groups, "customer", "left")
    return df.select("name", "customer", "required_group",
                     F.coalesce(F.col("_group") == F.col("required_group"), F.lit(False))
                     .alias("eligible"))


def customer_defaults(customers: DataFrame) -> DataFrame:
    """Tax id type and naming series derived from the customer group."""
    patient = F.col("customer_group") == "Clientes"
    tipo = F.when(patient, F.lit("2")).otherwise(F.lit("1"))
    label = F.element_at(F.create_map(*[F.lit(x) for kv in TAX_ID_TYPES.items() for x in kv]),
                         tipo)
    return customers.select("name", tipo.alias("tipo_rnc"), label.alias("tipo_rnc_label"),
                            F.when(patient, F.lit("CUST-")).otherwise(F.lit("PROV-"))
                            .alias("naming_series"))


def last_group_requests(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Per customer with requests: the group after the last one, and how many changed it.

    ``requests`` (``seq``, ``customer``, ``customer_group``) apply in the order
    of ``seq``, repeated rows once, starting from the stored group.
    """
    asked = (requests.select("seq", "customer", "customer_group").distinct()
             .join(customers.select(F.col("name").alias("customer"),
                                    F.col("customer_group").alias("_stored")), "customer"))
    before = F.lag("customer_group").over(Window.partitionBy("customer").orderBy("seq"))
    changed = ~F.col("customer_group").eqNullSafe(F.coalesce(before, "_stored"))
    return asked.withColumn("_changed", changed).groupBy(F.col("customer").alias("name")).agg(
        F.max_by("customer_group", "seq").alias("customer_group"),
        F.count(F.when(F.col("_changed"), 1)).alias("changes"))


PATIENT_FIELDS = ("nss", "ars", "gender", "edad")


def apply_group_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Customers after group changes (``name``, ``customer_group``, ``changes``).

    A customer whose group has really changed, if only for a time, gets the new group, the tax id type
    and naming series of that group, and empty patient fields (nss, ars,
    gender, edad); other customers are unchanged.
    """
    new = changes.select(F.col("name").alias("_name"),
                         F.col("customer_group").alias("_group"), "changes")
    df = customers.join(new, customers["name"] == new["_name"], "left")
    moved = F.coalesce(F.col("changes") > 0, F.lit(False))
    patient = F.col("_group") == "Clientes"
    out = {c: F.when(moved, F.lit(None).cast(customers.schema[c].dataType)).otherwise(F.col(c))
           for c in PATIENT_FIELDS}
    out["customer_group"] = F.when(moved, F.col("_group")).otherwise(F.col("customer_group"))
    out["tipo_rnc"] = F.when(moved, F.when(patient, F.lit("2")).otherwise(F.lit("1"))) \
        .otherwise(F.col("tipo_rnc"))
    out["naming_series"] = F.when(moved, F.when(patient, F.lit("CUST-"))
                                  .otherwise(F.lit("PROV-"))).otherwise(F.col("naming_series"))
    return df.select(*[out.get(c, F.col(c)).alias(c) for c in customers.columns])


def refresh_patient_info(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Invoices whose submitted rows take the customer's nss, tax_id and ars, NULLs included."""
    cust = customers.select(F.col("name").alias("_customer"), F.col("nss").alias("_nss"),
                            F.col("tax_id").alias("_tax_id"), F.col("ars").alias("_ars"),
                            F.lit(True).alias("_found"))
    df = invoices.join(cust, invoices["customer"] == cust["_customer"], "left")
    take = (F.col("docstatus") == 1) & F.coalesce(F.col("_found"), F.lit(False))
    changed = take & ~(F.col("nss").eqNullSafe(F.col("_nss"))
                       & F.col("tax_id").eqNullSafe(F.col("_tax_id"))
                       & F.col("ars").eqNullSafe(F.col("_ars")))
    out = (df.withColumn("_changed", changed)
           .withColumn("nss", F.when(take, F.col("_nss")).otherwise(F.col("nss")))
           .withColumn("tax_id", F.when(take, F.col("_tax_id")).otherwise(F.col("tax_id")))
           .withColumn("ars", F.when(take, F.col("_ars")).otherwise(F.col("ars"))))
    return out.select(*invoices.columns, F.col("_changed").alias("changed"))


# --- price lists --------------------------------------------------------------------------

def existing_price_lists(prices: DataFrame) -> DataFrame:
    """Distinct price lists that have prices."""
    return prices.select("price_list").distinct()


def new_price_list_rows(names: DataFrame) -> DataFrame:
    """Selling price lists named after the given names (column ``price_list_name``)."""
    return names.select(
        "*", F.lit(NEW_LIST_CURRENCY).alias("currency"),
        F.lit(True).alias("selling"), F.lit(True).alias("enabled"),
        F.array(F.lit(NEW_LIST_COUNTRY)).alias("countries"))


def price_list_provisioning(customers: DataFrame, prices: DataFrame) -> DataFrame:
    """A new price list for each insurer customer with none of its name."""
    insurers = customers.where(F.col("customer_group") == "Proveedores").select(
        F.col("name").alias("price_list_name")).distinct()
    missing = insurers.join(existing_price_lists(prices).withColumnRenamed(
        "price_list", "price_list_name"), "price_list_name", "left_anti")
    return new_price_list_rows(missing)


def latest_customer_events(events: DataFrame) -> DataFrame:
    """Latest event per customer name by (event_time, seq); repeated seq counted once."""
    ev = events.where(F.col("doctype") == "Customer").distinct()
    return ev.groupBy(F.col("docname").alias("name")).agg(
        F.max_by(F.struct("action", "customer_group", "seq"),
                 F.struct("event_time", "seq")).alias("last")).select(
        "name", F.col("last.action").alias("action"),
        F.col("last.customer_group").alias("customer_group"), F.col("last.seq").alias("seq"))


def price_list_removal(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct price lists minus those named after a deleted customer."""
    deleted = latest_customer_events(events).where(F.col("action") == "delete").select(
        F.col("name").alias("price_list"))
    return existing_price_lists(prices).join(deleted, "price_list", "left_anti")


def price_lists_after(latest: DataFrame, prices: DataFrame) -> DataFrame:
    """Price lists given the latest event per customer name.

    Existing lists minus names whose latest event is a delete, plus names
    whose latest event inserts an insurer (``provisioned``).
    """
    existing = existing_price_lists(prices).withColumn("provisioned", F.lit(False))
    deleted = latest.where(F.col("action") == "delete").select(F.col("name").alias("price_list"))
    inserted = latest.where((F.col("action") == "insert")
                            & (F.col("customer_group") == "Proveedores")).select(
        F.col("name").alias("price_list"), F.lit(True).alias("provisioned"))
    added = inserted.join(existing.select("price_list"), "price_list", "left_anti")
    return existing.join(deleted, "price_list", "left_anti").unionByName(added)


def sync_price_lists(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Price lists after applying customer inserts and deletes (latest event wins)."""
    return price_lists_after(latest_customer_events(events), prices)


# --- normalization ------------------------------------------------------------------------

def tax_id_format(customers: DataFrame) -> DataFrame:
    """Customers with masked tax ids."""
    return customers.select("name", text.format_tax_id("tax_id").alias("tax_id"))


def phone_format(doctors: DataFrame) -> DataFrame:
    """Doctors with masked phone numbers."""
    return doctors.select("name", text.format_phone("telefono").alias("telefono"))


def name_normalize(customers: DataFrame) -> DataFrame:
    """Customers with trimmed, upper-cased names."""
    return customers.select("name", text.normalize_name("customer_name").alias("customer_name"))


def item_code_normalize(items: DataFrame) -> DataFrame:
    """Normalized item codes and whether another stored code normalizes the same."""
    norm = items.select("item_code", text.normalize_item_code("item_code").alias("normalized"))
    counts = norm.groupBy("normalized").agg(
        F.countDistinct("item_code").alias("_codes"))
    return norm.join(counts, "normalized", "left").select(
        "item_code", "normalized", (F.coalesce("_codes", F.lit(0)) > 1).alias("collides"))


def normalize_users(users: DataFrame) -> DataFrame:
    """Capitalized names, lower-case e-mail, username ``first_last``.

    Each name part has only its first space turned into ``_``; NULL gives ''.
    """
    first = text.capitalize_name("first_name")
    last = text.capitalize_name("last_name")
    return users.select(
        "*",
        first.alias("first_name_norm"), last.alias("last_name_norm"),
        F.lower(F.coalesce(F.col("email"), F.lit(""))).alias("email_norm"),
        F.concat(text.first_space_to_underscore(first), F.lit("_"),
                 text.first_space_to_underscore(last)).alias("username"))


def customer_users(customers: DataFrame) -> DataFrame:
    """User records of customers: first word of the name, the rest as last name."""
    base = customers.select(
        "name", F.regexp_replace(text.strip_ws("customer_name"), r"\s+", " ").alias("_clean"))
    gap = F.instr(F.col("_clean"), " ")
    return base.select(
        "name", F.substring_index("_clean", " ", 1).alias("first_name"),
        F.when(gap > 0, F.expr("substring(_clean, instr(_clean, ' ') + 1)")).alias("last_name"),
        F.lit(None).cast("string").alias("email"))


def user_normalize(customers: DataFrame) -> DataFrame:
    """Normalized user records derived from customers."""
    users = normalize_users(customer_users(customers))
    return users.select("name", F.col("first_name_norm").alias("first_name"),
                        F.col("last_name_norm").alias("last_name"),
                        F.col("email_norm").alias("email"), "username")


def patient_age(customers: DataFrame, as_of) -> DataFrame:
    """Whole years from date of birth: elapsed days over 365, truncated (leap days ignored)."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("date_of_birth"))
    return customers.select("name", (days / 365).cast("int").alias("edad"))

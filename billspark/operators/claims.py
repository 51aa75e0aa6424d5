"""Insurer claims: who can be billed, consolidation, settlement and audits.

A claim is an invoice of type ``Proveedores`` whose single line lists the
billed patient invoices in ``paid_sales_invoices`` (comma-separated names).
Lists are turned into rows with ``posexplode(split(...))`` and everything
else is joins and aggregations keyed by claim or by invoice name:

* a claim of the big insurer can list a third of a month's invoices, so
  per-claim work is aggregated (partial aggregation) rather than collected,
  and the claim-keyed joins rely on adaptive skew-join splitting;
* payer and basis lookups are small master tables, broadcast after a
  row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billspark.operators.common import distinct_lines, is_empty, month_start, small
from billspark.operators.ordering import ordered_join

CLAIM_TYPE = "Proveedores"
CLAIMABLE_TYPES = ("Clientes Seguros", "Meds", "Servimerd")
SERVIMERD_PAYER = "SERVIMERD"
AUTHORIZED_BASIS = "Authorized Amount"
DIFFERENCE_BASIS = "Difference Amount"
SERVICE_ITEM = "Consultas"

# The nine fiscal reasons a cancellation must give, stored in full.
CANCEL_REASONS = (
    "01 Deterioro de Factura Pre-Impresa",
    "02 Errores de Impresión(Factura Pre-Impresa)",
    "03 Impresión defectuosa",
    "04 Duplicidad de Factura",
    "05 Corrección de la Información",
    "06 Cambio de Productos",
    "07 Devolución de Productos",
    "08 Omisión de Productos",
    "09 Errores en Secuencias NCF",
)


def payers(customers: DataFrame) -> DataFrame:
    """Insurer customers (group ``Proveedores``) with their amount basis."""
    return customers.where(F.col("customer_group") == CLAIM_TYPE).select(
        F.col("name").alias("payer"), "amount_based_on")


def payer_keys():
    """The payers an invoice can be billed to, as an array of names.

    ``SERVIMERD`` bills every Servimerd invoice; any other payer bills the
    invoices whose ``ars`` is its name.  An insured Servimerd invoice so has
    two keys.  Exploding the keys gives one equi-join with the payers instead
    of an OR condition, which would force a nested-loop join.
    """
    by_type = F.when(F.col("tipo_de_factura") == "Servimerd", F.lit(SERVIMERD_PAYER))
    by_ars = F.when(F.col("ars") != F.lit(SERVIMERD_PAYER), F.col("ars"))
    return F.array_distinct(F.array_compact(F.array(by_type, by_ars)))


def claim_candidates(invoices: DataFrame, customers: DataFrame, is_return: bool = False,
                     from_date=None, to_date=None) -> DataFrame:
    """(payer, invoice) pairs a payer can be billed for, for every payer at once."""
    status = "PAID" if is_return else "UNPAID"
    inv = invoices.where(
        (F.col("docstatus") == 1) & (F.col("customer_group") == "Clientes")
        & F.col("tipo_de_factura").isin(*CLAIMABLE_TYPES)
        & (F.col("payment_status") == status))
    if from_date is not None:
        inv = inv.where(F.col("posting_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        inv = inv.where(F.col("posting_date") <= F.lit(to_date).cast("date"))
    keyed = inv.select("name", "posting_date", "customer", "monto_autorizado", "diferencia",
                       F.explode(payer_keys()).alias("payer"))
    who = small(payers(customers).select("payer").distinct())
    return keyed.join(who, "payer").select(
        "payer", "name", "posting_date", "customer", "monto_autorizado", "diferencia")


def claims(invoices: DataFrame) -> DataFrame:
    """Invoices that are insurer claims (type Proveedores)."""
    return invoices.where(F.col("tipo_de_factura") == CLAIM_TYPE)


def claim_selections(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per claim: its selection, the non-NULL key lists of its lines joined in idx order ('' if none)."""
    heads = claims(invoices).select(F.col("name").alias("parent"), "customer", "is_return",
                                    "docstatus")
    claim_lines = distinct_lines(lines.select("parent", "idx", "paid_sales_invoices")
                                 .join(heads.select("parent"), "parent", "left_semi"))
    per_claim = claim_lines.where(F.col("paid_sales_invoices").isNotNull()).groupBy("parent").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("idx", "paid_sales_invoices"))),
                        lambda s: s["paid_sales_invoices"]), ",").alias("selection"))
    return heads.join(per_claim, "parent", "left").withColumn(
        "selection", F.coalesce("selection", F.lit(""))).withColumnRenamed("parent", "name")


def selection_totals(selections: DataFrame, invoices: DataFrame, key: str) -> DataFrame:
    """``total`` per ``key``: its entries' amounts by ``amount_based_on``, repeats counted again.

    Empty entries and unknown names add nothing.
    """
    entries = selections.where(_valid_basis()).select(
        key, "amount_based_on", F.explode(F.split("selection", ",")).alias("entry")).where("entry <> ''")
    return entries.join(_invoice_amounts(invoices), "entry").groupBy(key).agg(
        F.sum(_basis_amount()).alias("total"))


def entry_count(selection: str):
    """Entries of a selection between its commas; none if it is empty."""
    return F.when(is_empty(selection), F.lit(0)).otherwise(F.size(F.split(selection, ","))).cast("int")


def selection_entries(selections: DataFrame) -> DataFrame:
    """One row per entry of each non-empty selection: (name, pos, entry)."""
    return selections.where(~is_empty("selection")).select(
        "name", F.posexplode(F.split("selection", ",")).alias("pos", "entry"))


def _invoice_amounts(invoices: DataFrame) -> DataFrame:
    return invoices.select(F.col("name").alias("entry"), "monto_autorizado", "diferencia")


def _basis_amount(basis_col: str = "amount_based_on"):
    basis = F.col(basis_col)
    return (F.when(basis == AUTHORIZED_BASIS, F.coalesce("monto_autorizado", F.lit(0)))
            .when(basis == DIFFERENCE_BASIS, F.coalesce("diferencia", F.lit(0))))


def _valid_basis(basis_col: str = "amount_based_on"):
    return F.coalesce(F.col(basis_col).isin(AUTHORIZED_BASIS, DIFFERENCE_BASIS), F.lit(False))


def _selection_error():
    return (F.when(is_empty("selection"), F.lit("empty selection"))
            .when(~_valid_basis(), F.lit("invalid amount basis")))


def _claim_qty():
    return F.when(F.col("is_return"), F.lit(-1)).otherwise(F.lit(1)).cast("decimal(9,2)")


def bill_selections(selections: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Each selection of invoices totalled by its payer's basis, or the error that stops it."""
    sel = selections.where("kind = 'claim'").withColumnRenamed("documents", "selection")
    basis = customers.select(F.col("name").alias("payer"), "amount_based_on").join(
        sel.select("payer").distinct(), "payer", "left_semi")
    sel = sel.join(small(basis), "payer", "left")
    error = _selection_error()
    return sel.join(selection_totals(sel, invoices, "selection_id"), "selection_id", "left").select(
        "selection_id", "payer", "is_return", "posting_date", _claim_qty().alias("qty"),
        entry_count("selection").alias("print_qty"),
        F.when(error.isNull(), F.coalesce("total", F.lit(0))).cast("decimal(38,2)").alias("amount"),
        F.col("selection").alias("paid_sales_invoices"), error.alias("error"))


def consolidate_claims(invoices: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Each claim rebuilt as one ``Consultas`` line totalling its selected invoices."""
    sel = claim_selections(invoices, lines)
    # The basis is read from the claim customer's record, whatever its group;
    # only the few claim customers are kept before the join.
    basis = (customers.select(F.col("name").alias("customer"), "amount_based_on")
             .join(sel.select("customer").distinct(), "customer", "left_semi"))
    sel = sel.join(basis, "customer", "left")
    out = sel.join(selection_totals(sel, invoices, "name"), "name", "left")
    error = _selection_error()
    total = F.when(error.isNull(), F.coalesce("total", F.lit(0))).cast("decimal(38,2)")
    return out.select(
        "name",
        F.lit(SERVICE_ITEM).alias("item_code"),
        F.lit("Servicios").alias("item_group"),
        F.lit("Unidad(es)").alias("uom"),
        _claim_qty().alias("qty"),
        entry_count("selection").alias("print_qty"),
        total.alias("rate"), total.alias("amount"), total.alias("authorized_amount"),
        F.lit(100).cast("decimal(9,2)").alias("cobertura"),
        F.col("selection").alias("paid_sales_invoices"),
        error.alias("error"))


def replace_claim_lines(lines: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Line table in which the consolidated line replaces the lines of its claim.

    Claims that could not be consolidated keep their stored lines.
    """
    consolidated = consolidated.where(F.col("error").isNull())
    kept = lines.join(consolidated.select(F.col("name").alias("parent")), "parent", "left_anti")
    new = consolidated.select(
        F.col("name").alias("parent"), F.lit(1).alias("idx"), "item_code",
        F.lit(SERVICE_ITEM).alias("item_name"), F.lit(SERVICE_ITEM).alias("description"),
        "item_group", "uom", "qty", "rate", "amount", "cobertura",
        "authorized_amount", "paid_sales_invoices", "print_qty")
    columns = lines.columns
    new = new.select(*[
        (F.col(c) if c in new.columns else F.lit(None)).cast(lines.schema[c].dataType).alias(c)
        for c in columns])
    return kept.unionByName(new)


def ensure_service_item(items: DataFrame, income_account: str | None) -> DataFrame:
    """Item master with ``Consultas`` added once if it is absent (idempotent).

    The candidate row is unioned with the master and one row per code is kept,
    preferring the stored one; a keyed aggregation instead of a join on a
    constant, which would plan as a nested-loop join.
    """
    spark = items.sparkSession
    cols = ["item_code", "item_name", "description", "item_group", "income_account"]
    candidate = spark.range(1).select(
        F.lit(SERVICE_ITEM).alias("item_code"), F.lit(SERVICE_ITEM).alias("item_name"),
        F.lit(SERVICE_ITEM).alias("description"), F.lit("Servicios").alias("item_group"),
        F.lit(income_account).cast("string").alias("income_account"), F.lit(1).alias("_new"))
    both = items.select(*cols, F.lit(0).alias("_new")).unionByName(candidate)
    stored = items.select(*cols).where(F.col("item_code") != SERVICE_ITEM)
    consultas = both.where(F.col("item_code") == SERVICE_ITEM).groupBy("item_code").agg(
        F.min_by(F.struct(*cols[1:]), "_new").alias("_row")).select("item_code", "_row.*")
    return stored.unionByName(consultas)


# --- settlement ---------------------------------------------------------------------------

def claim_events_of(events: DataFrame, invoices: DataFrame) -> DataFrame:
    """Submit and cancel events of claims with the status they set.

    Works on a batch or a stream; a repeated event sets the same status, so
    repeats never change a winner.
    """
    ev = (events.where((F.col("doctype") == "Sales Invoice")
                       & F.col("action").isin("submit", "cancel"))
          .select("seq", "event_time", F.col("docname").alias("claim"), "action"))
    heads = claims(invoices).select(F.col("name").alias("claim"),
                                    F.col("is_return").alias("claim_is_return"))
    ev = ev.join(heads, "claim")
    paid_if = F.col("action") == "submit"
    flip = F.coalesce(F.col("claim_is_return"), F.lit(False))
    status = F.when(paid_if != flip, F.lit("PAID")).otherwise(F.lit("UNPAID"))
    return ev.select("seq", "event_time", "claim", status.alias("status"))


def claim_events(events: DataFrame, invoices: DataFrame) -> DataFrame:
    """Claim events, one per seq, with the status they set."""
    return claim_events_of(events.distinct(), invoices)


def reached_entries(invoices: DataFrame, lines: DataFrame, stop_at_blank: bool = True) -> DataFrame:
    """Invoice names a claim event reaches: its lines in idx order, each line's
    list in order, stopping at the first empty entry (a NULL list reads as empty).

    Without ``stop_at_blank`` empty entries are passed over."""
    heads = claims(invoices).select(F.col("name").alias("parent"))
    claim_lines = distinct_lines(lines.select("parent", "idx", "paid_sales_invoices")
                                 .join(heads, "parent", "left_semi"))
    entries = claim_lines.select(
        F.col("parent").alias("claim"), "idx",
        F.posexplode(F.split(F.coalesce("paid_sales_invoices", F.lit("")), ","))
        .alias("pos", "entry"))
    walked = entries
    if stop_at_blank:
        stops = entries.where(F.col("entry") == "").groupBy("claim").agg(
            F.min(F.struct("idx", "pos")).alias("stop"))
        walked = entries.join(stops, "claim", "left").where(
            F.col("stop").isNull() | (F.struct("idx", "pos") < F.col("stop")))
    known = invoices.select(F.col("name").alias("entry"))
    return walked.join(known, "entry", "left_semi").select("claim", "entry")


def settle_claims(invoices: DataFrame, lines: DataFrame, events: DataFrame,
                  stop_at_blank: bool = True) -> DataFrame:
    """Winning settlement per invoice: latest event by (event_time, seq)."""
    ev = claim_events(events, invoices)
    touched = reached_entries(invoices, lines, stop_at_blank).join(ev, "claim")
    return touched.groupBy(F.col("entry").alias("name")).agg(
        F.max_by(F.struct("status", "seq"), F.struct("event_time", "seq")).alias("w")
    ).select("name", F.col("w.status").alias("status"), F.col("w.seq").alias("last_seq"))


def apply_settlement(invoices: DataFrame, winners: DataFrame) -> DataFrame:
    """Every invoice with its settled status (winner's, else as stored) and last_seq."""
    out = invoices.join(winners, "name", "left")
    return out.withColumn("payment_status", F.coalesce("status", "payment_status")).drop("status")


# --- audits -------------------------------------------------------------------------------

def double_claimed_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoice names listed on two or more distinct submitted claims."""
    heads = claims(invoices).where(F.col("docstatus") == 1).select(F.col("name").alias("parent"))
    claim_lines = distinct_lines(lines.select("parent", "idx", "paid_sales_invoices")
                                 .join(heads, "parent", "left_semi"))
    listed = (claim_lines.select(F.col("parent").alias("claim"),
                                 F.explode(F.split("paid_sales_invoices", ",")).alias("name"))
              .where(F.col("name") != "").distinct())
    multi = listed.groupBy("name").agg(
        F.count(F.lit(1)).alias("claims"),
        F.array_join(F.array_sort(F.collect_list("claim")), ",").alias("claim_names")
    ).where(F.col("claims") >= 2)
    known = invoices.select("name", F.lit(True).alias("_known"))
    return multi.join(known, "name", "left").select(
        "name", "claims", "claim_names", F.coalesce("_known", F.lit(False)).alias("known"))


def claim_reconciliation(invoices: DataFrame, lines: DataFrame, customers: DataFrame,
                         consolidated: DataFrame) -> DataFrame:
    """Stored claim amount against the total recomputed from its selection."""
    heads = claims(invoices).where(F.col("docstatus") == 1).select(
        "name", F.col("customer").alias("payer"))
    stored = distinct_lines(lines.select("parent", "idx", "amount")
                            .join(heads.select(F.col("name").alias("parent")), "parent",
                                  "left_semi")).groupBy(F.col("parent").alias("name")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("stored_amount"))
    sel = claim_selections(invoices, lines).join(heads.select("name"), "name", "left_semi")
    unknown = (selection_entries(sel.select("name", "selection"))
               .where(F.col("entry") != "")
               .join(invoices.select(F.col("name").alias("entry")), "entry", "left_anti")
               .groupBy("name").agg(F.count(F.lit(1)).alias("unknown_keys")))
    rec = consolidated.select("name", F.col("amount").alias("recomputed_amount"), "error")
    out = heads.join(stored, "name", "left").join(rec, "name", "left").join(unknown, "name", "left")
    return out.select(
        "name", "payer", "stored_amount",
        F.col("recomputed_amount").cast("decimal(38,2)").alias("recomputed_amount"),
        (F.col("stored_amount") - F.col("recomputed_amount")).cast("decimal(38,2)")
        .alias("difference"),
        F.coalesce("unknown_keys", F.lit(0)).cast("bigint").alias("unknown_keys"),
        "error")


# --- billing runs -------------------------------------------------------------------------

def insurer_claim_billing(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """One claim per payer and posting month over its unpaid eligible invoices."""
    cand = claim_candidates(invoices, customers).withColumn("month", month_start("posting_date"))
    return _bill_candidates(cand, customers, ["payer", "month"])


def period_claim_billing(invoices: DataFrame, customers: DataFrame, from_date, to_date) -> DataFrame:
    """Per payer, one claim over its unpaid invoices of a period and one return claim over the paid ones."""
    unpaid, paid = (claim_candidates(invoices, customers, is_return, from_date, to_date)
                    .withColumn("is_return", F.lit(is_return)) for is_return in (False, True))
    return _bill_candidates(unpaid.unionByName(paid), customers, ["payer", "is_return"]).withColumn(
        "qty", _claim_qty())


def _bill_candidates(cand: DataFrame, customers: DataFrame, key: list[str]) -> DataFrame:
    """Candidates listed and totalled by their payer's basis, one row per ``key``."""
    cand = cand.join(small(payers(customers)), "payer", "left")
    grouped = cand.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("print_qty"),
        F.sum(_basis_amount()).alias("_total"),
        F.max(F.when(_valid_basis(), 1).otherwise(0)).alias("_valid"))
    names = ordered_join(cand, key, "name").withColumnRenamed(
        "name", "paid_sales_invoices")
    return grouped.join(names, key).select(
        *key, "print_qty", "paid_sales_invoices",
        F.when(F.col("_valid") == 1, F.col("_total")).cast("decimal(38,2)").alias("amount"),
        F.when(F.col("_valid") == 1, F.lit(None).cast("string"))
        .otherwise(F.lit("invalid amount basis")).alias("error"))


AGE_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90))


def insurer_receivables(invoices: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Unbilled eligible invoices per payer and age bucket as of a date."""
    day = F.lit(as_of).cast("date")
    cand = claim_candidates(invoices, customers).where(F.col("posting_date") <= day)
    age = F.datediff(day, F.col("posting_date"))
    bucket = F.lit("91+")
    for label, _low, high in reversed(AGE_BUCKETS):
        bucket = F.when(age <= high, F.lit(label)).otherwise(bucket)
    return cand.groupBy("payer", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("monto_autorizado"), F.lit(0)).cast("decimal(38,2)").alias("authorized"),
        F.coalesce(F.sum("diferencia"), F.lit(0)).cast("decimal(38,2)").alias("difference"))


# --- cancel and amend ---------------------------------------------------------------------

def invoice_cancellation(events: DataFrame, invoices: DataFrame) -> DataFrame:
    """Validate cancel requests against the nine fiscal reasons."""
    req = (events.where((F.col("doctype") == "Sales Invoice") & (F.col("action") == "cancel"))
           .select("seq", "docname", "reason").distinct())
    known = invoices.select(F.col("name").alias("docname"), F.lit(True).alias("_known"))
    req = req.join(known, "docname", "left")
    error = (F.when(is_empty("reason"), F.lit("missing reason"))
             .when(~F.col("reason").isin(*CANCEL_REASONS), F.lit("invalid reason"))
             .when(F.col("_known").isNull(), F.lit("unknown invoice")))
    return req.select("seq", "docname", "reason", error.isNull().alias("accepted"),
                      error.alias("error"))


def apply_cancellations(invoices: DataFrame, requests: DataFrame) -> DataFrame:
    """Invoices with accepted cancellations set to docstatus 2 and the latest reason."""
    accepted = requests.where("accepted").groupBy(F.col("docname").alias("name")).agg(
        F.max_by("reason", "seq").alias("_reason"))
    out = invoices.join(accepted, "name", "left")
    return out.select(*[
        F.when(F.col("_reason").isNotNull(), F.lit(2)).otherwise(F.col("docstatus"))
        .cast("int").alias("docstatus") if c == "docstatus" else
        F.coalesce("_reason", "tipo_de_anulacion").alias(c) if c == "tipo_de_anulacion" else
        F.col(c) for c in invoices.columns])


def invoice_amendment(events: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One new draft per distinct amended invoice, with its line count."""
    req = (events.where((F.col("doctype") == "Sales Invoice") & (F.col("action") == "amend"))
           .select(F.col("docname").alias("name")).distinct())
    heads = invoices.join(req, "name", "left_semi")
    counts = distinct_lines(lines.select("parent", "idx").join(
        req.select(F.col("name").alias("parent")), "parent", "left_semi")).groupBy(
        F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("lines"))
    out = heads.join(counts, "name", "left")
    return out.select(F.col("name").alias("amended_from"), "customer", "tipo_de_factura", "ars",
                      F.lit(0).cast("int").alias("docstatus"),
                      F.lit("").alias("tipo_de_anulacion"),
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def amended_drafts(invoices: DataFrame, lines: DataFrame, amendments: DataFrame):
    """New draft headers and copied lines for amendments (named ``<original>-1``)."""
    src = amendments.select(F.col("amended_from").alias("name"))
    heads = invoices.join(src, "name", "left_semi")
    new_name = F.concat(F.col("name"), F.lit("-1"))
    new_heads = heads.select(*[
        new_name.alias("name") if c == "name" else
        F.col("name").alias("amended_from") if c == "amended_from" else
        F.lit(0).cast("int").alias("docstatus") if c == "docstatus" else
        F.lit("").alias("tipo_de_anulacion") if c == "tipo_de_anulacion" else
        F.col(c) for c in invoices.columns])
    copied = distinct_lines(lines.join(src.select(F.col("name").alias("parent")), "parent",
                                       "left_semi"))
    copied = copied.withColumn("parent", F.concat(F.col("parent"), F.lit("-1")))
    return new_heads, copied

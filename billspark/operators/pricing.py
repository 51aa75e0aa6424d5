"""Pricing of patient invoices: defaults, discounts, coverage split, rent,
weekday offers, copay, totals and payment rows.

Each step is a function over invoice lines that carry the invoice columns
they need (``inv_*``), so the steps compose in the fixed order of
``price_invoices`` and each also stands alone.  Rule tables (referral
discounts, weekday offers) are reduced to one row per key first and then
broadcast after a size check; the line table is never shuffled for them.

Money arithmetic stays in decimals with a precision that keeps every product
exact before the single half-up rounding to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billspark.operators.common import distinct_lines, not_empty, small, with_invoices

STANDARD_PRICE_LIST = "Venta estándar"
DEFAULT_COVERAGE = 85
UNIVERSAL_INSURER = "ARS UNIVERSAL"
DEFAULT_OFFER_DAY = "Thu"
INSURED_TYPES = ("Clientes Seguros", "Servimerd", "Clientes Privados", "Meds")

HEADER_COLUMNS = {
    "tipo_de_factura": "inv_tipo",
    "ars": "inv_ars",
    "referido": "inv_referido",
    "centro_de_salud": "inv_centro",
    "posting_date": "inv_posting_date",
    "cobertura": "inv_cobertura",
}


# --- header defaults ----------------------------------------------------------------------

def choose_price_list(ars: Column) -> Column:
    """The insurer's list, or the standard list when there is no insurer."""
    return F.when(not_empty(ars), ars).otherwise(F.lit(STANDARD_PRICE_LIST))


def price_list_choice(invoices: DataFrame) -> DataFrame:
    return invoices.select("name", choose_price_list(F.col("ars")).alias("selling_price_list"))


def apply_invoice_defaults(invoices: DataFrame, customers: DataFrame,
                           default_coverage=DEFAULT_COVERAGE) -> DataFrame:
    """Invoices with ars, nss, cobertura and selling_price_list set by invoice type."""
    cust = customers.select(F.col("name").alias("_customer"), F.col("ars").alias("_c_ars"),
                            F.col("nss").alias("_c_nss"))
    df = invoices.join(cust, invoices["customer"] == cust["_customer"], "left")
    tipo = F.col("tipo_de_factura")
    seguros = tipo == "Clientes Seguros"
    servimerd_full = (tipo == "Servimerd") & not_empty("_c_ars") & not_empty("_c_nss")
    servimerd_other = (tipo == "Servimerd") & ~(not_empty("_c_ars") & not_empty("_c_nss"))
    privados = tipo == "Clientes Privados"
    meds = tipo == "Meds"
    default = F.lit(default_coverage).cast("decimal(9,2)")
    null = F.lit(None).cast("string")
    ars = (F.when(seguros | servimerd_full, F.col("_c_ars"))
           .when(servimerd_other | privados, null)
           .when(meds, F.lit("Meds")).otherwise(F.col("ars")))
    nss = (F.when(seguros | servimerd_full, F.col("_c_nss"))
           .when(servimerd_other | privados | meds, null).otherwise(F.col("nss")))
    cobertura = (F.when(seguros, F.when(F.col("docstatus") == 0, default)
                        .otherwise(F.col("cobertura")))
                 .when(servimerd_full, default)
                 .when(servimerd_other | privados, F.lit(0).cast("decimal(9,2)"))
                 .when(meds, F.lit(100).cast("decimal(9,2)"))
                 .otherwise(F.col("cobertura")))
    price_list = (F.when(servimerd_other, F.lit(STANDARD_PRICE_LIST))
                  .when(meds, F.lit("Meds"))
                  .when(seguros | servimerd_full | privados, choose_price_list(ars))
                  .otherwise(F.col("selling_price_list")))
    out = (df.withColumn("ars", ars).withColumn("nss", nss)
           .withColumn("cobertura", cobertura.cast("decimal(9,2)"))
           .withColumn("selling_price_list", price_list))
    return out.select(*invoices.columns)


def invoice_defaults(invoices: DataFrame, customers: DataFrame,
                     default_coverage=DEFAULT_COVERAGE) -> DataFrame:
    return apply_invoice_defaults(invoices, customers, default_coverage).select(
        "name", "ars", "nss", "cobertura", "selling_price_list")


# --- lines with their invoice -------------------------------------------------------------

# Line columns the pricing steps read or set.
PRICING_LINE_COLUMNS = ("parent", "idx", "item_code", "item_name", "qty", "rate",
                        "discount_percentage", "cobertura", "claimed_amount",
                        "authorized_amount", "difference_amount", "copago")


def lines_with_invoice(invoices: DataFrame, lines: DataFrame,
                       columns=PRICING_LINE_COLUMNS,
                       head_columns=tuple(HEADER_COLUMNS.values())) -> DataFrame:
    """Distinct lines of known invoices, carrying the invoice columns as ``inv_*``.

    Only ``columns`` of the lines and ``head_columns`` of the invoices are
    read, so nothing else enters the de-duplication.
    """
    heads = invoices.select(F.col("name").alias("parent"),
                            *[F.col(c).alias(a) for c, a in HEADER_COLUMNS.items()
                              if a in head_columns])
    return with_invoices(lines.select(*columns), heads).distinct()


def propagate_coverage(priced: DataFrame) -> DataFrame:
    return priced.withColumn("cobertura", F.col("inv_cobertura"))


def referral_rules(rules: DataFrame) -> DataFrame:
    """Effective referral discount per item: the rule with the highest idx wins."""
    return rules.where(F.col("rule_type") == "descuento").groupBy("item").agg(
        F.max_by("discount", "idx").alias("discount"))


def weekday_offer_rules(rules: DataFrame) -> DataFrame:
    """Distinct (item, day) offers; a missing day means Thursday."""
    return rules.where(F.col("rule_type") == "oferta").select(
        "item", F.coalesce("day", F.lit(DEFAULT_OFFER_DAY)).alias("day")).distinct()


def apply_referral_discount(priced: DataFrame, rules: DataFrame) -> DataFrame:
    """Referred invoices from a health centre take the item's rule discount (0 if none)."""
    effective = small(referral_rules(rules).select(
        F.col("item").alias("_rule_item"), F.col("discount").alias("_rule_discount")))
    df = priced.join(effective, priced["item_code"] == effective["_rule_item"], "left")
    qualifies = F.coalesce(F.col("inv_referido"), F.lit(False)) & not_empty("inv_centro")
    discount = F.when(qualifies, F.coalesce("_rule_discount", F.lit(0)).cast("decimal(9,2)")) \
        .otherwise(F.col("discount_percentage"))
    return df.withColumn("discount_percentage", discount).drop("_rule_item", "_rule_discount")


def apply_coverage_split(priced: DataFrame) -> DataFrame:
    """claimed = qty*rate*(1-discount%), authorized = claimed*coverage%, both to cents."""
    disc = F.coalesce(F.col("discount_percentage"), F.lit(0).cast("decimal(9,2)"))
    cov = F.coalesce(F.col("cobertura"), F.lit(0).cast("decimal(9,2)"))
    gross = (F.col("qty") * F.col("rate")).cast("decimal(24,4)")
    factor = (F.lit(1) - disc * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(8,4)")
    claimed = F.round(gross * factor, 2).cast("decimal(18,2)")
    share = (cov * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(9,4)")
    df = priced.withColumn("claimed_amount", claimed)
    authorized = F.when(F.col("item_name").startswith("Diferencia"),
                        F.lit(0).cast("decimal(18,2)")).otherwise(
        F.round(F.col("claimed_amount").cast("decimal(20,2)") * share, 2)).cast("decimal(18,2)")
    return (df.withColumn("authorized_amount", authorized)
            .withColumn("difference_amount",
                        (F.col("claimed_amount") - F.col("authorized_amount"))
                        .cast("decimal(18,2)")))


def apply_rental_amounts(priced: DataFrame) -> DataFrame:
    """Rent lines charge the rate itself, all to the tenant (nothing authorized)."""
    rent = F.col("inv_tipo") == "Alquiler"
    return (priced
            .withColumn("claimed_amount", F.when(rent, F.col("rate"))
                        .otherwise(F.col("claimed_amount")))
            .withColumn("authorized_amount", F.when(rent, F.lit(0).cast("decimal(18,2)"))
                        .otherwise(F.col("authorized_amount")))
            .withColumn("difference_amount", F.when(rent, F.col("rate"))
                        .otherwise(F.col("difference_amount"))))


def weekday(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "EEE")


def apply_weekday_offers(priced: DataFrame, rules: DataFrame) -> DataFrame:
    """Insured lines whose item is on offer that weekday waive the patient's share."""
    offers = small(weekday_offer_rules(rules).select(
        F.col("item").alias("_offer_item"), F.col("day").alias("_offer_day"),
        F.lit(True).alias("_offer")))
    df = priced.withColumn("_weekday", weekday("inv_posting_date"))
    df = df.join(offers, (df["item_code"] == offers["_offer_item"])
                 & (df["_weekday"] == offers["_offer_day"]), "left")
    eligible = ((F.col("inv_tipo") == "Clientes Seguros")
                & F.coalesce(F.col("inv_ars") != F.lit(UNIVERSAL_INSURER), F.lit(True)))
    offer = eligible & F.coalesce(F.col("_offer"), F.lit(False))
    return (df.withColumn("offer", offer)
            .withColumn("copago", F.when(offer, F.col("difference_amount"))
                        .otherwise(F.col("copago")))
            .drop("_weekday", "_offer_item", "_offer_day", "_offer"))


def apply_copay(priced: DataFrame) -> DataFrame:
    """Subtract the copay from the difference; a copay above it is an error."""
    zero = F.lit(0).cast("decimal(18,2)")
    copay = F.coalesce(F.col("copago"), zero)
    diff = F.coalesce(F.col("difference_amount"), zero)
    too_big = copay > diff
    return (priced
            .withColumn("error", F.when(too_big, F.lit("copay exceeds difference")))
            .withColumn("difference_amount",
                        F.when(too_big, F.col("difference_amount"))
                        .otherwise((diff - copay).cast("decimal(18,2)"))))


# --- stand-alone forms of the line steps --------------------------------------------------

def coverage_propagation(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    priced = lines_with_invoice(invoices, lines, ("parent", "idx"), ("inv_cobertura",))
    return propagate_coverage(priced).select(
        "parent", "idx", "cobertura")


def referral_discount(invoices: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    priced = lines_with_invoice(invoices, lines,
                                ("parent", "idx", "item_code", "discount_percentage"),
                                ("inv_referido", "inv_centro"))
    return apply_referral_discount(priced, rules).select("parent", "idx", "discount_percentage")


def coverage_split(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    priced = lines_with_invoice(invoices, lines, (
        "parent", "idx", "item_name", "qty", "rate", "discount_percentage", "cobertura"),
        ("inv_tipo",)).where(
        F.col("inv_tipo") != "Proveedores")
    return apply_coverage_split(priced).select(
        "parent", "idx", "claimed_amount", "authorized_amount", "difference_amount")


def rental_amounts(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    priced = lines_with_invoice(invoices, lines, ("parent", "idx", "rate"), ("inv_tipo",)).where(
        F.col("inv_tipo") == "Alquiler")
    return priced.select("parent", "idx", F.col("rate").alias("claimed_amount"),
                         F.lit(0).cast("decimal(18,2)").alias("authorized_amount"),
                         F.col("rate").alias("difference_amount"))


def weekday_offers(invoices: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    priced = lines_with_invoice(invoices, lines,
                                ("parent", "idx", "item_code", "difference_amount", "copago"),
                                ("inv_tipo", "inv_ars", "inv_posting_date"))
    return apply_weekday_offers(priced, rules).select("parent", "idx", "offer", "copago")


def copay_apply(lines: DataFrame) -> DataFrame:
    rows = distinct_lines(lines.select("parent", "idx", "difference_amount", "copago"))
    return apply_copay(rows).select("parent", "idx", "difference_amount", "error")


def flat_discount(lines: DataFrame, pct=50, invoice_names=None) -> DataFrame:
    """Set one discount percent on every line of the selected invoices (default: all)."""
    chosen = distinct_lines(lines.select("parent", "idx"))
    if invoice_names is not None:
        names = invoice_names if isinstance(invoice_names, DataFrame) else \
            lines.sparkSession.createDataFrame([(n,) for n in invoice_names], "parent string")
        chosen = chosen.join(names.toDF("parent"), "parent", "left_semi")
    return chosen.select("parent", "idx", F.lit(pct).cast("decimal(9,2)")
                         .alias("discount_percentage"))


# --- totals and payments ------------------------------------------------------------------

TOTALS = (("monto_reclamado", "claimed_amount"), ("monto_autorizado", "authorized_amount"),
          ("diferencia", "difference_amount"), ("copago", "copago"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Per parent: sums of the four line amounts over distinct lines."""
    amounts = lines.select("parent", "idx", *[src for _, src in TOTALS])
    return distinct_lines(amounts).groupBy(F.col("parent").alias("name")).agg(
        *[F.sum(src).cast("decimal(38,2)").alias(dst) for dst, src in TOTALS])


def invoice_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per invoice with its line totals (NULL when it has no lines)."""
    return invoices.select("name").join(line_totals(lines), "name", "left")


def default_payment_rows(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Servimerd invoices (not returns) get their default payment modes."""
    target = invoices.where((F.col("tipo_de_factura") == "Servimerd")
                            & ~F.coalesce(F.col("is_return"), F.lit(False)))
    insured = not_empty("ars") & not_empty("nss")
    modes = F.when(insured, F.array(F.lit("Seguro"), F.lit("Servimerd"))) \
        .otherwise(F.array(F.lit("Servimerd")))
    new_rows = target.select(F.col("name").alias("parent"),
                             F.posexplode(modes).alias("pos", "mode_of_payment")).select(
        "parent", (F.col("pos") + 1).cast("int").alias("idx"), "mode_of_payment",
        F.lit(None).cast("decimal(18,2)").alias("amount"))
    kept = payments.join(target.select(F.col("name").alias("parent")), "parent", "left_anti")
    return kept.select("parent", "idx", "mode_of_payment", "amount").unionByName(new_rows)


def allocate_payments(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """Payment amounts from the invoice totals by mode; other modes keep theirs."""
    df = payments.join(totals.withColumnRenamed("name", "parent"), "parent", "left")
    mode = F.col("mode_of_payment")
    amount = (F.when(mode.isin("Efectivo", "Servimerd"), F.col("diferencia"))
              .when(mode == "Co-Pago", F.col("copago"))
              .when(mode.isin("Seguro", "Meds"), F.col("monto_autorizado"))
              .otherwise(F.col("amount")))
    return df.select("parent", "idx", "mode_of_payment",
                     amount.cast("decimal(38,2)").alias("amount"))


def payment_allocation(invoices: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    return allocate_payments(payments, invoice_totals(invoices, lines))


# --- configuration ------------------------------------------------------------------------

def config_load(rules: DataFrame) -> DataFrame:
    """Effective referral discount per item and distinct weekday offers."""
    discounts = referral_rules(rules).select(
        F.lit("descuento").alias("rule_type"), "item", F.lit(None).cast("string").alias("day"),
        F.col("discount").cast("decimal(9,2)").alias("discount"))
    offers = weekday_offer_rules(rules).select(
        F.lit("oferta").alias("rule_type"), "item", "day",
        F.lit(None).cast("decimal(9,2)").alias("discount"))
    return discounts.unionByName(offers)


def offer_item_groups(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Each weekday offer with the item group of its item (NULL when unknown)."""
    groups = small(items.select(F.col("item_code").alias("item"), F.col("item_group")
                                .alias("_group")))
    offers = rules.where(F.col("rule_type") == "oferta").select("idx", "item", "day")
    return offers.join(groups, "item", "left").select(
        "idx", "item", "day", F.col("_group").alias("item_group"))


def posting_weekday(invoices: DataFrame) -> DataFrame:
    day = weekday("posting_date")
    return invoices.select("name", day.alias("weekday"), (day == "Thu").alias("is_thursday"))


# --- the whole chain ----------------------------------------------------------------------

def draft_patient_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.where((F.col("docstatus") == 0) & (F.col("tipo_de_factura") != "Proveedores"))


def price_lines(heads: DataFrame, lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Line steps in order: coverage, referral discount, split, rent, offers, copay."""
    priced = lines_with_invoice(heads, lines)
    priced = propagate_coverage(priced)
    priced = apply_referral_discount(priced, rules)
    priced = apply_coverage_split(priced)
    priced = apply_rental_amounts(priced)
    priced = apply_weekday_offers(priced, rules)
    return apply_copay(priced)


def with_totals(heads: DataFrame, priced: DataFrame) -> DataFrame:
    """Invoice headers with totals recomputed from their priced lines."""
    return heads.drop(*[dst for dst, _ in TOTALS]).join(line_totals(priced), "name", "left")


def priced_payments(heads: DataFrame, payments: DataFrame) -> DataFrame:
    """Default payment rows, then amounts allocated from the headers' totals."""
    own = payments.join(heads.select(F.col("name").alias("parent")), "parent", "left_semi")
    rows = default_payment_rows(heads, own)
    return allocate_payments(rows, heads.select("name", *[dst for dst, _ in TOTALS]))


def price_invoices(invoices: DataFrame, lines: DataFrame, payments: DataFrame,
                   customers: DataFrame, rules: DataFrame,
                   default_coverage=DEFAULT_COVERAGE):
    """Price draft patient invoices end to end.

    Returns ``(priced_lines, headers, payment_rows)``: the priced lines with
    their copay error, the invoice headers with defaults and new totals, and
    the payment rows with allocated amounts.
    """
    heads = apply_invoice_defaults(draft_patient_invoices(invoices), customers, default_coverage)
    priced = price_lines(heads, lines, rules)
    heads = with_totals(heads, priced)
    return priced, heads, priced_payments(heads, payments)


def pricing_output(priced: DataFrame) -> DataFrame:
    return priced.select("parent", "idx", "discount_percentage", "cobertura", "claimed_amount",
                         "authorized_amount", "difference_amount", "copago", "error")

from billspark.operators import cleanup
from billspark.sources import legacy
from billspark.sources.tables import Tables


def test_cleaning_cleaned_tables_changes_nothing(spark, odd):
    t = Tables(spark, odd)
    # Made up for the test: two centres whose names differ in case and spaces only.
    centres = spark.createDataFrame([("Centro Uno", "Centro de Salud"), (" CENTRO uno", "Centro de Salud")],
                                    "name string, doctype string")
    tables = {"billing_customer": t.billing_customer, "medico": t.medico,
              "master_record": t.master_record.unionByName(centres, allowMissingColumns=True)}
    changes = cleanup.master_data_changes(*tables.values())
    assert {r.name for r in changes.where("conflict").collect()} >= {"Centro Uno", " CENTRO uno"}
    cleaned = {name: cleanup.clean_table(rows, name) for name, rows in tables.items()}
    assert cleanup.master_data_changes(*cleaned.values()).count() == 0
    assert cleaned["master_record"].count() == tables["master_record"].count()


def test_loaded_history_is_not_loaded_again(spark, sf001):
    t = Tables(spark, sf001)
    imported = legacy.legacy_invoice_import(t.legacy_invoice)
    loaded = legacy.legacy_history(imported, t.sales_invoice, t.service_item).where("error is null")
    customers = t.billing_customer.unionByName(legacy.history_customers(loaded, t.billing_customer))
    invoices = legacy.history_invoices(loaded, t.sales_invoice, customers)
    lines = legacy.history_lines(loaded, t.service_item)
    n = loaded.count()
    assert n and invoices.count() == lines.count() == invoices.select("name").distinct().count() == n
    assert invoices.where("docstatus = 1 and customer is not null").count() == loaded.where(
        "customer_name <> ''").count()
    assert lines.join(invoices, lines.parent == invoices.name, "left_anti").count() == 0
    again = legacy.legacy_history(imported, t.sales_invoice.unionByName(invoices), t.service_item)
    assert again.where("error is null").count() == 0
    assert legacy.history_customers(loaded, customers).count() == 0

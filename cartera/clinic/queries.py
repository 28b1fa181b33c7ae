"""Entry points that run the clinic jobs on a folder of input tables with default parameters.

Jobs that publish tables or views write to a temporary warehouse and return the published data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from cartera.clinic import (
    billing,
    forecasts,
    history,
    intake,
    loads,
    patients,
    receivables,
    revenue,
    stores,
    usage,
    views,
    visits,
)
from cartera.functions.amounts import or_zero
from cartera.functions.dates import in_year, is_before
from cartera.sources.inputs import read_table, read_tables
from cartera.standing import AS_OF, LAST_YEAR, start_of_year
from cartera.storage.delivery import deliver_delimited
from cartera.storage.journal import partition_values
from cartera.storage.scratch import Scratch, stage
from cartera.storage.warehouse import Warehouse


def doctor_revenue(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the table of last year's revenue per doctor."""
    tables = read_tables(spark, folder, "doctor", "voucher", "code_list")
    report = billing.doctor_revenue(*tables, as_of=as_of)
    return billing.store_doctor_revenue(Warehouse.temporary(spark), report).read()


def specialty_losses(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report unpaid vouchers per specialty and whether they are still collectable."""
    tables = read_tables(
        spark, folder, "voucher", "payment", "doctor_specialty", "code_list"
    )
    return billing.specialty_losses(*tables, as_of=as_of)


def low_usage_patients(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reload the budget table of last year's low-usage patients."""
    tables = read_tables(spark, folder, "patient", "voucher", "code_list")
    report = billing.low_usage_patients(*tables, as_of=as_of)
    return billing.store_low_usage_patients(Warehouse.temporary(spark), report).read()


def doctor_raise(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view of raised salaries for care positions."""
    warehouse = Warehouse.temporary(spark)
    inputs = warehouse.attach_inputs(folder, "doctor", "code_list")
    return spark.table(views.publish_doctor_raise(warehouse, *inputs))


def after_hours_repricing(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view of repriced after-hours consultations."""
    warehouse = Warehouse.temporary(spark)
    inputs = warehouse.attach_inputs(folder, "patient", "voucher", "code_list")
    aliases = views.publish_aliases(warehouse, *inputs)
    return spark.table(views.publish_after_hours_repricing(warehouse, aliases))


def alias_view_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Query the same monthly billing view before and after appending this year's rows."""
    vouchers = read_table(spark, folder, "voucher")
    is_before_cutoff = is_before("recorded_at", start_of_year(as_of))
    warehouse = Warehouse.temporary(spark)
    table = warehouse.table("stored_voucher").replace(vouchers.filter(is_before_cutoff))
    view = views.publish_monthly_billing(
        warehouse, warehouse.publish_alias("voucher", table.name)
    )

    before_append = stage(spark.table(view).select(lit("before").alias("stage"), "*"))
    table.append(vouchers.filter(~is_before_cutoff))
    return before_append.union(spark.table(view).select(lit("after"), "*"))


def voucher_year_reload(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive vouchers as of last year's February 1, reload both open years and total by year."""
    vouchers = read_table(spark, folder, "voucher")
    archive = stores.VoucherArchive(Warehouse.temporary(spark))
    archive.load(
        vouchers.filter(is_before("recorded_at", datetime(as_of.year - 1, 2, 1)))
    )
    archive.reload_years(vouchers, [as_of.year - 1, as_of.year])
    return archive.summary()


def voucher_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert vouchers in batches by ``recorded_at`` year, keeping the latest row per id."""
    vouchers = read_table(spark, folder, "voucher")
    store = stores.CurrentVouchers(Warehouse.temporary(spark))
    years = partition_values(
        vouchers.select(F.year("recorded_at").alias("year")).dropna(), "year"
    )
    store.merge(vouchers.filter(col("recorded_at").isNull()), batch_id=0)
    for year in sorted(years):
        store.merge(vouchers.filter(in_year("recorded_at", year)), batch_id=year)
    return store.read()


def doctor_revenue_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the changes to revenue per doctor and year from vouchers recorded since July 1."""
    vouchers = read_table(spark, folder, "voucher")
    is_before_cutoff = is_before("recorded_at", datetime(as_of.year, 7, 1))
    yearly_revenue = stores.YearlyRevenue(Warehouse.temporary(spark))
    yearly_revenue.apply(vouchers.filter(is_before_cutoff))
    return yearly_revenue.apply(vouchers.filter(~is_before_cutoff))


def voucher_load_compaction(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest monthly loads through June, compact, then replay all loads; return totals per step."""
    month_recorded = or_zero(F.year("recorded_at") * 100 + month("recorded_at"))
    vouchers = read_table(spark, folder, "voucher").withColumn(
        "load_id", month_recorded
    )
    store = loads.VoucherLoads(Warehouse.temporary(spark))

    def snapshot_totals(label: str) -> DataFrame:
        return stage(store.summary().select(lit(label).alias("stage"), "*"))

    store.add(vouchers.filter(is_before("recorded_at", datetime(as_of.year, 7, 1))))
    loaded_totals = snapshot_totals("loaded")
    store.compact()
    compacted_totals = snapshot_totals("compacted")
    store.add(vouchers)
    return loaded_totals.union(compacted_totals).union(snapshot_totals("resumed"))


def voucher_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history table of voucher versions and their validity intervals."""
    vouchers = read_table(spark, folder, "voucher")
    return history.store_voucher_versions(Warehouse.temporary(spark), vouchers).read()


def revenue_cash_bridge(
    spark: SparkSession, folder: str, year: int = LAST_YEAR
) -> DataFrame:
    """Reconcile a year's reported revenue to cash received, breaking down the difference."""
    tables = read_tables(spark, folder, "voucher", "payment", "doctor", "code_list")
    return history.reconcile_revenue_to_cash(*tables, year=year)


def payment_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Load payments, parsing their bank dates, and return the loaded and quarantined rows."""
    payments = read_table(spark, folder, "payment")
    booked_table, quarantine_table = intake.load_payments(
        Warehouse.temporary(spark), payments
    )
    all_payments = booked_table.read().unionByName(quarantine_table.read())
    return all_payments.select(
        "voucher_id", "amount", "bank_date", "booked_on", "status"
    )


def visit_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where string comparison of visit times differs from chronological comparison."""
    return intake.visit_time_audit(read_table(spark, folder, "voucher"))


def patient_roster_export(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the patient roster as delimited text, and read it back."""
    roster = patients.patient_roster(read_table(spark, folder, "patient"), as_of=as_of)
    return deliver_delimited(roster, Scratch(spark).folder.location, "patient_roster")


def patient_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the patient records that refer to the same person."""
    return patients.cluster_duplicate_patients(read_table(spark, folder, "patient"))


def unpaid_voucher_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the voucher ids with no matching payment."""
    return receivables.find_unpaid_voucher_ids(
        *read_tables(spark, folder, "voucher", "payment")
    )


def paid_vouchers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate billed and paid vouchers per doctor and month."""
    return receivables.paid_vouchers_by_month(
        *read_tables(spark, folder, "voucher", "payment")
    )


def voucher_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each voucher's cost against its payments."""
    return receivables.voucher_reconciliation(
        *read_tables(spark, folder, "voucher", "payment")
    )


def unpaid_voucher_aging(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate unpaid vouchers by health plan and aging bucket."""
    tables = read_tables(spark, folder, "voucher", "payment", "patient")
    return receivables.unpaid_voucher_aging(*tables, as_of=as_of)


def payment_delay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count vouchers by payment delay for each issue month."""
    return receivables.payment_delay_by_month(
        *read_tables(spark, folder, "voucher", "payment")
    )


def specialty_loss_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate unpaid billing across specialties."""
    tables = read_tables(spark, folder, "voucher", "payment", "doctor_specialty")
    return receivables.specialty_loss_allocation(*tables)


def unit_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and patient counts by year, unit and month, with subtotals."""
    return revenue.unit_revenue_rollup(*read_tables(spark, folder, "voucher", "doctor"))


def top_doctors_per_unit(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each unit's top three doctors by last year's revenue."""
    tables = read_tables(spark, folder, "voucher", "doctor")
    return revenue.top_doctors_per_unit(*tables, year=as_of.year - 1)


def unit_raise_budget(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the cost of the salary raise with each unit's payroll and revenue."""
    tables = read_tables(spark, folder, "doctor", "voucher", "code_list")
    return revenue.unit_raise_budget(*tables, year=as_of.year - 1)


def after_hours_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the additional monthly revenue from repricing after-hours consultations."""
    tables = read_tables(spark, folder, "voucher", "patient", "code_list")
    return revenue.after_hours_impact(*tables)


def low_usage_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the low-usage patients for every year and return a yearly summary."""
    tables = read_tables(spark, folder, "patient", "voucher")
    return usage.backfill_low_usage(Warehouse.temporary(spark), *tables)


def usage_by_age_band(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate last year's consultations and cost by health system and age band."""
    tables = read_tables(spark, folder, "patient", "voucher", "code_list")
    return usage.usage_by_age_band(*tables, as_of=as_of)


def split_usage_people(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find people classified as low-usage only because they have duplicate patient records."""
    tables = read_tables(spark, folder, "patient", "voucher")
    return usage.split_usage_people(*tables, year=as_of.year - 1)


def approx_patients_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct patients per unit."""
    return usage.estimate_patients_per_unit(
        *read_tables(spark, folder, "voucher", "doctor")
    )


def patient_return_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Count each doctor's visits that are followed by a return visit within 30 days."""
    return visits.patient_return_visits(read_table(spark, folder, "voucher"))


def doctor_referral_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank doctors by PageRank over the patient referral graph."""
    return visits.rank_doctors_by_referrals(read_table(spark, folder, "voucher"))


def voucher_nonpayment_risk(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the nonpayment risk of each of this year's vouchers."""
    tables = read_tables(spark, folder, "voucher", "payment", "patient")
    return forecasts.predict_nonpayment_risk(*tables, score_from=start_of_year(as_of))


def patient_usage_forecast(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each patient's forecast and actual usage for last year."""
    tables = read_tables(spark, folder, "patient", "voucher")
    return forecasts.forecast_patient_usage(*tables, budget_year=as_of.year - 1)

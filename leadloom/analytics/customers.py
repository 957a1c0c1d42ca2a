"""Customer identity resolution and purchase behaviour analysis from leads and invoices."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.channels import OTHER_CHANNEL, crm_channel
from leadloom.functions.dates import month_number, month_of
from leadloom.functions.measures import money_sum, zero_if_null, ratio, sale_key
from leadloom.functions.text import display_name, normalize_email, phone_id
from leadloom.operators.asof import as_of_join
from leadloom.operators.components import connected_components
from leadloom.operators.reshape import union_by_name
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, with_columns_no_pushdown
from leadloom.plans.activity import purchases
from leadloom.plans.cleaning import Dataset
from leadloom.plans.monthly import monthly_sends

# A contact shared by more leads than this belongs to a front desk or is a placeholder, so it can't identify a person.
SHARED_CONTACT_THRESHOLD = 100
# Shared customer number that shops use to invoice buyers without an account.
WALK_IN = "WALK-IN"


def customer_purchases(invoices: DataFrame) -> DataFrame:
    """Return purchases with a non-null invoice date and `customer`."""
    customer_invoices = invoices.withColumnRenamed(
        "invoice_costomer_number", "customer"
    ).filter(F.col("customer").isNotNull())
    return with_columns_no_pushdown(
        purchases(customer_invoices), invoice_date=F.col("invoice_date")
    ).filter(F.col("invoice_date").isNotNull())


def brand_switch_matrix(invoices: DataFrame) -> DataFrame:
    """Aggregate sales by enquired brand and purchased brand, with each pair's share of the enquired brand's sales."""
    brand_exprs = {
        "asked_brand": display_name("lead_brand__brand_name"),
        "bought_brand": display_name("invoice_brand_name"),
    }
    return (
        with_columns_no_pushdown(invoices, **brand_exprs)
        .filter((F.col("asked_brand") != "") & (F.col("bought_brand") != ""))
        .groupBy(*brand_exprs)
        .agg(
            F.count_distinct(sale_key()).alias("sale"),
            zero_if_null(money_sum("invoice_billing_amount")).alias("revenue"),
        )
        .withColumn(
            "sale_share",
            ratio("sale", F.sum("sale").over(Window.partitionBy("asked_brand"))),
        )
    )


def new_vs_repeat_revenue(invoices: DataFrame) -> DataFrame:
    """Aggregate monthly sales per channel, split into new (on the customer's first purchase date) and repeat."""
    purchase_lines = customer_purchases(invoices)
    first_purchase_dates = purchase_lines.groupBy("customer").agg(
        F.min("invoice_date").alias("first_day")
    )
    customer_ids = invoices.select(F.col("invoice_costomer_number").alias("customer"))
    customer_type = F.when(
        F.col("invoice_date") == F.col("first_day"), "New"
    ).otherwise("Repeat")
    group_exprs = {
        "month": month_of("invoice_date"),
        "channel": crm_channel(),
        "customer_type": customer_type,
    }
    return (
        lookup_join(
            purchase_lines, first_purchase_dates, ["customer"], keys_like=customer_ids
        )
        .withColumns(group_exprs)
        .groupBy(*group_exprs)
        .agg(
            F.count_distinct("customer").alias("customers"),
            F.count_distinct("sale_key").alias("sale"),
            F.sum("amount").alias("revenue"),
        )
        .withColumn("aov", ratio("revenue", "sale"))
    )


def _customer_account_id() -> Column:
    return F.nullif("invoice_costomer_number", F.lit(WALK_IN))


def _purchases_with_customer_id(invoices: DataFrame) -> DataFrame:
    """Return dated purchases with `customer` set to the non-walk-in account, else a non-shared phone, else null."""
    invoice_lines = with_columns_no_pushdown(
        invoices, phone=phone_id("lead_phone"), invoice_date=F.col("invoice_date")
    )
    leads_per_phone = invoice_lines.groupBy("phone").agg(
        F.count_distinct("lead_number").alias("holders")
    )
    shared_phones = stage(
        leads_per_phone.filter(F.col("holders") > SHARED_CONTACT_THRESHOLD)
    )
    personal_phone = F.when(F.col("holders").isNull(), F.col("phone").cast("string"))
    purchase_lines = lookup_join(
        purchases(invoice_lines).dropna(subset="invoice_date"),
        shared_phones,
        ["phone"],
        "left",
        keys_like=invoice_lines,
    )
    return purchase_lines.withColumn(
        "customer",
        F.coalesce(F.concat(F.lit("account "), _customer_account_id()), personal_phone),
    )


def customer_lifetime_value(sends: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute cumulative revenue and acquisition cost per customer for each cohort (acquisition month and channel).

    Each cohort has one row per month with purchases. Acquisition cost is the channel's spend in the cohort month.
    Walk-in buyers are identified by phone. Anonymous purchases can't be tracked over time, so they get one row per
    month and channel, with `identified` set to false and revenue as the only metric.
    """
    cohort_keys = ["cohort_month", "channel", "identified"]
    is_identified = F.col("identified")
    channel = F.coalesce(crm_channel(), F.lit(OTHER_CHANNEL))
    anonymous_key = F.when(
        F.col("customer").isNull(), F.struct(month_of("invoice_date"), channel)
    ).alias("anonymous")
    purchase_struct = F.struct("invoice_date", channel.alias("channel"))
    cohort_activity = (
        _purchases_with_customer_id(invoices)
        .groupBy("customer", anonymous_key, month_number("invoice_date").alias("month"))
        .agg(
            F.sum("amount").alias("amount"),
            F.min(purchase_struct).alias("first_of_month"),
        )
        .withColumn(
            "first",
            F.min("first_of_month").over(Window.partitionBy("customer", "anonymous")),
        )
        .groupBy(
            month_of("first.invoice_date").alias("cohort_month"),
            "first.channel",
            F.col("customer").isNotNull().alias("identified"),
            (F.col("month") - month_number("first.invoice_date")).alias("months_since"),
        )
        .agg(
            F.nullifzero(F.count("customer")).alias("active_customers"),
            F.sum("amount").alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("months_since")
    cohort_size = F.first("active_customers").over(cumulative_window)
    monthly_spend = monthly_sends(sends).withColumnRenamed("month", "cohort_month")
    return cohort_activity.join(
        monthly_spend, ["cohort_month", "channel"], "left"
    ).select(
        *cohort_keys,
        F.when(is_identified, F.col("months_since")).alias("months_since"),
        cohort_size.alias("customers"),
        "active_customers",
        "revenue",
        (F.sum("revenue").over(cumulative_window) / cohort_size).alias(
            "value_per_customer"
        ),
        (F.col("cost") / cohort_size).alias("cost_per_customer"),
    )


def returns_by_sale_month(invoices: DataFrame) -> DataFrame:
    """Attribute refunds to the month of the original sale, unlike the dashboards, which use the refund date.

    Refunds are matched to sales on invoice number and model, falling back to the customer's latest prior purchase of
    that model (except on the shared walk-in account). Unmatched refunds and sales without a date have a null
    `sale_month`.
    """
    amount = F.col("amount")
    model = F.coalesce("invoice_model_number", F.lit("NA")).alias("model")
    invoice_lines = with_columns_no_pushdown(
        invoices, day=F.col("invoice_date"), amount=F.col("invoice_billing_amount")
    ).select(
        sale_key().alias("sale_key"),
        _customer_account_id().alias("account"),
        model,
        "day",
        amount,
        "invoice_brand_name",
    )
    sales = invoice_lines.filter(amount > 0).withColumnRenamed("day", "sold_on")
    refunds = stage(invoice_lines.filter(amount < 0))
    referenced_sales = lookup_join(
        sales,
        refunds.select("sale_key").distinct(),
        ["sale_key"],
        "left_semi",
        keys_like=invoice_lines,
    )
    referenced_sales = referenced_sales.groupBy("sale_key").agg(
        F.struct(F.min("sold_on").alias("sold_on")).alias("quoted")
    )
    refunds_with_prior_sale = as_of_join(
        refunds, sales, ["account", "model"], "day", "sold_on", "left"
    )
    original_sale_date = F.when(
        F.col("quoted").isNotNull(), F.col("quoted.sold_on")
    ).otherwise(F.col("sold_on"))
    attributed_refunds = lookup_join(
        refunds_with_prior_sale,
        referenced_sales,
        ["sale_key"],
        "left",
        keys_like=refunds,
    ).withColumn("sold_on", original_sale_date)
    return (
        union_by_name([sales, attributed_refunds.drop("quoted")])
        .groupBy(
            month_of("sold_on").alias("sale_month"),
            display_name("invoice_brand_name").alias("brand"),
        )
        .agg(
            F.sum(F.greatest(amount, F.lit(0))).alias("gross_revenue"),
            F.sum(F.greatest(-amount, F.lit(0))).alias("refunded"),
            money_sum(amount).alias("net_revenue"),
            F.count_if(amount < 0).alias("return_lines"),
            F.avg(F.datediff("day", "sold_on")).alias("mean_days_to_return"),
        )
        .withColumn("refund_rate", ratio("refunded", "gross_revenue"))
    )


def contact_identity_resolution(
    leads: DataFrame, shared_contact_threshold: int = SHARED_CONTACT_THRESHOLD
) -> DataFrame:
    """Assign each lead a `person_id` by transitively linking leads that share a phone or e-mail address.

    Leads sharing a contact are linked to its smallest lead id rather than pairwise, so there is one edge for each.
    """
    valid_leads = leads.filter(F.col("lead_id").isNotNull())
    # Phones are all digits and e-mail addresses contain an @, so they can share a column without collisions.
    contact = F.explode(
        F.array(phone_id("lead_phone").cast("string"), normalize_email("lead_email"))
    )
    lead_contacts = valid_leads.select("lead_id", contact.alias("contact")).filter(
        F.col("contact").isNotNull()
    )
    distinct_lead_contacts = lead_contacts.distinct()
    linking_contacts = (
        distinct_lead_contacts.groupBy("contact")
        .agg(F.min("lead_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, shared_contact_threshold))
    )
    edges = lookup_join(
        distinct_lead_contacts, linking_contacts, ["contact"], keys_like=lead_contacts
    ).select("lead_id", "first_holder")
    lead_components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "lead_id"
    )
    identities = lead_components.groupBy("component").agg(
        F.min("lead_id").alias("person_id"), F.count("*").alias("person_leads")
    )
    resolved_leads = lookup_join(lead_components, identities, ["component"])
    return (
        valid_leads.select("lead_id")
        .distinct()
        .join(resolved_leads, "lead_id", "left")
        .select(
            "lead_id",
            F.coalesce("person_id", "lead_id").alias("person_id"),
            F.coalesce("person_leads", F.lit(1)).alias("person_leads"),
        )
    )


def run_brand_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the brand that leads asked about with the brand they bought."""
    return brand_switch_matrix(Dataset(spark, data_dir).invoices)


def run_new_vs_repeat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's revenue per channel into first and repeat purchases."""
    return new_vs_repeat_revenue(Dataset(spark, data_dir).invoices)


def run_contact_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve lead identities using shared phones and e-mail addresses."""
    return contact_identity_resolution(Dataset(spark, data_dir).raw("leads_raw"))


def run_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lifetime value with acquisition cost for each monthly customer cohort."""
    dataset = Dataset(spark, data_dir)
    return customer_lifetime_value(dataset.sends, dataset.invoices)


def run_returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue per brand, attributing refunds to the month of the original sale."""
    return returns_by_sale_month(Dataset(spark, data_dir).invoices)

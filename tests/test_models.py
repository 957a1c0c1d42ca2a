"""Test models against brute-force solutions where available, and otherwise against simple baselines on held-out data."""

from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadloom.models.brands import brand_recommendations
from leadloom.models.budget import (
    channel_budget_plan,
    compute_holdout_errors,
    fit_response_curves,
    weekly_channel_results,
)
from leadloom.models.forecast import daily_lead_forecast
from leadloom.models.lead_scoring import labelled_leads, score_leads, train_lead_model
from leadloom.models.lift import run_campaign_incremental_lift
from leadloom.models.markov import run_markov_channel_attribution
from leadloom.models.reading import message_read_model
from leadloom.models.returns import roas_confidence_intervals
from leadloom.models.segments import RFM_FEATURES, customer_segments
from leadloom.operators.staging import stage
from leadloom.periods import AS_OF
from leadloom.plans.cleaning import Dataset, clean_messages
from leadloom.storage.warehouse import Warehouse
from tests.support import (
    query_duckdb,
    assert_same_rows,
    at,
    rows_by_key,
    results_in_advance,
    write_tables,
)

ANY_DATA = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
WITH_AMPLE_DATA = pytest.mark.parametrize(
    "data", ["ample_dir", "sample_dir", "awkward_dir", "empty_dir"]
)
REALISTIC = ("ample_dir", "sample_dir")
JUNE = date(2025, 6, 1)


@pytest.fixture(scope="module")
def result_of(request):
    with results_in_advance(request) as results:
        yield results


@pytest.fixture
def result(result_of, query, data):
    return result_of(query, data)


@pytest.fixture
def ask(request, data):
    return lambda sql: query_duckdb(request.getfixturevalue(data), sql)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def baseline_rates_by(
    column: str, train_df: pd.DataFrame, test_df: pd.DataFrame
) -> pd.Series:
    rates = train_df.groupby(train_df[column].fillna("none")).label.mean()
    return test_df[column].fillna("none").map(rates).fillna(train_df.label.mean())


@WITH_AMPLE_DATA
@pytest.mark.parametrize("query", ["lead_conversion_scoring"])
def test_lead_scores_beat_lead_source_baseline(result, ask, data):
    labels_sql = "select lead_number, lead_date, coalesce(days_to_sale <= 30, false)::int as label from $lead_outcomes"
    assert_same_rows(
        result.drop_columns("score"),
        ask(f"{labels_sql} where lead_date >= '2025-01-01'"),
    )
    scores = result.to_pandas()
    assert scores.score.between(0, 1).all()
    if data in REALISTIC:
        sources_sql = (
            "select lead_number, min(lead_source) as form from leads_raw group by all"
        )
        leads = ask(
            f"from ({labels_sql}) join ({sources_sql}) using (lead_number)"
        ).to_pandas()
        test_df = leads[leads.lead_date < JUNE].merge(scores[["lead_number", "score"]])
        baseline = baseline_rates_by(
            "form", leads[leads.lead_date < date(2024, 12, 1)], test_df
        )
        assert (
            roc_auc(test_df.label, test_df.score)
            > roc_auc(test_df.label, baseline) + 0.02
        )
        assert test_df.score.mean() == pytest.approx(test_df.label.mean(), abs=0.05)


def test_saved_model_scores_leads_in_new_session(spark, tiny_dir, warehouse):
    with pytest.raises(FileNotFoundError):
        score_leads(spark.range(1), warehouse)
    dataset = Dataset(spark, tiny_dir)
    train_lead_model(labelled_leads(dataset.leads, dataset.invoices), JUNE, warehouse)
    new_session = spark.newSession()
    schema = "channel string, lead_source string, lead_brand string, city_name string, lead_os_name string"
    new_leads = new_session.createDataFrame([(None,) * 5, ("never seen",) * 5], schema)
    null_score, unseen_score = (
        row.score
        for row in score_leads(
            new_leads, Warehouse(new_session, warehouse.root.path)
        ).collect()
    )
    assert 0 < null_score == unseen_score < 1


@WITH_AMPLE_DATA
@pytest.mark.parametrize("query", ["message_read_model"])
def test_read_probabilities_beat_channel_baseline(result, ask, data):
    labels_sql = "select message_id, (read_at is not null)::int as label, channel from $distinct_messages"
    holdout = ask(f"{labels_sql} where sent_at >= '{JUNE}'")
    assert_same_rows(
        result.drop_columns("read_probability"), holdout.drop_columns("channel")
    )
    scored = result.to_pandas().merge(holdout.to_pandas())
    assert scored.read_probability.between(0, 1).all()
    if data in REALISTIC:
        baseline = baseline_rates_by(
            "channel", ask(f"{labels_sql} where sent_at < '{JUNE}'").to_pandas(), scored
        )
        assert (
            roc_auc(scored.label, scored.read_probability)
            > roc_auc(scored.label, baseline) + 0.02
        )
        # The small sample has so few campaigns per month that sampling noise shifts the read rate by several points.
        tolerance = 0.02 if data == "ample_dir" else 0.1
        assert scored.read_probability.mean() == pytest.approx(
            scored.label.mean(), abs=tolerance
        )


def test_read_model_does_not_leak_holdout_labels(spark, tiny_dir):
    log = Dataset(spark, tiny_dir).raw("message_log")
    masked_log = log.withColumn(
        "read_at", F.when(F.col("sent_at") < at("2025-06-01"), F.col("read_at"))
    )
    scores, masked_scores = (
        rows_by_key(message_read_model(clean_messages(df), JUNE), "message_id")
        for df in (log, masked_log)
    )
    for key, row in scores.items():
        assert row["read_probability"] == pytest.approx(
            masked_scores[key]["read_probability"]
        )


@ANY_DATA
@pytest.mark.parametrize("query", ["send_slot_adjusted_read_rate"])
def test_slot_effects_match_closed_form_ridge_solution(result, ask):
    messages = ask("""
        select dayofweek(sent_at) * 24 + hour(sent_at) as slot, '_' || utm_key as campaign, read_at is not null as y
        from $distinct_messages where sent_at is not null
    """).to_pandas()
    slots = result.to_pandas().sort_values(["day_number", "hour"])
    observed = messages.groupby("slot").y.agg(["size", "mean"])
    assert list((slots.day_number - 1) * 24 + slots.hour) == list(observed.index)
    assert list(slots.sent_count) == list(observed["size"])
    assert list(slots.read_rate) == pytest.approx(list(observed["mean"]))
    design = np.hstack(
        [pd.get_dummies(messages.slot), pd.get_dummies(messages.campaign.fillna(""))]
    ).astype(float)
    y = messages.y.astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ (y - y.mean())
    )
    assert list(slots.adjusted_read_rate) == pytest.approx(
        list(y.mean() + effects[: len(slots)]), abs=1e-10
    )


def conversion_probability(
    paths: list[list], removed_channel: str | None = None
) -> float:
    """Compute the conversion probability of a Markov chain by fixed-point iteration.

    Each path starts at None and ends at True (purchase) or False (no purchase).
    """
    transitions = Counter(transition for path in paths for transition in pairwise(path))
    visits = Counter(state for path in paths for state in path)
    probs = Counter()
    for _ in range(5000):
        probs, prev_probs = Counter({True: 1.0}), probs
        for (source, target), count in transitions.items():
            probs[source] += (
                0
                if target == removed_channel
                else count / visits[source] * prev_probs[target]
            )
    return probs[None]


@ANY_DATA
@pytest.mark.parametrize("query", ["markov_channel_attribution"])
def test_removal_effects_match_iterative_solution(result, ask):
    journeys = ask("""
        select list(channel order by sent_at, message_id) as channels, bought_on is not null as bought
        from $distinct_messages left join (
            select $phone_digits(lead_phone) as phone, min(invoice_date) as bought_on
            from $typed_invoices where amount > 0 and invoice_date >= '2025-01-01' group by all
        ) using (phone)
        where columns('^(phone|channel|sent_at|read_at)$') is not null and coalesce(sent_at::date <= bought_on, true)
        group by phone, bought_on
    """).to_pylist()
    paths = [[None, *journey["channels"], journey["bought"]] for journey in journeys]
    path_counts = Counter(
        channel for journey in journeys for channel in set(journey["channels"])
    )
    effects = {
        name: 1 - conversion_probability(paths, name) / conversion_probability(paths)
        for name in path_counts
    }
    conversions = sum(journey["bought"] for journey in journeys)
    assert {row["channel"]: row["paths"] for row in result.to_pylist()} == path_counts
    for row in result.to_pylist():
        effect = effects[row["channel"]]
        assert row["removal_effect"] == pytest.approx(effect)
        assert row["attributed_conversions"] == pytest.approx(
            conversions * effect / sum(effects.values())
        )


def test_markov_attribution_handles_high_channel_cardinality(spark, tmp_path):
    # Each synthetic recipient reads one message on a unique channel, and every second recipient then converts.
    phones = [f"+999{i:010d}" for i in range(2000)]
    read_at = at("2025-02-01")
    message = {"sent_at": read_at, "read_at": read_at}
    log = [
        message | {"message_id": int(phone), "recipient_phone": phone, "channel": phone}
        for phone in phones
    ]
    purchase = {"date_of_invoice": "2025-03-01", "invoice_billing_amount": "5"}
    data_dir = write_tables(
        tmp_path,
        message_log=log,
        invoice_raw=[purchase | {"lead_phone": p} for p in phones[::2]],
    )
    rows = rows_by_key(run_markov_channel_attribution(spark, data_dir), "channel")
    assert [rows[phone]["removal_effect"] for phone in phones] == pytest.approx(
        [0.001, 0] * 1000
    )
    assert [rows[phone]["attributed_conversions"] for phone in phones] == pytest.approx(
        [1, 0] * 1000
    )


def test_bootstrap_resamples_campaigns_independently(spark):
    email = [
        ("k84", 100.0, 20000.0),
        ("k538", 10000.0, 200.0),
        *((f"c{n}", 100.0, 180.0 + n) for n in range(38)),
    ]
    rcs = [(f"m{i}", 1.0, 2.0 * (i % 2)) for i in range(10_000)]
    rows = [
        (channel, *campaign)
        for channel, campaigns in (("email", email), ("rcs", rcs))
        for campaign in campaigns
    ]
    anchor = spark.createDataFrame(
        rows, "channel string, utm_key string, cost double, revenue double"
    )
    intervals = rows_by_key(roas_confidence_intervals(anchor), "channel")
    assert (
        0.18 <= intervals["Email"]["roas_low"] <= 0.33
        and 11.9 <= intervals["Email"]["roas_high"] <= 21.8
    )
    # The mean of 10,000 values with a standard deviation of 1 has a standard error of 0.01.
    assert (
        intervals["RCS"]["roas_low"],
        intervals["RCS"]["roas_high"],
    ) == pytest.approx((0.9804, 1.0196), abs=0.0015)
    assert (
        rows_by_key(roas_confidence_intervals(anchor.repartition(3)), "channel")
        == intervals
    )


@WITH_AMPLE_DATA
@pytest.mark.parametrize("query", ["roas_confidence_intervals"])
def test_roas_intervals_match_campaign_level_bootstrap(result, ask):
    sql = "select channel, list(cost) as cost, list(revenue) as revenue from $paid_campaigns group by all"
    intervals = rows_by_key(result, "channel")
    channels = rows_by_key(ask(sql), "channel")
    assert intervals.keys() == channels.keys()
    for channel, row in intervals.items():
        cost, revenue = (
            np.array(channels[channel][name]) for name in ("cost", "revenue")
        )
        assert (row["campaigns"], row["roas"]) == (
            len(cost),
            pytest.approx(revenue.sum() / cost.sum()),
        )
        assert (
            min(revenue / cost) - 1e-9
            <= row["roas_low"]
            <= row["roas_high"]
            <= max(revenue / cost) + 1e-9
        )
        if len(cost) >= 30:
            sample_indices = np.random.default_rng(7).integers(
                len(cost), size=(5000, len(cost))
            )
            bootstrap_roas = revenue[sample_indices].sum(axis=1) / cost[
                sample_indices
            ].sum(axis=1)
            assert 0.01 < (bootstrap_roas < row["roas_low"]).mean() < 0.05
            assert 0.01 < (bootstrap_roas > row["roas_high"]).mean() < 0.05


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    for _ in range(60):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(points, centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@WITH_AMPLE_DATA
@pytest.mark.parametrize("query", ["customer_segments"])
def test_segment_cost_is_close_to_reference_k_means(result, ask):
    rfm_sql = f"""
        select customer, (date '{AS_OF}' - max(invoice_date))::int as recency_days,
            count(distinct invoice_date) as frequency, sum(amount) as monetary
        from $customer_purchases where invoice_date <= '{AS_OF}' group by customer
    """
    assert_same_rows(result.drop_columns("segment"), ask(rfm_sql))
    customers = result.to_pandas()
    if len(customers):
        log_features = np.log1p(customers[list(RFM_FEATURES)])
        points = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = points.groupby(customers.segment).mean()
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        distances = squared_distances(points.to_numpy(), centroids.to_numpy())
        assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.99
        cost = distances[customers.index, customers.segment].sum()
        assert cost <= 1.15 * min(
            k_means_cost(points.to_numpy(), seed) for seed in range(10)
        )


@pytest.mark.parametrize(
    "spends", [[5.0], [5.0, 5.0, 9.0], [100.0, 100.001, 100.002, 100.003, 9e6, 9e6]]
)
def test_small_input_gets_one_segment_per_distinct_point(spark, spends):
    features = spark.createDataFrame(
        [(3, 1, spend) for spend in spends], list(RFM_FEATURES)
    )
    segments = {
        (row.monetary, row.segment) for row in customer_segments(features).collect()
    }
    assert segments == {(spend, i) for i, spend in enumerate(sorted(set(spends)))}


@pytest.mark.parametrize("data", ["ample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", ["brand_recommendations"])
def test_recommendations_beat_popularity_baseline(result, ask, data):
    customers = ask("""
        select customer, list(distinct brand) filter (invoice_date < '2025-04-01') as owned, list(brand) as ever
        from $customer_purchases where brand <> '' group by customer having len(owned) > 0
    """).to_pylist()
    popularity = Counter(brand for customer in customers for brand in customer["owned"])
    recs_by_customer = {customer["customer"]: [] for customer in customers}
    for row in result.sort_by("brand_rank").to_pylist():
        recs_by_customer[row["customer"]].append(row)
    hits = baseline_hits = 0
    for customer in customers:
        recs = recs_by_customer[customer["customer"]]
        candidates = sorted(
            popularity.keys() - set(customer["owned"]),
            key=lambda brand: (-popularity[brand], brand),
        )
        brands = {row["brand"] for row in recs}
        assert brands <= set(candidates) and len(brands) == len(candidates[:3])
        assert [row["brand_rank"] for row in recs] == [1, 2, 3][: len(brands)]
        assert all(
            higher["score"] >= lower["score"] for higher, lower in pairwise(recs)
        )
        hits += not brands.isdisjoint(customer["ever"])
        baseline_hits += not set(candidates[:3]).isdisjoint(customer["ever"])
    if data == "ample_dir":
        assert hits > 1.5 * baseline_hits


def test_customer_with_many_brands_contributes_to_and_receives_recommendations(
    spark, tmp_path
):
    brands_by_customer = {
        "WALK-IN": [f"B{i:04d}" for i in range(2000)],
        "C1": ["B0100"],
        "C2": ["B1999", "Rare"],
    }
    purchase = {"date_of_invoice": "2025-01-01", "invoice_billing_amount": "5"}
    invoice_lines = [
        purchase | {"invoice_costomer_number": customer, "invoice_brand_name": brand}
        for customer, brands in brands_by_customer.items()
        for brand in brands
    ]
    recs = brand_recommendations(
        Dataset(spark, write_tables(tmp_path, invoice_raw=invoice_lines)).invoices, JUNE
    )
    ranked = (
        recs.toPandas()
        .sort_values("brand_rank")
        .groupby("customer")
        .brand.apply(list)
        .to_dict()
    )
    assert ranked == {
        "WALK-IN": ["Rare"],
        "C1": ["B0099", "B0101", "B1999"],
        "C2": ["B1998", "B0100", "B0000"],
    }


def test_forecast_and_mix_model_include_six_year_old_rows(spark, tmp_path):
    lead = {"lead_id": 1, "lead_created_at": "2019-06-03", "marketing_source": "email"}
    send = {"channel": "email", "sent_date": date(2019, 6, 3), "spend": "70"}
    dataset = Dataset(
        spark, write_tables(tmp_path, leads_raw=[lead], campaign_raw=[send])
    )
    positive_forecasts = (
        daily_lead_forecast(dataset.sends, dataset.leads, JUNE)
        .where("forecast > 0")
        .collect()
    )
    assert sorted(row.forecast_date.day for row in positive_forecasts) == [
        2,
        9,
        16,
        23,
        30,
    ]
    weeks = rows_by_key(weekly_channel_results(*dataset.sheets, AS_OF), "weeks_ago")
    assert len(weeks) == 318 and (weeks[317]["spend"], weeks[317]["lead"]) == (70, 1)


@pytest.mark.parametrize("data", ["ample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", ["daily_lead_forecast"])
def test_forecast_beats_weekday_average_baseline(result, ask, data):
    sql = "select channel, day, count(distinct lead_id) as n from $activity where is_lead group by all"
    actual = Counter(
        {
            (row["channel"], row["day"]): row["n"]
            for row in ask(sql).drop_null().to_pylist()
        }
    )
    rows = rows_by_key(result, "channel", "forecast_date")
    assert rows.keys() == {
        (channel, JUNE + timedelta(n))
        for channel, day in actual
        if day < JUNE
        for n in range(30)
    }
    error = baseline_error = 0
    for (channel, day), row in rows.items():
        assert row["actual"] == actual[channel, day] and 0 <= row["forecast"] < float(
            "inf"
        )
        same_weekdays = (
            JUNE + timedelta((day - JUNE).days % 7 - 7 * week) for week in range(1, 9)
        )
        baseline_error += abs(
            np.mean([actual[channel, past_day] for past_day in same_weekdays])
            - row["actual"]
        )
        error += abs(row["forecast"] - row["actual"])
    if data == "ample_dir":
        assert error < 0.8 * baseline_error


def test_forecast_ignores_leads_in_forecast_month(spark, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    with_june, without_june = (
        daily_lead_forecast(dataset.sends, leads, JUNE).drop("actual")
        for leads in (dataset.leads, dataset.leads.where(F.col("lead_date") < JUNE))
    )
    assert_same_rows(with_june, without_june)


# The campaigns are sent 7 weeks before AS_OF. The nonzero offsets place them in the last, first and a middle week
# of a lookback year, up to three years back.
@pytest.mark.parametrize("weeks_later", [0, 44, 45, 160])
def test_lift_separates_treatment_effect_from_selection_bias(
    spark, tmp_path, weeks_later
):
    # Synthetic cohorts. The baseline conversion rate is 50% for past buyers and 10% for other leads.
    cohorts = [("targeted", True, 100, 50), (None, True, 200, 100)]
    cohorts += [("persuasive", False, 100, 40), (None, False, 200, 20)]
    tables = {"leads_raw": [], "invoice_raw": [], "message_log": []}
    for campaign, is_past_buyer, cohort_size, num_buyers in cohorts:
        for i in range(cohort_size):
            person_id = len(tables["leads_raw"])
            phone = f"+999{person_id:010d}"
            tables["leads_raw"].append(
                {"lead_phone": phone, "lead_created_at": "2023-01-10"}
            )
            for day in ["2023-02-01"] * is_past_buyer + ["2025-05-20"] * (
                i < num_buyers
            ):
                purchase = {
                    "lead_phone": phone,
                    "date_of_invoice": day,
                    "invoice_billing_amount": "9",
                }
                tables["invoice_raw"].append(purchase)
            if campaign:
                message = {
                    "message_id": person_id,
                    "utm_campaign_name": campaign,
                    "sent_at": at("2025-05-06"),
                }
                tables["message_log"].append(message | {"recipient_phone": phone})
    as_of = AS_OF + timedelta(weeks=weeks_later)
    lift = rows_by_key(
        run_campaign_incremental_lift(spark, write_tables(tmp_path, **tables), as_of),
        "utm_key",
    )
    targeted = lift["targeted"]
    persuasive = lift["persuasive"]
    assert (targeted["buyers"], targeted["incremental_buyers"]) == (
        50,
        pytest.approx(0),
    )
    assert (persuasive["incremental_buyers"], persuasive["lift"]) == pytest.approx(
        (30, 3)
    )
    assert targeted["incremental_low"] < 0 < persuasive["incremental_low"]


@ANY_DATA
@pytest.mark.parametrize("query", ["campaign_incremental_lift"])
def test_lift_covers_every_recipient(result, ask):
    recipients_sql = f"""
        select utm_key, count(distinct phone) as recipients from $distinct_messages
        where utm_key is not null and phone is not null and sent_at::date <= '{AS_OF}'
        group by utm_key
    """
    assert_same_rows(result.select(["utm_key", "recipients"]), ask(recipients_sql))
    assert all(
        row["buyers"] <= row["matched_recipients"] <= row["recipients"]
        for row in result.to_pylist()
    )


def test_mix_model_recovers_response_curves_and_shifts_budget_to_best_channel(spark):
    channel_dfs = []
    spend = np.random.default_rng(3).uniform(200, 1800, 70)
    for channel, carry_over, max_response in (
        ("Email", 0.8, 900),
        ("RCS", 0.1, 200),
        ("WhatsApp", 0.0, 0),
    ):
        adstock = np.convolve(
            spend, (1 - carry_over) * carry_over ** np.arange(len(spend))
        )[: len(spend)]
        leads = 20 + max_response * adstock / (adstock + 2 * spend.mean())
        metrics = {"spend": spend, "lead": leads, "revenue": 10 * leads}
        channel_dfs.append(
            pd.DataFrame(
                {
                    "channel": channel,
                    "weeks_ago": np.arange(len(spend))[::-1],
                    **metrics,
                }
            )
        )
    plan = rows_by_key(
        channel_budget_plan(
            fit_response_curves(spark.createDataFrame(pd.concat(channel_dfs))), AS_OF
        ),
        "channel",
    )
    assert (plan["Email"]["carry_over"], plan["RCS"]["carry_over"]) == (0.8, 0.1)
    assert plan["Email"]["r_squared"] == pytest.approx(1)
    assert plan["Email"]["half_saturation_weekly_spend"] == pytest.approx(
        2 * spend.mean()
    )
    spend_ratios = {
        channel: row["planned_spend"] / row["current_spend"]
        for channel, row in plan.items()
    }
    assert spend_ratios == pytest.approx({"Email": 1.3, "RCS": 1.0, "WhatsApp": 0.7})


def test_mix_model_beats_mean_baseline_on_holdout_weeks(spark, ample_dir):
    errors = compute_holdout_errors(
        stage(weekly_channel_results(*Dataset(spark, ample_dir).sheets, AS_OF))
    ).toPandas()
    assert len(errors) == 4 and errors.error_of_model.sum() < errors.error_of_mean.sum()


@ANY_DATA
@pytest.mark.parametrize("query", ["channel_budget_plan"])
def test_budget_plan_preserves_total_spend_without_reducing_revenue(result, ask):
    channels_sql = f"select distinct $send_channel(s.channel) as channel from $clean_campaigns s where sent_date <= '{AS_OF}'"
    assert_same_rows(
        result.select(["channel"]), ask(f"{channels_sql} and cost > 0").drop_null()
    )
    plan = result.to_pandas()
    assert plan.planned_spend.sum() == pytest.approx(plan.current_spend.sum())
    assert (
        (plan.planned_spend - plan.current_spend).abs()
        <= 0.3 * plan.current_spend + 1e-6
    ).all()
    assert plan.revenue_gain.sum() >= -1e-6

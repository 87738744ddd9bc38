"""Test the models on holdout data, synthetic patterns and edge cases."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.golden import CLOCK, TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    cancelled_after,
    collect_rows,
    run_sql,
    sample_data_dir,
    utc,
)
from tillbook.clock import midnight
from tillbook.models import anomalies, churn, failures, forecasts, reasons, segments
from tillbook.plans.catalog import get_named_queries
from tillbook.sources.readers import read_table

TEST_WEEK = date(2024, 1, 22)
MID_DECEMBER = date(2023, 12, 17)

# Reference SQL for the rows that each named model query scores, with their actual outcomes.
OUTCOMES = {
    "merchant_churn_model": """
        SELECT merchant_id, count(*) FILTER (is_known) AS paid_count, max(created_at) FILTER (is_known) AS last_paid_at,
               bool_and(is_known) AS is_churned
        FROM (SELECT *, created_at < '2024-01-22 03:00Z' AS is_known FROM payments)
        WHERE status = 'PAID' AND merchant_id IS NOT NULL
          AND created_at >= '2023-12-23 03:00Z' AND created_at < '2024-01-29 03:00Z'
        GROUP BY ALL HAVING paid_count > 0
    """,
    "payment_failure_model": """
        SELECT payment_id, status = 'FAIL' AS is_failed FROM payments
        WHERE status IN ('PAID', 'FAIL') AND created_at >= '2024-01-22 03:00Z'
    """,
    "withdrawal_forecast": """
        WITH withdrawals AS (
            SELECT *, timezone('America/Sao_Paulo', finalized_at)::DATE AS day FROM payments
            WHERE status = 'PAID' AND method = 'PIXOUT' AND provider IS NOT NULL
        ), week AS (
            SELECT DISTINCT provider, DATE '2024-01-22' + unnest([0, 1, 2, 3, 4, 5, 6]) AS day
            FROM withdrawals WHERE withdrawals.day < '2024-01-22'
        )
        SELECT provider, day, sum(coalesce(amount, 0))::DECIMAL(28, 2) AS actual_volume
        FROM week LEFT JOIN withdrawals USING (provider, day) GROUP BY ALL
    """,
    "fee_month_end_forecast": """
        SELECT merchant_id,
               coalesce(sum(amount) FILTER (day BETWEEN '2023-12-01' AND '2023-12-17'), 0)::DECIMAL(28, 2) fees_to_date,
               coalesce(sum(amount) FILTER (day BETWEEN '2023-12-01' AND '2023-12-31'), 0)::DECIMAL(28, 2) actual_fees
        FROM (SELECT *, timezone('America/Sao_Paulo', created_at)::DATE AS day FROM payments)
        WHERE status = 'PAID' AND method = 'FEE' AND merchant_id IS NOT NULL
        GROUP BY ALL HAVING min(day) < '2023-12-18'
    """,
}


@pytest.fixture(scope="module")
def payments(spark):
    return read_table(spark, sample_data_dir("sf0.01"), "payments")


@pytest.fixture(scope="module")
def awkward_payments(spark, awkward_folder):
    return read_table(spark, awkward_folder, "payments")


def as_pandas(df):
    return df.toArrow().to_pandas()


def paid(method, timestamp, amount, merchant_id=1):
    return None, merchant_id, "PAID", method, "bank", amount, timestamp, timestamp


@pytest.mark.parametrize("name", OUTCOMES)
def test_model_query_scores_expected_rows_and_includes_actuals(spark, name):
    result = get_named_queries()[name](spark, sample_data_dir("sf0.01")).toArrow()
    assert result.columns[-1].null_count == 0
    assert_matches_sql(
        result.select(result.column_names[:-1]),
        OUTCOMES[name],
        sample_data_dir("sf0.01"),
    )


def test_failure_model_meets_auc_and_log_loss_thresholds_on_holdout(payments):
    def log_loss(probability):
        return -np.mean(np.log(np.where(is_failed, probability, 1 - probability)))

    scored = as_pandas(failures.backtest_failure_model(payments, midnight(TEST_WEEK)))
    is_failed = scored.is_failed
    ranks = scored.failure_probability.rank()
    train_df = payments.where(
        F.col("status").isin("PAID", "FAIL")
        & (F.col("created_at") < midnight(TEST_WEEK))
    )
    (base_rate,) = train_df.agg(F.avg((F.col("status") == "FAIL").cast("int"))).first()

    roc_auc = (ranks[is_failed].mean() - (is_failed.sum() + 1) / 2) / (~is_failed).sum()
    assert roc_auc > 0.7
    assert log_loss(scored.failure_probability) < 0.95 * log_loss(base_rate)


def test_failure_model_scores_edge_cases_without_label_leakage(awkward_payments):
    cutoff = midnight(TEST_WEEK)
    relabeled = F.when(
        (F.col("created_at") >= cutoff) & (F.col("status") == "PAID"), "FAIL"
    ).otherwise(F.col("status"))
    scores, scores_if_all_failed = (
        collect_rows(failures.backtest_failure_model(df, cutoff).drop("is_failed"))
        for df in (awkward_payments, awkward_payments.withColumn("status", relabeled))
    )
    assert all(0 < probability < 1 for _, probability in scores)
    assert dict(scores) == pytest.approx(dict(scores_if_all_failed))


def test_failure_model_distinguishes_rare_providers(spark):
    payments = spark.range(200_000).selectExpr(
        "1L AS merchant_id",
        "CASE WHEN id < 760 THEN 'failing' WHEN id < 1520 THEN 'sound' ELSE 'large' END AS provider",
        "if(id < 760 OR id >= 1520 AND id % 2 = 0, 'FAIL', 'PAID') AS status",
        "'PIX' AS method",
        "1.0 AS amount",
        "TIMESTAMP '2024-01-01' AS created_at",
    )
    scored = failures.FailureModel.fit(payments).score(payments.distinct())
    scores = dict(scored.select("provider", "failure_probability").collect())
    assert scores == pytest.approx({"failing": 1, "sound": 0, "large": 0.5}, abs=0.01)


def test_excess_failures_detect_merchant_with_changed_failure_rate(frame):
    def attempts(merchant_id, method, ts, count, n_failed):
        return [
            (
                None,
                merchant_id,
                "FAIL" if i < n_failed else "PAID",
                method,
                None,
                None,
                ts,
            )
            for i in range(count)
        ]

    earlier = "2024-03-01 12:00"
    today = "2024-03-15 12:00"
    rows = attempts(1, "CARD", earlier, 500, 250) + attempts(2, "PIX", earlier, 500, 10)
    rows += (
        attempts(1, "CARD", today, 50, 25)
        + attempts(2, "PIX", today, 50, 10)
        + attempts(3, None, today, 1, 0)
    )
    scored = failures.merchant_excess_failures(
        frame("payments", rows), frame("merchants", TABLES["merchants"]), CLOCK
    )
    stable, changed, new = scored.orderBy("merchant_id").collect()
    assert (
        stable.expected_failures == pytest.approx(25, abs=1) and abs(stable.z_score) < 1
    )
    assert changed.z_score > 5 and new.z_score < 0


@pytest.mark.parametrize(("scale", "error_allowed"), [("sf0.01", 1.1), ("sf0.1", 0.9)])
def test_withdrawal_forecast_error_relative_to_four_week_mean(
    spark, scale, error_allowed
):
    baseline_sql = """
        SELECT provider, sum(amount)::DOUBLE / 28 FROM payments
        WHERE status = 'PAID' AND method = 'PIXOUT'
          AND finalized_at >= '2023-12-25 03:00Z' AND finalized_at < '2024-01-22 03:00Z'
        GROUP BY ALL
    """
    result = as_pandas(
        forecasts.withdrawal_forecast(
            read_table(spark, sample_data_dir(scale), "payments"), TEST_WEEK
        )
    )
    baseline = result.provider.map(
        dict(collect_rows(run_sql(baseline_sql, sample_data_dir(scale))))
    ).fillna(0)
    actual = result.actual_volume.astype(float)
    assert np.linalg.norm(
        result.forecast_volume - actual
    ) <= error_allowed * np.linalg.norm(baseline - actual)


@pytest.mark.parametrize(
    ("scale", "error_allowed"), [("sf0.01", 1.15), ("sf0.1", 1.05)]
)
def test_fee_forecast_error_relative_to_linear_extrapolation(
    spark, scale, error_allowed
):
    payments = read_table(spark, sample_data_dir(scale), "payments")
    result = as_pandas(forecasts.fee_month_end_forecast(payments, MID_DECEMBER))
    actual = result.actual_fees.astype(float)
    baseline = result.fees_to_date.astype(float) * 31 / 17
    assert (result.forecast_fees - actual).abs().sum() <= error_allowed * (
        baseline - actual
    ).abs().sum()


def test_forecast_preserves_weekly_seasonality_despite_outlier(frame):
    def seasonal_amount(day):
        return 100 if day.weekday() < 5 else 20

    timestamps = [
        midnight(TEST_WEEK) - timedelta(days=age, hours=-9) for age in range(1, 141)
    ]
    rows = [paid("PIXOUT", ts, seasonal_amount(ts)) for ts in timestamps] + [
        paid("PIXOUT", timestamps[100], 10**12)
    ]
    for row in forecasts.withdrawal_forecast(
        frame("payments", rows), TEST_WEEK
    ).collect():
        assert (
            row.forecast_volume == pytest.approx(seasonal_amount(row.day), rel=0.3)
            and row.actual_volume == 0
        )


def test_volume_spike_does_not_affect_other_provider_forecasts(frame):
    timestamps = [
        midnight(TEST_WEEK) - timedelta(days=age, hours=-9) for age in range(1, 57)
    ]
    rows = [paid("PIXOUT", ts, 100) for ts in timestamps if ts.weekday() < 5]
    rows += [
        (None, 2, "PAID", "PIXOUT", "bursting", 100, timestamps[0], timestamps[0])
    ] * 2000
    result = (
        forecasts.withdrawal_forecast(frame("payments", rows), TEST_WEEK)
        .where("provider = 'bank'")
        .orderBy("day")
    )
    assert [row.forecast_volume for row in result.collect()] == pytest.approx(
        [100] * 5 + [0] * 2, abs=10
    )


def test_forecast_trains_on_short_history_including_oldest_day(frame):
    rows = [(None, 1, "PAID", "PIXOUT", "early", 50, None, "2024-01-19 12:00")]
    rows += [paid("PIXOUT", f"2024-01-{day} 12:00", 1) for day in (20, 21)] * 300
    result = forecasts.withdrawal_forecast(frame("payments", rows), TEST_WEEK)
    early_mean, bank_mean = np.average(
        [[0, 0, 50], [300, 300, 0]], axis=1, weights=0.5 ** (np.arange(1, 4) / 28)
    )
    assert_rows_equal(
        result.groupBy("provider").avg("forecast_volume"),
        [("early", early_mean), ("bank", bank_mean)],
    )


def test_runway_for_funded_overdrawn_idle_and_missing_balance_accounts(frame):
    timestamps = [CLOCK.hours_ago(24 * age) for age in range(70)]
    rows = [
        (None, 1, "PAID", "PIXOUT", account, 10, None, ts)
        for ts in timestamps
        for account in ("a", "b", "d")
    ]
    snapshots = [
        (1, "a", 150, timestamps[1]),
        (2, "a", None, timestamps[0]),
        (3, "b", 9, timestamps[0]),
        (4, "b", -20, timestamps[0]),
        (5, "c", 5, timestamps[9]),
    ]
    runways = forecasts.bank_runway(
        frame("bank_balances", snapshots), frame("payments", rows), CLOCK, list("abcd")
    )
    expected = [
        ("a", 150, 310, 300, 15, 150),
        ("b", -20, 310, 300, 0, 320),
        ("c", 5, 0, 0, None, 0),
        ("d", None, 310, 300, None, None),
    ]
    assert_rows_equal(runways, expected)


def test_runway_forecast_is_close_to_trailing_30_day_volume(spark):
    for account in get_named_queries()["bank_runway"](
        spark, sample_data_dir("sf0.01")
    ).collect():
        assert account.forecast_30d == pytest.approx(
            float(account.withdrawn_30d), rel=0.5
        )


def test_forecasts_ignore_single_outlier_but_track_level_shift(frame):
    amount_fns = {
        "freak": lambda age: 10**6 if age == 9 else 100,
        "risen": lambda age: 1000 if age < 15 else 100,
    }
    history = [
        (name, fn(age), CLOCK.hours_ago(24 * age + 1))
        for age in range(70)
        for name, fn in amount_fns.items()
    ]
    payments = frame(
        "payments",
        [
            (None, 1, "PAID", "PIXOUT", name, amount, None, ts)
            for name, amount, ts in history
        ],
    )
    runways = forecasts.bank_runway(
        frame("bank_balances", []), payments, CLOCK, list(amount_fns)
    )
    forecast_30d = dict(runways.select("account", "forecast_30d").collect())
    assert (
        forecast_30d["freak"] == pytest.approx(3000, rel=0.1)
        and 16_500 < forecast_30d["risen"] <= 30_000
    )
    forecast_7d = forecasts.withdrawal_forecast(payments, CLOCK.today)
    daily_means = dict(forecast_7d.groupBy("provider").avg("forecast_volume").collect())
    assert (
        daily_means["freak"] == pytest.approx(100, rel=0.1)
        and daily_means["risen"] > 400
    )


def test_runway_forecast_does_not_cap_day_with_many_withdrawals(frame):
    rows = [
        paid("PIXOUT", CLOCK.hours_ago(24 * age + 1), 10)
        for age in [*range(30), *[14] * 300]
    ]
    (runway,) = forecasts.bank_runway(
        frame("bank_balances", []), frame("payments", rows), CLOCK, ["bank"]
    ).collect()
    assert runway.forecast_30d == pytest.approx(3300, rel=0.05)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_model_outperforms_recency_baseline(spark, scale):
    def roc_auc(scores):
        ranks = scores.rank()[scored.is_churned]
        return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))

    scored = as_pandas(
        get_named_queries()["merchant_churn_model"](spark, sample_data_dir(scale))
    )
    assert roc_auc(scored.churn_probability) > max(
        0.75, 1 - roc_auc(scored.last_paid_at)
    )
    assert (
        (scored.churn_probability - scored.is_churned) ** 2
    ).mean() <= 0.8 * scored.is_churned.var(ddof=0)


def test_churn_model_ignores_future_data_and_handles_missing_history(
    frame, awkward_payments
):
    cutoff = midnight(TEST_WEEK)
    full_scores, pre_cutoff_scores = (
        dict(
            churn.merchant_churn(df, cutoff)
            .select("merchant_id", "churn_probability")
            .collect()
        )
        for df in (
            awkward_payments,
            awkward_payments.where(F.col("created_at") < cutoff),
        )
    )
    assert full_scores and full_scores == pytest.approx(pre_cutoff_scores, abs=1e-6)
    offsets = {1: [-720], 2: [-721, 0], 3: [-1, 0], 4: [-2, 168]}
    rows = [
        paid("PIX", cutoff + timedelta(hours=hour), 1, id_)
        for id_, hours in offsets.items()
        for hour in hours
    ]
    expected = [
        (id_, 1, cutoff + timedelta(hours=offsets[id_][0]), id_ != 3, (30 / 31) ** 7)
        for id_ in (1, 3, 4)
    ]
    assert_rows_equal(churn.merchant_churn(frame("payments", rows), cutoff), expected)


def test_backdated_fee_does_not_bias_forecast(frame):
    rows = [paid("FEE", f"2023-12-{day:02d} 12:00", 5) for day in range(1, 18)] * 4 + [
        paid("FEE", "0001-01-01", 5, 2)
    ]
    regular, backdated = sorted(
        forecasts.fee_month_end_forecast(
            frame("payments", rows), MID_DECEMBER
        ).collect()
    )
    assert regular.forecast_fees == pytest.approx(31 * 20, rel=0.05) and backdated == (
        2,
        0,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("forecast", "day", "time", "unknown_from"),
    [
        (forecasts.withdrawal_forecast, TEST_WEEK, "finalized_at", TEST_WEEK),
        (
            forecasts.fee_month_end_forecast,
            date(2024, 1, 17),
            "created_at",
            date(2024, 1, 18),
        ),
    ],
)
def test_forecasts_are_finite_and_ignore_future_data(
    awkward_payments, forecast, day, time, unknown_from
):
    pre_cutoff_df = awkward_payments.where(F.col(time) < midnight(unknown_from))
    expected = collect_rows(
        forecast(pre_cutoff_df, day).drop("actual_volume", "actual_fees")
    )
    assert expected and np.isfinite([row[-1] for row in expected]).all()
    assert_rows_equal(
        forecast(awkward_payments, day).drop("actual_volume", "actual_fees"), expected
    )


def test_segments_have_low_inertia_and_match_nearest_centroid(payments):
    merchants = as_pandas(segments.merchant_segments(payments))
    features = merchants[segments.FEATURES]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(merchants.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(distances.argmin(axis=1) == merchants.segment) > 0.97
    assert (
        distances[np.arange(len(scaled)), merchants.segment].sum()
        < 0.6 * (scaled.to_numpy() ** 2).sum()
    )


def test_segment_features_match_sql_on_edge_cases(awkward_payments, awkward_folder):
    features_sql = """
        SELECT merchant_id, ln(count(*)), avg(ln(1 + abs(amount::DOUBLE))),
               count(*) FILTER (method = 'PIXOUT') / count(*),
               avg((hour(local) >= 18 OR hour(local) < 6)::INT), avg((isodow(local) >= 6)::INT)
        FROM (SELECT *, timezone('America/Sao_Paulo', created_at) AS local FROM payments)
        WHERE status = 'PAID' AND merchant_id IS NOT NULL AND amount IS NOT NULL AND local IS NOT NULL
        GROUP BY ALL
    """
    merchants = segments.merchant_segments(awkward_payments)
    assert_rows_equal(
        merchants.drop("segment"), collect_rows(run_sql(features_sql, awkward_folder))
    )


def test_burst_of_small_withdrawals_ranks_above_routine_large_withdrawals(frame):
    rng = random.Random(1)
    start = utc("2024-01-01 15:00")
    rows = []
    for merchant_id, base_amount in enumerate([100, 300, 100_000]):
        for ts in (start + timedelta(days=day) for day in range(40)):
            rows.append(paid("PIX", ts - timedelta(hours=2), base_amount, merchant_id))
            rows.append(
                paid(
                    "PIXOUT",
                    ts,
                    round(base_amount * rng.uniform(0.5, 1.5)),
                    merchant_id,
                )
            )
    burst_start = utc("2024-02-20 06:00")
    rows += [
        paid("PIXOUT", burst_start + timedelta(minutes=minute), 12, merchant_id=0)
        for minute in range(10)
    ]

    first, second = collect_rows(
        anomalies.withdrawal_anomalies(frame("payments", rows)).orderBy("review_rank")
    )[:2]
    assert first[:5] == (0, burst_start, 10, 120, 0)
    assert first[-3] > 3 * second[-3]


def test_edge_case_withdrawal_hours_get_finite_scores_and_unique_ranks(
    awkward_payments,
):
    scored = as_pandas(anomalies.withdrawal_anomalies(awkward_payments)).sort_values(
        "review_rank"
    )
    withdrawals = awkward_payments.where("status = 'PAID' AND method = 'PIXOUT'")
    assert (
        scored.txn_count.sum()
        == withdrawals.dropna(subset=["merchant_id", "finalized_at"]).count()
    )
    assert list(scored.review_rank) == list(range(1, len(scored) + 1))
    assert (
        np.isfinite(scored.anomaly_score).all()
        and scored.anomaly_score.is_monotonic_decreasing
    )


def test_reason_matching_tolerates_typos_ticket_numbers_and_notes(frame):
    # Synthetic descriptions with deliberate typos.
    variants = {
        "reserve hold": ["reserve hold"] * 9
        + ["resrve hold"] * 2
        + ["RESERVE HOLD, ticket 7", "undo reserve hold"],
        "reserve release": ["Reserve release (#12)"] * 4
        + ["see the note. " * 400 + "reserve release"],
        "correcao de saldo": [
            "correção de saldo",
            "Correcao de saldo ",
            "corrção de saldo\nagain",
        ],
        "hold": ["hold", "Hold!"],
        reasons.OTHER_REASON: ["birthday cake", "x"],
        reasons.NO_DESCRIPTION_REASON: [None, "", "4711"],
    }
    amounts = [-3, None] + [5] * 99
    rows = [
        (None, 1, text, amount)
        for texts in variants.values()
        for text, amount in zip(texts, amounts)
    ]
    groups = reasons.adjustment_reason_groups(frame("adjustments", rows)).drop(
        "wording_count"
    )
    expected = [
        (reason, len(texts), 5 * len(texts) - 10, 3, 5 * len(texts) - 13)
        for reason, texts in variants.items()
    ]
    assert_rows_equal(groups, expected)


def test_rare_reason_is_found_in_large_input_after_first_pass(spark):
    description = "CASE WHEN id < 1500 THEN 'court order' WHEN id = 1500 THEN 'cuort order' ELSE 'reserve hold' END"
    adjustments = spark.range(1_000_000).selectExpr(
        f"{description} AS description", "1.00 AS amount"
    )
    groups = reasons.adjustment_reason_groups(
        adjustments, min_overlap=0.6, phrases_per_pass=1
    )
    assert_rows_equal(
        groups.select("reason", "entry_count"),
        [("court order", 1501), ("reserve hold", 998_499)],
    )


def test_long_repeated_notes_are_not_compared_pairwise(spark, frame):
    # Synthetic notes sampled from a small shared vocabulary.
    words = "amount approved bank batch checked closed confirmed desk differs evening merchant missing receipt".split()
    notes = [
        " ".join(note) for note in np.random.default_rng(0).choice(words, (3000, 40))
    ]
    rows = [
        (None, 1, f"{reason}: {note}", 1)
        for reason in ("fee waiver", "court order")
        for note in notes
    ]
    rows += [(None, 1, reason, 1) for reason in ("fee waiver", "court order")] * 2
    with cancelled_after(spark, seconds=90):
        groups = reasons.adjustment_reason_groups(frame("adjustments", rows * 2))
        counts = groups.select("reason", "wording_count", "entry_count")
        assert_rows_equal(
            counts, [("court order", 3001, 6004), ("fee waiver", 3001, 6004)]
        )


def test_phrase_merges_into_more_frequent_subphrase_even_when_both_are_rare(
    frame, monkeypatch
):
    monkeypatch.setattr(reasons, "_LEADING_PHRASES", 1)
    texts = ["reserve hold"] * 9 + ["court order"] * 3 + ["undo court order"] * 2
    groups = reasons.adjustment_reason_groups(
        frame("adjustments", [(None, 1, text, 1) for text in texts])
    )
    assert_rows_equal(
        groups.select("reason", "entry_count"),
        [("court order", 5), ("reserve hold", 9)],
    )


def test_reason_groups_account_for_every_adjustment(spark):
    adjustments = read_table(spark, sample_data_dir("sf0.01"), "adjustments")
    groups = as_pandas(reasons.adjustment_reason_groups(adjustments)).set_index(
        "reason"
    )
    totals = adjustments.agg(F.count("*"), F.sum("amount")).first()
    assert (groups.entry_count.sum(), groups.total_amount.sum()) == totals
    assert (
        len(groups) < 20
        and groups.entry_count.get(reasons.OTHER_REASON, 0)
        < 0.01 * groups.entry_count.sum()
    )

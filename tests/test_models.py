"""Tests that the models beat simple baselines on held-out data and handle edge-case datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import derive_data_folder, run_sql, write_data_folder
from tillroll import crosscheck
from tillroll.models import jobs

CUTOFF = "2024-07-01"


def table(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(pdf.columns[:2]), ignore_index=True)


def query_sales(data_dir, sql) -> pd.DataFrame:
    return run_sql(
        data_dir, crosscheck.expand_sql_dependencies(f"-- uses: sales\n{sql}")
    ).to_pandas()


def write_snapshot_before(cutoff_date, data_dir, output_dir):
    """Write a copy of the dataset with only the clean orders placed before `cutoff_date`."""
    orders_sql = f"""-- uses: clean_orders
        SELECT * REPLACE (order_date::VARCHAR AS order_date) FROM clean_orders
        WHERE order_date < DATE '{cutoff_date}'"""
    return derive_data_folder(
        data_dir, output_dir, raw_orders=crosscheck.expand_sql_dependencies(orders_sql)
    )


def get_customer_spend(data_dir) -> pd.DataFrame:
    in_holdout = f"order_date BETWEEN '{CUTOFF}' AND '2024-12-31'"
    return query_sales(
        data_dir,
        f"""SELECT customer_id, count(*) FILTER ({in_holdout}) = 0 AS churned,
            sum(cents) FILTER (order_date < '{CUTOFF}') / 100 AS past_spend,
            coalesce(sum(cents) FILTER ({in_holdout}), 0) / 100 AS actual_spend
        FROM sales GROUP BY customer_id HAVING min(order_date) < '{CUTOFF}' ORDER BY customer_id""",
    ).sort_values("customer_id", ignore_index=True)


def get_products_by_customer(data_dir, condition) -> dict[str, set[str]]:
    sql = f"SELECT customer_id, product_id FROM sales WHERE state IS NOT NULL AND {condition}"
    return (
        query_sales(data_dir, sql).groupby("customer_id").product_id.agg(set).to_dict()
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Dataset where buyers with identical histories diverge through extreme outlier orders."""
    orders = [("A", 1, "2023-05-05"), ("B", 1, "2023-05-05")]
    orders += [("A", 2**31 - 1, f"2024-0{month}-01") for month in (3, 8)]
    orders += [("C", 1, f"2024-09-{day}") for day in range(10, 30)]
    return write_data_folder(
        tmp_path_factory.mktemp("lopsided"),
        raw_customers=[
            (customer, "Al", "Reno", "NV", "2020-01-01") for customer in "ABC"
        ],
        raw_products=[("P", "Amp", "Toys", 5.0)],
        raw_orders=[
            (customer + day, customer, "P", quantity, 0.0, day)
            for customer, quantity, day in orders
        ],
    )


@pytest.fixture(params=["odd_dir", "lopsided_dir", "empty_dir"])
def tiny_dir(request):
    return request.getfixturevalue(request.param)


class TestChurn:
    def test_matches_recency_baseline_auc_and_is_calibrated(
        self, spark, sample_dir, tmp_path
    ):
        risks = table(jobs.predict_customer_churn(spark, sample_dir))
        recency = query_sales(
            sample_dir,
            f"""SELECT customer_id, DATE '{CUTOFF}' - max(order_date) AS days FROM sales
            WHERE order_date < '{CUTOFF}' GROUP BY customer_id""",
        ).sort_values("customer_id", ignore_index=True)
        assert risks.churned.equals(get_customer_spend(sample_dir).churned)
        baseline_auc = compute_roc_auc(recency.days, risks.churned)
        assert (
            compute_roc_auc(risks.churn_probability, risks.churned)
            >= baseline_auc - 0.02
        )
        assert (
            (risks.churn_probability - risks.churned) ** 2
        ).mean() < risks.churned.var(ddof=0)

        snapshot_risks_df = jobs.predict_customer_churn(
            spark, write_snapshot_before(CUTOFF, sample_dir, tmp_path)
        )
        assert table(snapshot_risks_df).churn_probability.equals(
            risks.churn_probability
        )

    def test_handles_edge_cases(self, spark, tiny_dir):
        risks = table(jobs.predict_customer_churn(spark, tiny_dir))
        assert risks.churned.tolist() == get_customer_spend(tiny_dir).churned.tolist()
        assert risks.churn_probability.between(0, 1).all()


class TestSpend:
    def test_ranks_better_than_past_spend_and_total_is_within_2x(
        self, spark, sample_dir, tmp_path
    ):
        spend = table(jobs.predict_customer_spend(spark, sample_dir))
        rank_correlation = spend.drop(columns="customer_id").rank().corr().actual_spend
        assert rank_correlation.predicted_spend >= rank_correlation.past_spend + 0.1
        assert 0.5 < spend.predicted_spend.sum() / spend.actual_spend.sum() < 2

        snapshot_spend_df = jobs.predict_customer_spend(
            spark, write_snapshot_before(CUTOFF, sample_dir, tmp_path)
        )
        assert table(snapshot_spend_df).predicted_spend.equals(spend.predicted_spend)

    def test_handles_edge_cases(self, spark, tiny_dir):
        spend = table(jobs.predict_customer_spend(spark, tiny_dir))
        expected = get_customer_spend(tiny_dir)
        for column in ("customer_id", "past_spend", "actual_spend"):
            assert spend[column].tolist() == expected[column].tolist()
        assert (np.isfinite(spend.predicted_spend) & (spend.predicted_spend >= 0)).all()


class TestForecast:
    def test_beats_previous_quarter_mean_baseline(self, spark, sample_dir, tmp_path):
        forecast = table(jobs.forecast_daily_revenue(spark, sample_dir))
        baseline = query_sales(
            sample_dir,
            "SELECT sum(revenue) / 92 FROM sales WHERE year_month BETWEEN '2024-07' AND '2024-09'",
        ).iat[0, 0]
        error = (forecast.forecast_revenue - forecast.actual_revenue).abs().sum()
        assert error < (baseline - forecast.actual_revenue).abs().sum()

        snapshot_dir = write_snapshot_before("2024-10-01", sample_dir, tmp_path)
        snapshot_forecast = table(jobs.forecast_daily_revenue(spark, snapshot_dir))
        assert snapshot_forecast.forecast_revenue.equals(forecast.forecast_revenue)

    def test_learns_seasonality_from_earlier_years_and_ignores_outlier_day(
        self, spark, tmp_path
    ):
        def forecast_december_mean(name, quantity_fn):
            days = pd.date_range("2020-10-01", "2024-09-30").strftime("%Y-%m-%d")
            orders = [
                (day, "C", "P", quantity_fn(day) + i % 5, 0.0, day)
                for i, day in enumerate(days)
            ]
            products = [("P", "Amp", "Toys", 10.0)]
            data_dir = write_data_folder(
                tmp_path / name, raw_products=products, raw_orders=orders
            )
            return (
                table(jobs.forecast_daily_revenue(spark, data_dir))
                .forecast_revenue[61:]
                .mean()
            )

        baseline = forecast_december_mean("steady", lambda day: 8)
        assert baseline == pytest.approx(100, abs=1)
        assert (
            forecast_december_mean("old", lambda day: 11 if day[:7] == "2021-12" else 8)
            > baseline + 1
        )
        with_outlier = forecast_december_mean(
            "freak", lambda day: 10**6 if day == "2023-12-05" else 8
        )
        assert with_outlier == pytest.approx(baseline, abs=1)

    def test_handles_edge_cases(self, spark, tiny_dir):
        forecast = table(jobs.forecast_daily_revenue(spark, tiny_dir))
        sales = query_sales(
            tiny_dir, "SELECT revenue FROM sales WHERE year_month >= '2024-10'"
        )
        assert len(forecast) == 92 and forecast.actual_revenue.sum() == pytest.approx(
            sales.revenue.sum()
        )
        assert (
            np.isfinite(forecast.forecast_revenue) & (forecast.forecast_revenue >= 0)
        ).all()


class TestSegments:
    def test_inertia_is_lower_than_spend_quintile_baseline(
        self, spark, configure, sample_dir
    ):
        buyers = table(jobs.customer_segments(spark, sample_dir))
        features = np.log1p(buyers[["recency_days", "order_count", "total_spend"]])
        features = (features - features.mean()) / features.std(ddof=0)

        def compute_inertia(labels) -> float:
            return (
                ((features - features.groupby(labels).transform("mean")) ** 2)
                .sum()
                .sum()
            )

        quintiles = (buyers.total_spend.rank(method="first") - 1) * 5 // len(buyers)
        assert compute_inertia(buyers.segment) <= 0.8 * compute_inertia(quintiles)
        centroids = features.groupby(buyers.segment).mean()
        distances = np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert (
            centroids.index[distances.argmin(axis=1)] == buyers.segment
        ).mean() >= 0.95
        mean_spend = buyers.groupby("segment").total_spend.mean()
        assert (
            mean_spend.index.tolist() == [1, 2, 3, 4, 5]
            and mean_spend.is_monotonic_increasing
        )

        configure({"spark.sql.shuffle.partitions": "3"})
        assert table(jobs.customer_segments(spark, sample_dir)).equals(buyers)

    def test_converges_on_all_buyers_from_small_seed_sample(
        self, spark, monkeypatch, sample_dir
    ):
        monkeypatch.setattr("tillroll.models.segments.SEED_POINTS", 40)
        buyers = table(jobs.customer_segments(spark, sample_dir))
        features = np.log1p(buyers[["recency_days", "order_count", "total_spend"]])
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(buyers.segment).mean()
        distances = np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert (
            centroids.index[distances.argmin(axis=1)] == buyers.segment
        ).mean() >= 0.99

    def test_handles_edge_cases(self, spark, tiny_dir):
        buyers = table(jobs.customer_segments(spark, tiny_dir))
        assert buyers.customer_id.tolist() == sorted(
            get_products_by_customer(tiny_dir, "true")
        )
        assert buyers.segment.between(1, 5).all()


class TestRecommendations:
    @staticmethod
    def checked_offers(spark, data_dir) -> dict[str, list[str]]:
        purchased = get_products_by_customer(data_dir, f"order_date < '{CUTOFF}'")
        catalogue = set().union(*purchased.values())
        recommendations = dict(
            list(table(jobs.recommend_products(spark, data_dir)).groupby("customer_id"))
        )
        assert recommendations.keys() == {
            customer for customer in purchased if catalogue - purchased[customer]
        }
        for customer, rows in recommendations.items():
            candidates = catalogue - purchased[customer]
            assert rows.position.tolist() == list(
                range(1, min(10, len(candidates)) + 1)
            )
            assert rows.product_id.is_unique and set(rows.product_id) <= candidates
            assert np.isfinite(rows.score).all() and rows.score.is_monotonic_decreasing
        return {
            customer: rows.product_id.tolist()
            for customer, rows in recommendations.items()
        }

    def test_hit_rate_beats_popularity_baseline(self, spark, sample_dir, tmp_path):
        recommendations = self.checked_offers(spark, sample_dir)
        purchased = get_products_by_customer(sample_dir, f"order_date < '{CUTOFF}'")
        held_out = get_products_by_customer(sample_dir, f"order_date >= '{CUTOFF}'")
        buyer_counts = pd.Series(
            [product for products in purchased.values() for product in products]
        ).value_counts()
        popular = sorted(
            buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
        )
        best_sellers = {
            customer: [product for product in popular if product not in products][:10]
            for customer, products in purchased.items()
        }

        def count_hits(suggested) -> int:
            return sum(
                not held_out.get(customer, set()).isdisjoint(suggested[customer])
                for customer in suggested
            )

        assert count_hits(recommendations) > count_hits(best_sellers)
        snapshot_dir = write_snapshot_before(CUTOFF, sample_dir, tmp_path)
        assert self.checked_offers(spark, snapshot_dir) == recommendations

    def test_learns_co_purchase_from_long_histories_and_large_baskets(
        self, spark, tmp_path
    ):
        days = pd.date_range("2023-01-01", periods=250).strftime("%Y-%m-%d")
        # A and B buy the same 2,500 products in baskets of ten, but share only the pair (Y, Z).
        purchases = [("A", f"P{i}", days[i // 10]) for i in range(2_500)]
        purchases += [("B", f"P{i}", days[i % 250]) for i in range(2_500)]
        purchases += [
            (customer, product, days[7])
            for customer, product in ("AY", "AZ", "BY", "BZ", "CY")
        ]
        data_dir = write_data_folder(
            tmp_path,
            raw_customers=[
                (customer, "Al", "Reno", "NV", "2020-01-01") for customer in "ABC"
            ],
            raw_products={(product, "Amp", "Toys", 5.0) for _, product, _ in purchases},
            raw_orders=[
                (customer + product, customer, product, 1, 0.0, day)
                for customer, product, day in purchases
            ],
        )
        assert self.checked_offers(spark, data_dir)["C"][0] == "Z"

    def test_handles_edge_cases(self, spark, tiny_dir):
        self.checked_offers(spark, tiny_dir)


class TestCategories:
    def test_beats_majority_class_baseline_on_held_out_products(
        self, spark, sample_dir, tmp_path
    ):
        products = table(jobs.predict_missing_category(spark, sample_dir))
        held_out = products[products.is_held_out]
        assert 0.1 <= len(held_out) / products.is_labelled.sum() <= 0.3
        accuracy = (held_out.predicted_category == held_out.category).mean()
        assert accuracy >= held_out.category.value_counts(normalize=True).max() + 0.3

        mask_expr = f"IF(product_id IN {tuple(held_out.product_id)}, 'Hidden', category) AS category"
        masked_sql = crosscheck.expand_sql_dependencies(
            f"-- uses: clean_products\nSELECT * REPLACE ({mask_expr}) FROM clean_products"
        )
        masked_dir = derive_data_folder(sample_dir, tmp_path, raw_products=masked_sql)
        masked_products = table(jobs.predict_missing_category(spark, masked_dir))
        assert masked_products.predicted_category.equals(products.predicted_category)

    def test_handles_edge_cases(self, spark, tiny_dir):
        products = table(jobs.predict_missing_category(spark, tiny_dir))
        assert len(products) == len(
            run_sql(tiny_dir, crosscheck.statement("clean_products"))
        )
        assert products.is_labelled.tolist() == [
            bool(category) for category in products.category
        ]
        training_labels = products[
            products.is_labelled & ~products.is_held_out
        ].category
        assert set(products.predicted_category) <= (set(training_labels) or {None})

"""Test model accuracy on held-out data and behaviour with little or no training data."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import collect_list, expr, sort_array

from tests.rows import film, make_df, read_rows, sorted_tuples
from titlekit.plans.models import box_office, genres, recommendations, segments
from titlekit.schemas import FILM_CATALOG
from titlekit.sources.tables import film_catalog


def join_film_catalog(result_df, data_dir):
    return result_df.toPandas().merge(
        pd.DataFrame(read_rows(data_dir, "film_catalog")), on="id"
    )


def names(text):
    return set((text or "").split("|")) - {""}


@pytest.mark.parametrize(
    ("tables", "most"), [("small_tables", 0.9), ("large_tables", 0.72)]
)
def test_revenue_model_outperforms_mean_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    predictions_df, metrics = box_office.estimate_revenue(film_catalog(spark, data_dir))
    films_pdf = join_film_catalog(predictions_df, data_dir)
    assert np.isfinite(np.log(films_pdf.predicted_revenue_musd)).all()

    train_pdf = films_pdf[films_pdf.subset == "train"]
    test_pdf = films_pdf[films_pdf.subset == "test"]
    assert set(test_pdf.id) == set(
        films_pdf[(films_pdf.id % 5 == 0) & (films_pdf.revenue_musd > 0)].id
    )
    rmse = math.sqrt(
        (np.log(test_pdf.predicted_revenue_musd / test_pdf.revenue_musd) ** 2).mean()
    )
    baseline_rmse = math.sqrt(
        (
            (np.log(test_pdf.revenue_musd) - np.log(train_pdf.revenue_musd).mean()) ** 2
        ).mean()
    )
    assert metrics == pytest.approx({"error": rmse, "baseline_error": baseline_rmse})
    assert rmse <= most * baseline_rmse


def test_profit_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, large_tables
):
    probabilities_df = box_office.estimate_profit_chance(
        film_catalog(spark, large_tables)
    ).where("subset = 'test'")
    test_pdf = probabilities_df.toPandas()
    positive_scores, negative_scores = (
        test_pdf.profit_probability[test_pdf.profitable == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.58
    assert box_office.area_under_roc(
        probabilities_df, "profitable", "profit_probability"
    ) == pytest.approx(auc)
    assert test_pdf.profit_probability.mean() == pytest.approx(
        test_pdf.profitable.mean(), abs=0.06
    )


@pytest.mark.parametrize(
    "model",
    [
        lambda catalog_df: box_office.estimate_revenue(catalog_df)[0],
        box_office.estimate_profit_chance,
    ],
)
def test_held_out_revenue_does_not_leak_into_predictions(spark, tiny_tables, model):
    catalog_df = film_catalog(spark, tiny_tables)
    perturbed_df = catalog_df.withColumn(
        "revenue_musd", expr("revenue_musd * if(id % 5 = 0, 1000, 1)")
    )
    before, after = (
        [row[-1] for row in sorted_tuples(model(df))]
        for df in (catalog_df, perturbed_df)
    )
    assert before == pytest.approx(after)


def test_box_office_models_recover_synthetic_signal_despite_outliers(spark):
    def make_synthetic_film(film_id):
        genre, multiplier = ("It's a hit", 4) if film_id % 2 else ("Flop", 0.25)
        return film(
            film_id,
            genres=f"{genre}||{genre}",
            budget_musd=float(film_id),
            revenue_musd=multiplier * film_id,
        )

    outliers = [
        film(-1, budget_musd=1e-9),
        film(-2, budget_musd=1e9, revenue_musd=-1.0, runtime=-5, vote_count=-1),
    ]
    catalog_df = make_df(
        spark, FILM_CATALOG, [*map(make_synthetic_film, range(1, 200)), *outliers]
    )
    predictions_df, metrics = box_office.estimate_revenue(catalog_df)
    assert metrics["error"] < 0.05 * metrics["baseline_error"]
    assert all(0 < row[-1] < math.inf for row in sorted_tuples(predictions_df))

    probabilities_df = box_office.estimate_profit_chance(catalog_df).where(
        "subset = 'test'"
    )
    assert (
        box_office.area_under_roc(probabilities_df, "profitable", "profit_probability")
        == 1
    )


def test_box_office_models_use_every_genre_at_high_cardinality(spark):
    def make_synthetic_film(film_id):
        genre, budget = film_id % 601, 1.0 + film_id % 13
        return film(
            film_id,
            genres=f"Genre {genre}",
            budget_musd=budget,
            revenue_musd=budget * [0.1, 8][genre % 2],
        )

    catalog_df = make_df(spark, FILM_CATALOG, map(make_synthetic_film, range(6010)))
    assert box_office.estimate_revenue(catalog_df)[1]["error"] < 0.05
    probabilities_df = box_office.estimate_profit_chance(catalog_df).where(
        "subset = 'test'"
    )
    assert (
        box_office.area_under_roc(probabilities_df, "profitable", "profit_probability")
        == 1
    )


def test_auc_treats_only_identical_scores_as_ties(spark):
    scores_df = make_df(
        spark,
        "won boolean, score double",
        [(False, 0.5), (True, 0.5 + 1e-12), (False, 0.5 + 1e-12)],
    )
    assert box_office.area_under_roc(scores_df, "won", "score") == 0.75


@pytest.mark.parametrize("revenue", [None, 3.0])
def test_box_office_models_predict_with_zero_or_one_training_row(spark, revenue):
    rows = [
        film(1, budget_musd=2.0, revenue_musd=revenue),
        film(2, budget_musd=1e-6, runtime=-5),
        film(3),
    ]
    catalog_df = make_df(spark, FILM_CATALOG, rows)
    predictions_df = box_office.estimate_revenue(catalog_df)[0]
    probabilities_df = box_office.estimate_profit_chance(catalog_df)
    assert [0 < row[-1] < math.inf for row in sorted_tuples(predictions_df)] == [
        True,
        True,
    ]
    assert [0 <= row[-1] <= 1 for row in sorted_tuples(probabilities_df)] == [
        True,
        True,
    ]


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_genre_model_outperforms_most_frequent_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_df, metrics = genres.suggest_genres(film_catalog(spark, data_dir))
    films_pdf = join_film_catalog(predictions_df, data_dir)
    train_genre_counts = Counter(
        name
        for text in films_pdf[films_pdf.subset == "train"].genres
        for name in names(text)
    )
    assert set(films_pdf.predicted_genre) <= set(train_genre_counts)

    test_pdf = films_pdf[films_pdf.subset == "test"]
    hit_rate = np.mean(
        [
            prediction in names(text)
            for prediction, text in zip(test_pdf.predicted_genre, test_pdf.genres)
        ]
    )
    baseline_hit_rate = np.mean(
        [
            train_genre_counts.most_common(1)[0][0] in names(text)
            for text in test_pdf.genres
        ]
    )
    assert metrics == pytest.approx(
        {"hit_share": hit_rate, "baseline_hit_share": baseline_hit_rate}
    )
    assert hit_rate >= baseline_hit_rate + 0.15


def test_genre_model_uses_full_overview_and_is_case_insensitive(spark):
    rows = [
        film(1, genres="Space", overview="Rockets and stars"),
        film(2, genres="Farm", overview="Cows and hay"),
        film(3, genres="Farm", overview="Hay and pigs"),
        film(4, genres="|", overview=". " * 20_000 + "ROCKETS"),
        film(5, genres="Never trained", overview=" "),
        film(6, genres="Farm"),
    ]
    predictions_df, _ = genres.suggest_genres(make_df(spark, FILM_CATALOG, rows))
    assert sorted_tuples(predictions_df.where("id > 3")) == [
        (4, "unlabelled", "Space"),
        (5, "test", "Farm"),
    ]


def test_predicted_genre_is_null_without_training_data(spark):
    predictions_df, _ = genres.suggest_genres(
        make_df(spark, FILM_CATALOG, [film(5, genres="A", overview="Text")])
    )
    assert sorted_tuples(predictions_df) == [(5, "test", None)]


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_segmentation_converges_to_compact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments_df, summaries = segments.segment_films(film_catalog(spark, data_dir))
    films_pdf = join_film_catalog(assignments_df, data_dir)
    points = np.column_stack(
        [
            np.log(films_pdf[["budget_musd", "revenue_musd", "popularity"]]),
            films_pdf.vote_average,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [
            points[films_pdf.segment == segment_id].mean(axis=0)
            for segment_id in range(8)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert [segment.size for segment in summaries] == list(
        np.bincount(films_pdf.segment)
    )
    assert (
        squared_distances[np.arange(len(films_pdf)), films_pdf.segment].sum()
        <= 0.45 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == films_pdf.segment).mean() >= 0.95


def test_segmentation_recovers_synthetic_clusters(spark):
    rows = [
        film(
            film_id,
            budget_musd=1000.0 ** (film_id % 3),
            revenue_musd=1.0,
            popularity=2.0,
            vote_average=film_id % 3,
        )
        for film_id in range(30)
    ]
    assignments_df, _ = segments.segment_films(
        make_df(spark, FILM_CATALOG, [*rows, film(30)]), segments=3
    )
    clusters_df = assignments_df.groupBy("segment").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    assert sorted_tuples(clusters_df, "ids") == [
        (list(range(first_id, 30, 3)),) for first_id in range(3)
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_films_with_identical_features_share_a_segment(spark, count):
    features = {
        "budget_musd": 1.0,
        "revenue_musd": 2.0,
        "popularity": 3.0,
        "vote_average": 4.0,
    }
    rows = [film(film_id, **features) for film_id in range(count)]
    assignments_df, _ = segments.segment_films(
        make_df(spark, FILM_CATALOG, [*rows, film(9, budget_musd=-1.0)])
    )
    assert sorted_tuples(assignments_df) == [(film_id, 0) for film_id in range(count)]


def test_recommends_same_franchise_films_without_franchise_feature(spark, small_tables):
    result_pdf = recommendations.similar_film_recommendations(
        spark, small_tables
    ).toPandas()
    franchise_by_id = (
        pd.DataFrame(read_rows(small_tables, "film_catalog"))
        .set_index("id")
        .belongs_to_collection
    )
    assert result_pdf.groupby("id").recommended_id.nunique().to_dict() == dict.fromkeys(
        franchise_by_id.index, 10
    )
    assert (result_pdf.id != result_pdf.recommended_id).all()

    multi_film_franchises = franchise_by_id.dropna()[
        franchise_by_id.dropna().duplicated(keep=False)
    ]
    is_same_franchise = result_pdf.id.map(
        multi_film_franchises
    ) == result_pdf.recommended_id.map(multi_film_franchises)
    assert result_pdf[is_same_franchise].id.nunique() >= len(multi_film_franchises) / 2


def test_recommendations_fall_back_to_popularity_without_features(spark):
    catalog_df = make_df(
        spark,
        FILM_CATALOG,
        [film(film_id, popularity=float(film_id)) for film_id in range(3)],
    )
    result_df = recommendations.recommend(catalog_df, size=1)
    assert sorted_tuples(result_df, "id", "recommended_id", "similarity") == [
        (0, 2, 0.0),
        (1, 2, 0.0),
        (2, 1, 0.0),
    ]


def test_many_shared_features_outweigh_one_rare_actor(spark):
    common_cast = "|".join(f"Actor {i}" for i in range(10))
    shared_fields = {"director": "Di", "overview": "A heist on the moon"}
    rows = [
        film(1, cast_names=f"{common_cast}|Rare", genres="Crime", **shared_fields),
        film(
            2,
            cast_names=common_cast,
            genres="Crime|Comedy",
            popularity=0.0,
            **shared_fields,
        ),
        film(3, cast_names="Rare", genres="Crime", popularity=9.0),
        *[
            film(
                film_id,
                cast_names=common_cast,
                overview=f"Plot {film_id}",
                popularity=5.0,
            )
            for film_id in range(10, 30)
        ],
        *[film(film_id, genres="Drama", popularity=1.0) for film_id in range(30, 200)],
    ]
    result_df = recommendations.recommend(make_df(spark, FILM_CATALOG, rows))
    assert sorted_tuples(
        result_df.where("id = 1 AND position = 1"), "recommended_id"
    ) == [(2,)]

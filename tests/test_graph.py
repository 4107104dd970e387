"""Test shortest paths, connected components and PageRank against Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.rows import create_data_dir, film, make_df, sorted_tuples
from tests.traffic import measure_shuffle_writes
from titlekit.plans.network import reach
from titlekit.schemas import FILM_CATALOG
from titlekit.session import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF


def random_casts():
    """Generate casts with a hub actor, a chain from the hub, a disconnected cycle, an isolated actor and an empty cast."""
    rng = random.Random(4)
    casts = [{f"a{rng.randrange(120)}" for _ in range(2)} for _ in range(60)]
    casts = [cast | {"star"} if i % 3 == 0 else cast for i, cast in enumerate(casts)]
    casts += [{"star", "link0"}, *[{f"link{i}", f"link{i + 1}"} for i in range(7)]]
    casts += [{"t1", "t2"}, {"t2", "t3"}, {"t3", "t1"}, {"loner"}, set()]
    return dict(zip(rng.sample(range(-500, 500), len(casts)), casts))


CASTS = random_casts()
FILM_COUNTS = Counter(actor for cast in CASTS.values() for actor in cast)


def make_catalog_df(spark, casts):
    """Build a catalog DataFrame that lists each cast twice, separated by an empty name."""
    films = [
        film(film_id, cast_names="|".join([*cast, "", *cast]))
        for film_id, cast in casts.items()
    ]
    return make_df(spark, FILM_CATALOG, films)


def reference_distances(source_actors):
    distances, frontier = {}, set(source_actors)
    for distance in range(len(CASTS) + 1):
        distances |= dict.fromkeys(frontier, distance)
        frontier = {
            actor for cast in CASTS.values() if cast & frontier for actor in cast
        } - distances.keys()
    return distances


def test_degrees_of_separation_match_reference(spark, either_join):
    distances_df = reach.compute_degrees_of_separation(
        make_catalog_df(spark, CASTS), "star"
    )
    assert sorted_tuples(distances_df) == sorted(
        (dict.fromkeys(FILM_COUNTS) | reference_distances(["star"])).items()
    )


def test_distances_are_null_for_unknown_source_actor(spark):
    distances_df = reach.compute_degrees_of_separation(
        make_catalog_df(spark, CASTS), "Star"
    )
    assert sorted_tuples(distances_df) == [
        (actor, None) for actor in sorted(FILM_COUNTS)
    ]


def test_bfs_iterations_do_not_reshuffle_edges(tmp_path):
    # Synthetic graph: a chain of six films, plus a large hub component that is unreachable from the chain.
    chain = [reach.FEATURED_ACTOR, *"abcdef"]
    casts = [*pairwise(chain), *[("star", f"extra{i % 100}") for i in range(2000)]]
    films = [
        film(film_id, cast_names="|".join(cast)) for film_id, cast in enumerate(casts)
    ]
    spark_conf = {BROADCAST_ROWS_CONF: "1", HOT_KEY_ROWS_CONF: "500"}
    shuffle_metrics = measure_shuffle_writes(
        "costar_distance",
        create_data_dir(tmp_path, film_catalog=films),
        tmp_path / "log",
        spark_conf,
    )
    assert 0 < shuffle_metrics["Shuffle Records Written"] < 3 * sum(map(len, casts))


def test_connected_components_match_reference(spark, either_join):
    expected = []
    for film_id, cast in sorted(CASTS.items()):
        reachable_actors = reference_distances(cast).keys()
        component = {film_id} | {
            other_id for other_id, actors in CASTS.items() if actors & reachable_actors
        }
        expected.append((film_id, min(component), len(component)))
    assert (
        sorted_tuples(reach.find_connected_films(make_catalog_df(spark, CASTS)))
        == expected
    )


def test_long_chain_forms_single_component(spark):
    chain = {film_id: {f"a{film_id}", f"a{film_id + 1}"} for film_id in range(2000)}
    components_df = reach.find_connected_films(make_catalog_df(spark, chain))
    assert sorted_tuples(components_df) == [(film_id, 0, 2000) for film_id in chain]


def test_pagerank_matches_reference(spark, either_join):
    scores = dict.fromkeys(FILM_COUNTS, 1 / len(FILM_COUNTS))
    for _ in range(7):
        contributions = Counter()
        for cast in filter(None, CASTS.values()):
            contribution = sum(
                scores[actor] / FILM_COUNTS[actor] for actor in cast
            ) / len(cast)
            contributions.update(dict.fromkeys(cast, contribution))
        scores = {
            actor: 0.15 / len(scores) + 0.85 * contributions[actor] for actor in scores
        }

    actual = sorted_tuples(
        reach.compute_actor_pagerank(make_catalog_df(spark, CASTS), steps=7)
    )
    assert actual == [
        (actor, FILM_COUNTS[actor], pytest.approx(scores[actor], rel=1e-12))
        for actor in sorted(scores)
    ]

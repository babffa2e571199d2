import numpy as np

from starling.operators.fair_ratings import fit_effects
from starling.operators.restaurant_search import search, write_documents


def test_effects_solve_the_least_squares_problem(spark, scratch):
    draw = np.random.default_rng(3)
    rows = [(f"b{draw.integers(12) ** 2 // 12}", f"u{draw.integers(25)}", int(draw.integers(1, 6))) for _ in range(200)]
    table = spark.createDataFrame([*rows, ("b0", "u0", None), ("alone", "nobody", 5)], "business_id string, user_id string, stars int")
    rows.append(("alone", "nobody", 5))
    mean, places, authors = fit_effects(table, f"{scratch}/effects")
    names = sorted({r[0] for r in rows}) + sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(names)))
    for k, (place, author, _) in enumerate(rows):
        design[k, names.index(place)] = design[k, names.index(author)] = 1
    stars = np.array([r[2] for r in rows], float)
    want = np.linalg.solve(design.T @ design + 5 * np.eye(len(names)), design.T @ (stars - stars.mean()))
    got = {r[0]: r.effect for r in places.collect() + authors.collect()}
    assert abs(mean - stars.mean()) < 1e-12 and set(got) == set(names)
    assert np.allclose([got[name] for name in names], want, atol=1e-9)


def test_effects_of_no_ratings(spark, scratch):
    empty = spark.createDataFrame([], "business_id string, user_id string, stars int")
    mean, places, authors = fit_effects(empty, f"{scratch}/no-effects")
    assert (mean, places.count(), authors.count()) == (0.0, 0, 0)


def test_search_ranks_by_city_and_breaks_ties_by_id(spark, scratch):
    texts = [("b2", "Pizza here"), ("b1", "pizza HERE"), ("b3", "wine here, pizza"), ("b3", "wine"), ("b4", "here"), ("b5", "  ")]
    write_documents(spark.createDataFrame(texts, "business_id string, text string"), f"{scratch}/documents")
    places = spark.createDataFrame([(f"b{k}", f"Place {k}", "X" if k < 4 else None) for k in range(1, 6)], "business_id string, name string, city string")
    got = search(f"{scratch}/documents", places, ["PIZZA", "wine pizza", "wine pizza", "absent", ""], 2).orderBy("query", "rank").collect()
    assert [(r.query, r.city, r.rank, r.business_id) for r in got] == [
        ("PIZZA", "X", 1, "b1"), ("PIZZA", "X", 2, "b2"), ("wine pizza", "X", 1, "b3"), ("wine pizza", "X", 2, "b1"),
    ]
    assert got[0].score == got[1].score

"""Vector codes and clusters against brute force in plain integers. All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from tapewise.llm import vector_clusters, vector_codes
from tapewise.llm.vectors import LARGEST, whole_vectors
from tests.conftest import sorted_rows

SCHEMA = "vec_id long, embedding array<float>, label int, whole string, row int, apex int, codes string"


def vectors(n, seed=5):
    """Some in tight groups, some far apart, many equal, and rows that can't be used."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(6)]
    rows = [[x + rng.gauss(0, 0.02) for x in rng.choice(centres)] if k % 3 else [rng.gauss(0, 0.12) for _ in range(64)] for k in range(n)]
    rows[n // 2:] = [rows[7]] * (n // 4) + rows[n // 2 + n // 4:]
    odd = [None, [], [None] * 64, [math.nan] + [0.0] * 63, [math.inf] + [0.0] * 63, [0.5] * 63, [0.5] * 65]
    return [(k * 3, v, [0, 1, None][k % 3], "x", 1, 2, "y") for k, v in enumerate([*rows, *odd])]


def whole(rows):
    kept = [r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    return kept, [[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in kept]


def nearest(point, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(point, c)) for c in centres]
    return distances.index(min(distances)), min(distances)


def moved(points, centres):
    of = [nearest(p, centres)[0] for p in points]
    groups = [[p for p, k in zip(points, of) if k == j] for j in range(len(centres))]
    return [[sum(column) // len(g) for column in zip(*g)] if g else c for g, c in zip(groups, centres)]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(vectors(300), SCHEMA).repartition(3).write.parquet(f"{out}/some/embeddings.parquet")
    spark.createDataFrame(vectors(300)[-7:-2], SCHEMA).write.parquet(f"{out}/unusable/embeddings.parquet")
    spark.createDataFrame(vectors(40)[:5], SCHEMA).write.parquet(f"{out}/few/embeddings.parquet")
    return str(out)


@pytest.mark.parametrize("name", ["some", "few"])
def test_codes(spark, folder, name):
    kept, points = whole(vectors(300) if name == "some" else vectors(40)[:5])
    books, errors, codes = [], [0] * len(points), [""] * len(points)
    for part in range(4):
        own = [p[16 * part:16 * part + 16] for p in points]
        book = own[:256]
        for _ in range(4):
            book = moved(own, book)
        books += [x for entry in book for x in entry]
        for k, p in enumerate(own):
            entry, distance = nearest(p, book)
            codes[k] += f"{entry:02x}"
            errors[k] += distance
    by_label = {label: sum(e for r, e in zip(kept, errors) if r[2] == label) for label in (0, 1, None)}
    expected = [{"vec_id": r[0], "code": c, "error": e, "label_error": by_label[r[2]], "codebooks_sha256": digest(books)} for r, c, e in zip(kept, codes, errors)]
    assert sorted_rows(vector_codes.vector_codes_job(spark, f"{folder}/{name}"), "vec_id") == sorted(expected, key=lambda r: str(r["vec_id"]))


@pytest.mark.parametrize("name", ["some", "few"])
def test_clusters(spark, folder, name):
    kept, points = whole(vectors(300) if name == "some" else vectors(40)[:5])
    centres = [p for _, p in sorted((hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), p) for r, p in zip(kept, points))[:8]]
    for _ in range(10):
        centres = moved(points, centres)
    found = [nearest(p, centres) for p in points]
    inertia = [sum(d for k, d in found if k == j) for j in range(len(centres))]
    expected = [{"vec_id": r[0], "cluster": k, "distance": d, "cluster_inertia": inertia[k], "inertia": sum(inertia), "centroid_sha256": digest(centres[k])}
                for r, (k, d) in zip(kept, found)]
    assert sorted_rows(vector_clusters.vector_clusters_job(spark, f"{folder}/{name}"), "vec_id") == sorted(expected, key=lambda r: str(r["vec_id"]))


def test_no_usable_vectors(spark, folder):
    assert vector_codes.vector_codes_job(spark, f"{folder}/unusable").count() == 0
    assert vector_clusters.vector_clusters_job(spark, f"{folder}/unusable").count() == 0


def test_bounds_hold_and_spare_work():
    rng = np.random.default_rng(1)
    points = rng.integers(-600, 600, (500, 64))
    simplex = vector_clusters.Simplex(np.concatenate([points[:6], points[:1], points[1:2]]))
    assert len(simplex.pivots) == 6  # a repeated pivot spans nothing new
    a, b = simplex.apexes(points[:250]), simplex.apexes(points[250:])
    apart = np.sqrt(((points[:250] - points[250:]) ** 2).sum(axis=1))
    plane = ((a[:, :-1] - b[:, :-1]) ** 2).sum(axis=1)
    assert (np.sqrt(plane + (a[:, -1] - b[:, -1]) ** 2) <= apart + 1e-6).all()
    assert (np.sqrt(plane + (a[:, -1] + b[:, -1]) ** 2) >= apart - 1e-6).all()


def test_cells_spare_entries_and_begin_anew(monkeypatch):
    rng = np.random.default_rng(2)
    points, book = rng.integers(-600, 600, (3000, 4)), rng.integers(-600, 600, (100, 4))
    memo = vector_codes.CellMemo(book)
    monkeypatch.setattr(vector_codes, "CELLS_KEPT", 900)
    for part in np.split(points, 6):
        entry, distance = memo.nearest(part)
        every = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert len(memo.rows) <= 900 and np.unpackbits(memo.possible, axis=1).mean() < 0.3


def test_decoding_and_large_components(spark):
    rows = spark.createDataFrame([(1, [1e30, -1e30]), (2, [0.5, -0.25]), (2, [0.5, -0.25])], "vec_id long, v array<double>")
    kept = whole_vectors(rows, "v")
    assert [r["whole"] for r in kept.orderBy("vec_id").collect()] == [[LARGEST, -LARGEST], [512, -256], [512, -256]]
    books = vector_codes.fit_codebooks(kept, "vec_id", parts=2, entries=4, rounds=2)
    coded = vector_codes.encode_vectors(kept, books, ["vec_id", "v"])
    assert [(r["decoded"], r["error"]) for r in vector_codes.decode_vectors(coded, books).orderBy("vec_id").collect()] == [([LARGEST, -LARGEST], 0), ([512, -256], 0), ([512, -256], 0)]
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(kept, "vec_id", parts=3)

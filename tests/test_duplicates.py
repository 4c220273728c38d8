"""Duplicate homes against comparing all pairs. All listings are made up for the tests."""

import numpy as np

from staylens.operators import duplicates


def _distances(lat, lon):
    la, lo = np.radians(lat), np.radians(lon)
    a = np.sin((la[:, None] - la) / 2) ** 2 + np.cos(la[:, None]) * np.cos(la) * np.sin((lo[:, None] - lo) / 2) ** 2
    return 2 * 6372.8 * np.arcsin(np.sqrt(np.minimum(a, 1)))


def _expected(homes):
    ids, lat, lon, words = zip(*homes)
    near, sets = _distances(np.array(lat), np.array(lon)) <= 0.2, [set(w) for w in words]
    group = list(range(len(ids)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(near[i, :i]):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    members = {}
    for i in range(len(ids)):
        members.setdefault(root(i), []).append(ids[i])
    return {i: (min(m), len(m)) for m in members.values() if len(m) > 1 for i in m}


def test_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(8)
    words = [f"{'x' * (i % 9)}w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    homes = []
    for i in range(700):
        text = list(rng.choice(words, 12, replace=False)) if i % 9 == 0 else list(homes[-1][3])
        if i % 4 == 0:
            text[int(rng.integers(len(text)))] = str(rng.choice(words))
        spread = 0.001 if i % 3 else 0.01
        homes.append((1000 - i, 52 + rng.normal() * spread, 4.9 + rng.normal() * spread, sorted(set(text), key=lambda w: (-len(w), w))))
    got = duplicates.duplicate_groups(spark.createDataFrame(homes, "id long, lat double, lon double, words array<string>"))
    assert {r.id: (r.group_id, r.group_size) for r in got.collect()} == _expected(homes)


def test_one_home_under_many_ids_is_not_compared_pair_by_pair(spark):
    """Doubling the ids of one home leaves the compared spots as they are."""
    def pairs(n):
        rng = np.random.default_rng(1)
        homes = spark.createDataFrame(
            [(i, 52 + float(x), 4.9, ["garden", "loft"]) for i, x in enumerate(rng.uniform(0, 0.0015, n))],
            "id long, lat double, lon double, words array<string>")
        groups = duplicates.duplicate_groups(homes)
        assert groups.where(f"group_id = 0 and group_size = {n}").count() == n
        cubes = homes.select(duplicates.sphere_cell("lat", "lon", duplicates.chord_side(0.2) / duplicates.FINER)).distinct()
        return cubes.count()

    assert pairs(4000) <= 1.1 * pairs(2000)


def test_newest_row_counts_and_gaps_never_link(spark):
    rows = [(1, 1, "2024-01-01", 52.0, 4.9, "Old text"), (1, 2, "2024-02-01", 52.0, 4.9, "Sunny, quiet loft"),
            (2, 3, "2024-02-01", 52.0, 4.9, "sunny quiet LOFT!"), (3, 4, "2024-02-01", None, 4.9, "sunny quiet loft"),
            (4, 5, "2024-02-01", 52.0, 4.9, "123"), (5, 6, "2024-02-01", 52.0, 4.9, None), (6, 7, "2024-02-01", 52.1, 4.9, "sunny quiet loft")]
    scrapes = spark.createDataFrame(rows, "id long, capture_id long, scrape_date string, latitude double, longitude double, description string")
    found = duplicates.duplicate_groups(duplicates.newest_homes(scrapes))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (2, 1, 2)]
    assert duplicates.duplicate_groups(duplicates.newest_homes(scrapes.limit(0))).count() == 0

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tessera.operators.neighbours import nearest_in_groups
from tessera.plans import tracks
from tessera.sources.tables import read_table

CASES = [
    (tracks.clean_catalog_job, tracks.CLEAN_CATALOG_SQL),
    (tracks.artist_index_job, tracks.ARTIST_INDEX_SQL),
    (tracks.flatten_saved_tracks_job, tracks.SAVED_TRACKS_FLATTEN_SQL),
    (tracks.liked_with_features_job, tracks.LIKED_WITH_FEATURES_SQL),
    (tracks.features_not_in_catalog_job, tracks.FEATURES_NOT_IN_CATALOG_SQL),
    (tracks.standard_scale_job, tracks.STANDARD_SCALE_SQL),
    (tracks.nearest_same_key_job, tracks.NEAREST_SAME_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_feed_messages_round_trip(spark, sf001):
    clean = tracks.clean_catalog_job(spark, sf001)
    msgs = tracks.encode_messages(clean)
    records = msgs.select("key", "value", F.lit(None).cast("timestamp").alias("timestamp"),
                          F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    good, bad = tracks.decode_messages(records)
    assert bad.count() == 0
    assert good.count() == clean.count()
    expected = clean.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in tracks.MESSAGE_SCHEMA.fields])
    assert good.select(*expected.columns).exceptAll(expected).count() == 0
    keys = {(r.key.decode(), int(r.value.decode().split(",")[0])) for r in msgs.collect()}
    assert all(int(k) == oid + 1 for k, oid in keys)


def test_decode_quarantines_bad_payloads(spark):
    good_line = "0,ID,\"Name, with \"\"quotes\"\"\",61,154171,0,['A'],['B'],2019,0.3,0.3,10,-7.9,1,0.07,0.04,0.09,0.18,0.32,137.0,4"
    # Made-up payloads for the test: one good, then too few fields, too many, text in a number, empty and null.
    rows = [good_line, "1,ID,N", good_line + ",extra", good_line.replace(",61,", ",sixty,"), "", None]
    df = spark.createDataFrame([(None if r is None else r.encode(), i) for i, r in enumerate(rows)],
                               "value binary, offset bigint").select(
        "value", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("partition"), "offset")
    good, bad = tracks.decode_messages(df)
    got = good.collect()
    assert [r.offset for r in got] == [0] and got[0].name == 'Name, with "quotes"'
    assert sorted(r.offset for r in bad.collect()) == [1, 2, 3, 4, 5]


def test_pick_seeds_are_eligible_and_repeatable(spark, sf001):
    liked = tracks.liked_with_features_job(spark, sf001)
    seeds = tracks.pick_seeds(liked, 5)
    again = tracks.pick_seeds(liked.repartition(5), 5)
    assert seeds.exceptAll(again).count() == 0
    eligible = liked
    for c in tracks.DISTANCE_FEATURES:
        eligible = eligible.where(F.col(c).isNotNull())
    assert seeds.exceptAll(eligible.select(*tracks.SEED_COLUMNS)).count() == 0
    assert seeds.count() == eligible.select("account_id").distinct().count()


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_nearest_search_matches_brute_force_with_skew_and_ties(spark, broadcast_bytes):
    rng = np.random.default_rng(11)
    cands = []
    for i in range(400):
        g = int(rng.integers(0, 3))
        if i % 3 == 0:
            v = [5.0, 5.0, 5.0]   # a third of candidates share one point: ties and a hot cell
        else:
            v = [float(x) for x in rng.normal(0, [10, 30, 3])]
        cands.append((f"c{i:03d}", g, *v))
    seeds = [(f"s{i}", int(rng.integers(0, 4)), *[float(x) for x in rng.normal(0, [40, 90, 9])]) for i in range(25)]
    seeds.append(("c001", cands[1][1], *cands[1][2:]))  # a seed that is also a candidate
    cdf = spark.createDataFrame(cands, "id string, g int, a double, b double, c double")
    sdf = spark.createDataFrame(seeds, "seed_id string, g int, a double, b double, c double")
    got = nearest_in_groups(sdf, cdf, "g", ["a", "b", "c"], 7, broadcast_bytes=broadcast_bytes).collect()
    want = []
    for sid, g, *sv in seeds:
        pool = [(sum(abs(x - y) for x, y in zip(sv, cv)), cid) for cid, cg, *cv in cands if cg == g and cid != sid]
        pool.sort()
        want += [(sid, r + 1, cid) for r, (_, cid) in enumerate(pool[:7])]
    assert sorted((r.seed_id, r.rank, r.id) for r in got) == sorted(want)


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_nearest_search_splits_a_hot_cell_of_nearly_equal_values(spark, broadcast_bytes):
    rng = np.random.default_rng(5)
    cands = []
    for i in range(600):
        if i % 3 == 0:
            # A third of all candidates: distinct values packed into a tiny box.
            v = [float(x) for x in 5.0 + rng.uniform(0, 1e-3, size=3)]
        else:
            v = [float(x) for x in rng.normal(0, [10, 30, 3])]
        cands.append((f"c{i:03d}", 0, *v))
    seeds = [(f"s{i}", 0, *[float(x) for x in 5.0 + rng.uniform(-2e-3, 3e-3, size=3)]) for i in range(15)]
    seeds += [(f"f{i}", 0, *[float(x) for x in rng.normal(0, [20, 60, 6])]) for i in range(15)]
    cdf = spark.createDataFrame(cands, "id string, g int, a double, b double, c double")
    sdf = spark.createDataFrame(seeds, "seed_id string, g int, a double, b double, c double")
    got = nearest_in_groups(sdf, cdf, "g", ["a", "b", "c"], 5, broadcast_bytes=broadcast_bytes).collect()
    want = []
    for sid, g, *sv in seeds:
        pool = sorted((sum(abs(x - y) for x, y in zip(sv, cv)), cid) for cid, cg, *cv in cands if cg == g)
        want += [(sid, r + 1, cid) for r, (_, cid) in enumerate(pool[:5])]
    assert sorted((r.seed_id, r.rank, r.id) for r in got) == sorted(want)


def test_cluster_catalog_laws(spark, sf001):
    catalog = read_table(spark, sf001, "track_catalog")
    seeds = tracks.pick_seeds_job(spark, sf001)
    out = tracks.cluster_catalog(catalog, seeds, 3, 1)
    rows = out.collect()
    assert {r.cluster for r in rows} <= {0, 1, 2}
    assert sum(1 for r in rows if r.is_seed) == seeds.count()
    assert len({(r.id, r.is_seed) for r in rows}) == len(rows)


def test_recommend_in_clusters_equals_brute_force_within_each_cluster(spark, sf001):
    catalog = read_table(spark, sf001, "track_catalog")
    liked = tracks.liked_with_features_job(spark, sf001)
    got = tracks.recommend_in_clusters(catalog, liked, 10).collect()
    # The same seeds and clusters, fixed as local rows, then every pair scored in Python.
    picked = tracks.pick_seeds(liked)
    seeds = picked.groupBy("id").agg(F.min_by(F.struct(*tracks.SEED_COLUMNS), F.col("account_id")).alias("s")) \
        .select("s.*")
    clustered = tracks.cluster_catalog(catalog, seeds).collect()
    cluster_of = {(r.id, r.is_seed): r.cluster for r in clustered}
    feats = tracks.DISTANCE_FEATURES
    pool = [r for r in tracks.popular(catalog).select("id", *feats).collect() if (r.id, False) in cluster_of]
    want = []
    for s in seeds.collect():
        if (s.id, True) not in cluster_of:
            continue
        near = sorted((sum(abs(float(s[c]) - float(p[c])) for c in feats), p.id) for p in pool
                      if cluster_of[(p.id, False)] == cluster_of[(s.id, True)] and p.id != s.id)
        want += [(s.id, rank + 1, pid) for rank, (_, pid) in enumerate(near[:10])]
    assert want
    assert sorted((r.seed_id, r["rank"], r.id) for r in got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catch_up_sends_only_what_never_arrived(spark, request, folder):
    tables = request.getfixturevalue(folder)
    clean, records = tracks.clean_catalog_job(spark, tables), read_table(spark, tables, "track_messages")
    arrived = {r.id for r in tracks.decode_messages(records)[0].select("id").collect()}
    every = {r.id: (r.key, r.value) for r in tracks.encode_messages(clean, "id").collect()}
    missing = tracks.feed_catch_up_job(spark, tables)
    assert {r.id: (r.key, r.value) for r in missing.collect()} == {i: m for i, m in every.items() if i not in arrived}
    assert tracks.missing_messages(clean, records.limit(0)).count() == clean.count()
    landed = missing.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    assert tracks.missing_messages(clean, records.unionByName(landed)).count() == 0


def test_messages_are_published_when_a_topic_is_set(spark, sf0001, monkeypatch):
    sent = []
    monkeypatch.setattr(tracks, "write_kafka", lambda messages, servers, topic: sent.append((messages.count(), servers, topic)))
    assert tracks.feed_messages_job(spark, sf0001).count() and not sent
    spark.conf.set("tessera.tracks.kafka.servers", "broker:9092")
    spark.conf.set("tessera.tracks.kafka.topic", "tracks")
    try:
        published = tracks.feed_messages_job(spark, sf0001).count()
        assert sent == [(published, "broker:9092", "tracks")]
    finally:
        spark.conf.unset("tessera.tracks.kafka.servers")
        spark.conf.unset("tessera.tracks.kafka.topic")


def test_cluster_counts_give_settled_centres_and_one_best(spark, sf0001):
    catalog = read_table(spark, sf0001, "track_catalog")
    found = tracks.compare_cluster_counts(catalog, [2, 3, 4]).collect()
    scaled = tracks.with_scaled_features(tracks.popular(catalog).select("artists", *tracks.DISTANCE_FEATURES))
    points = np.array([list(r) for r in scaled.select(*[f"__s_{c}" for c in tracks.MODEL_FEATURES]).collect()])
    for r in found:
        centres = np.array(r.centers)
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        assert len(centres) == r.k
        for i, centre in enumerate(centres):
            assert np.allclose(points[nearest == i].mean(0), centre, rtol=1e-4)
    assert [r.k for r in found if r.best] == [max(found, key=lambda r: (r.silhouette, -r.k)).k]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_savers(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    messages, pages = read_table(spark, path, "track_messages"), read_table(spark, path, "saved_track_pages")
    saves = [tuple(r) for r in tracks.page_tracks(pages).select("id", "fetched_at", "account_id").collect()]
    by_id = {}
    for i, at, account in saves:
        by_id.setdefault(i, []).append((at, account))
    rows = tracks.last_savers(messages, pages).collect()
    assert len(rows) == tracks.decode_messages(messages)[0].count() and any(r.account_id for r in rows)
    for r in rows:
        at, account = max((s for s in by_id.get(r.id, []) if s[0] <= r.timestamp), default=(None, None))
        assert (r.fetched_at, r.account_id) == (at, account)


def test_few_seeds_give_the_same_neighbours(spark, sf001):
    from tessera.operators.neighbours import nearest_by_scan

    seeds = tracks.liked_seeds(tracks._liked(spark, sf001)).limit(20).withColumn("g", F.col("key"))
    catalog = tracks.popular(read_table(spark, sf001, "track_catalog")).select("id", "name", *tracks.DISTANCE_FEATURES).withColumn("g", F.col("key"))
    grid, scan = (f(seeds, catalog, "g", tracks.DISTANCE_FEATURES, 10) for f in (nearest_in_groups, nearest_by_scan))
    assert sorted(map(str, grid.select(scan.columns).collect())) == sorted(map(str, scan.collect()))


@pytest.mark.parametrize("query_rows,candidate_rows", [(1 << 15, 1 << 20), (7, 90)])
def test_nearest_search_by_blocks_finds_the_same(spark, query_rows, candidate_rows):
    """Made-up points with ties: cutting both sides into blocks changes no winner."""
    rng = np.random.default_rng(3)
    draw = lambda name, rows: [(f"{name}{i:04d}", i % 2, *map(float, rng.integers(0, 12, 3))) for i in range(rows)]
    cands = draw("c", 700)
    seeds = draw("s", 40) + cands[:5]
    got = nearest_in_groups(spark.createDataFrame(seeds, "seed_id string, g int, a double, b double, c double"),
                            spark.createDataFrame(cands, "id string, g int, a double, b double, c double"),
                            "g", ["a", "b", "c"], 6, query_rows=query_rows, candidate_rows=candidate_rows).collect()
    want = []
    for sid, g, *sv in seeds:
        pool = sorted((sum(abs(x - y) for x, y in zip(sv, cv)), cid) for cid, cg, *cv in cands if cg == g and cid != sid)
        want += [(sid, r + 1, cid, d) for r, (d, cid) in enumerate(pool[:6])]
    assert sorted((r.seed_id, r.rank, r.id, r.distance) for r in got) == sorted(want)

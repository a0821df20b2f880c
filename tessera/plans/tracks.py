"""Track catalog, feed messages, saved tracks and content-based recommendations.

Numbering, artist indexing and nearest-track search are distributed: the
catalog never passes through the driver.  The nearest-track search uses the
exact grid-pruned L1 search of :mod:`tessera.operators.neighbours`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import pluck_first
from tessera.functions.structured import parse_csv, to_csv_line
from tessera.ml.features import assemble_features
from tessera.ml.metrics import silhouette
from tessera.ml.models import fit_kmeans, side_by_side
from tessera.operators.layout import freeze
from tessera.operators.neighbours import nearest
from tessera.operators.ordering import rank_rows, sequential_id
from tessera.operators.sampling import unit_hash
from tessera.operators.timeline import as_of_join
from tessera.session import new_work_dir
from tessera.sources.kafka import write_kafka
from tessera.sources.tables import AUDIO_FEATURES, TRACK_CATALOG, read_table

MIN_POPULARITY = 50
# Catalog columns after order_id, in message order.
CATALOG_COLUMNS = [f.name for f in TRACK_CATALOG.fields]
# The 21 fields of a feed message and their types.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("order_id", T.IntegerType())]
    + [
        T.StructField(f.name, T.IntegerType() if f.name in ("popularity", "explicit", "key", "mode")
                      else T.DoubleType() if f.name in ("duration_ms", "time_signature")
                      or f.name in AUDIO_FEATURES else T.StringType())
        for f in TRACK_CATALOG.fields
    ]
)
# Model features in order: popularity, the eleven audio features, the artist index.
MODEL_FEATURES = ["popularity", *AUDIO_FEATURES, "artists_index"]
DISTANCE_FEATURES = ["popularity", *AUDIO_FEATURES]

PAGE_SCHEMA = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("added_at", T.StringType()),
        T.StructField("track", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("duration_ms", T.LongType()),
            T.StructField("popularity", T.IntegerType()),
            T.StructField("artists", T.ArrayType(T.StructType([
                T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
            ]))),
        ])),
    ]))),
])


# ---------------------------------------------------------------- catalog and feed

def popular(catalog: DataFrame, min_popularity: int = MIN_POPULARITY) -> DataFrame:
    return catalog.where(F.col("popularity") > F.lit(min_popularity))


def clean_catalog(catalog: DataFrame, min_popularity: int = MIN_POPULARITY) -> DataFrame:
    """Feed-ready catalog: popular tracks numbered 0..n-1 by id, commas removed
    from names and everything but ASCII letters removed from artist fields."""
    kept = popular(catalog, min_popularity).select(*CATALOG_COLUMNS).withColumns({
        "name": F.regexp_replace("name", ",", ""),
        "artists": F.regexp_replace("artists", "[^A-Za-z]", ""),
        "id_artists": F.regexp_replace("id_artists", "[^A-Za-z]", ""),
    })
    return sequential_id(kept, [F.col("id").asc()], "order_id")


def encode_messages(clean: DataFrame, *carry: str) -> DataFrame:
    """Keyed CSV messages: key is ``order_id + 1`` as text, value the 21 fields; columns ``carry`` come first."""
    fields = ["order_id", *CATALOG_COLUMNS]
    return clean.select(
        *carry,
        F.encode((F.col("order_id") + 1).cast("string"), "UTF-8").alias("key"),
        F.encode(to_csv_line(*fields), "UTF-8").alias("value"),
    )


def missing_messages(clean: DataFrame, records: DataFrame) -> DataFrame:
    """``id`` and message of every catalog track that no good record on the topic carries."""
    good, _ = decode_messages(records)
    return encode_messages(clean.join(good.select("id").distinct(), "id", "left_anti"), "id")


def publish_if_configured(messages: DataFrame) -> DataFrame:
    """Send ``messages`` to the topic that the session names, if it names one, and return them.

    Settings: ``tessera.tracks.kafka.servers`` and ``tessera.tracks.kafka.topic``.
    """
    conf = messages.sparkSession.conf
    servers, topic = (conf.get(f"tessera.tracks.kafka.{name}", None) for name in ("servers", "topic"))
    if servers and topic:
        messages = freeze(messages)
        write_kafka(messages, servers, topic)
    return messages


def decode_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split Kafka records into decoded good rows and quarantined bad ones.

    A record is bad when its value is null or empty, has a field count other
    than 21 under CSV quoting, or a non-empty field that does not parse as its
    type.  Good rows carry the 21 fields plus ``timestamp``, ``partition`` and
    ``offset``; bad rows keep the raw text, ``partition`` and ``offset``.
    """
    return split_decoded(parse_messages(records))


def parse_messages(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields, marked if they are bad."""
    schema =T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])
    text = F.col("value").cast("string")
    decoded = records.select(
        text.alias("raw"), "timestamp", "partition", "offset",
        parse_csv(text, schema, corrupt_column="_corrupt").alias("msg"),
    )
    bad_flag = F.col("raw").isNull() | (F.col("raw") == F.lit("")) | F.col("msg._corrupt").isNotNull()
    return decoded.withColumn("__bad", bad_flag)


def split_decoded(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good and the bad records of :func:`parse_messages`."""
    good = flagged.where(~F.col("__bad")).select(
        *[F.col(f"msg.{f.name}").alias(f.name) for f in MESSAGE_SCHEMA.fields], "timestamp", "partition", "offset"
    )
    bad = flagged.where(F.col("__bad")).select(F.col("raw").alias("value"), "partition", "offset")
    return good, bad


def artist_index(catalog: DataFrame) -> DataFrame:
    """Index of each artists text by frequency: 0 for the most frequent, ties by text."""
    counts = catalog.where(F.col("artists").isNotNull()).groupBy("artists").agg(
        F.count(F.lit(1)).alias("tracks"))
    ranked = sequential_id(counts, [F.col("tracks").desc(), F.col("artists").asc()], "artists_index")
    return ranked.select("artists", "tracks", F.col("artists_index").cast("double"))


def features_not_in_catalog(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Audio-feature rows whose id and eleven features match no catalog row (null equals null)."""
    cols = ["id", *AUDIO_FEATURES]
    left = features.select(*cols)
    right = catalog.select(*[F.col(c).alias(f"__c_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__c_{c}"))
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left_anti")


def standard_scale_catalog(catalog: DataFrame) -> DataFrame:
    """Popularity and the eleven features divided by their sample stddev, without centring."""
    complete = catalog
    for c in DISTANCE_FEATURES:
        complete = complete.where(F.col(c).isNotNull())
    spread = feature_spread(complete, DISTANCE_FEATURES)
    return complete.select("id", F.array(*[divide_by_spread(c, spread[c]) for c in DISTANCE_FEATURES]).alias("scaled"))


def feature_spread(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Sample standard deviation of each column, from one aggregate pass.

    The result is one row of ``len(cols)`` numbers, so it is fetched and used
    as literals: a scalar subquery per use would repeat the input's whole
    plan in every scaled column.
    """
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def divide_by_spread(col: str, spread: float | None) -> F.Column:
    """``col`` divided by its spread, without centring; 0 where the spread is 0."""
    if spread is None:
        return F.lit(None).cast("double")
    if spread == 0.0:
        return F.lit(0.0)
    return F.col(col).cast("double") / F.lit(float(spread))


# ---------------------------------------------------------------- saved tracks

def latest_pages(pages: DataFrame) -> DataFrame:
    """The most recently fetched copy of every request URL (a grouped arg-max)."""
    best = pages.groupBy("request_url").agg(F.max_by(F.struct("account_id", "body"), "fetched_at").alias("p"))
    return best.select("request_url", "p.account_id", "p.body")


def page_tracks(pages: DataFrame) -> DataFrame:
    """Tracks of all pages with a valid body, every fetch included: ``account_id``, ``fetched_at``, ``id`` and ``popularity``."""
    valid = pages.where(F.try_parse_json("body").isNotNull())
    items = valid.select("account_id", "fetched_at", F.explode(F.from_json("body", PAGE_SCHEMA)["items"]).alias("item"))
    return items.select("account_id", "fetched_at", "item.track.id", "item.track.popularity").where(F.col("id").isNotNull())


def flatten_saved_tracks(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per saved track of the latest pages, and the pages whose body is not valid JSON."""
    latest = latest_pages(pages).withColumn("__valid", F.try_parse_json("body").isNotNull())
    bad = latest.where(~F.col("__valid")).select("request_url", "account_id", "body")
    parsed = latest.where(F.col("__valid")).select("account_id", F.from_json("body", PAGE_SCHEMA).alias("page"))
    items = parsed.select("account_id", F.explode("page.items").alias("item")).where(F.col("item.track").isNotNull())
    good = items.select(
        "account_id",
        F.col("item.track.id").alias("id"),
        F.col("item.track.name").alias("name"),
        pluck_first("item.track.artists", "name").alias("artists"),
        (F.col("item.track.duration_ms").cast("double") / F.lit(1000.0)).alias("duration_s"),
        F.col("item.track.popularity").alias("popularity"),
        F.try_to_timestamp(F.col("item.added_at")).alias("added_at"),
    )
    return good, bad


def attach_features(flat: DataFrame, features: DataFrame) -> DataFrame:
    """Saved tracks with their audio features by id; none found leaves nulls."""
    feature_cols = [*AUDIO_FEATURES, "time_signature"]
    one_per_id = features.select("id", *feature_cols).dropDuplicates(["id"])
    return flat.join(one_per_id, "id", "left").select(
        "account_id", "id", "name", "artists", "duration_s", "popularity", "added_at", *feature_cols)


SEED_COLUMNS = ["account_id", "id", "name", "artists", "popularity", *AUDIO_FEATURES]


def pick_seeds(liked: DataFrame, random_seed: int = 1) -> DataFrame:
    """One random liked track per account among those with complete features.

    The choice is the row with the smallest seeded hash of its values, taken
    by a grouped ``min_by``, so it does not depend on partitioning.
    """
    eligible = liked
    for c in DISTANCE_FEATURES:
        eligible = eligible.where(F.col(c).isNotNull())
    draw = F.struct(unit_hash(random_seed, ["id", "added_at", "name", "artists"]).alias("u"), "id", "added_at")
    chosen = eligible.groupBy("account_id").agg(F.min_by(F.struct(*SEED_COLUMNS), draw).alias("s"))
    return chosen.select("s.*")


# ---------------------------------------------------------------- recommendations

def last_savers(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Every good feed record with the account whose page last showed its track as saved before the record was published.

    Of pages fetched at the same moment, the one of the highest account id counts.  No such page leaves nulls.
    """
    good, _ = decode_messages(records)
    saves = page_tracks(pages).select("id", "fetched_at", "account_id").distinct()
    found = as_of_join(good.select("id", "partition", "offset", "timestamp"), saves, "id", "timestamp", "fetched_at", ["account_id"], "save")
    return found.select("id", "partition", "offset", "timestamp", "save.account_id", "save.fetched_at")


def liked_seeds(liked: DataFrame) -> DataFrame:
    """Distinct liked track ids with popularity and all features known."""
    complete = liked
    for c in DISTANCE_FEATURES:
        complete = complete.where(F.col(c).isNotNull())
    return complete.select(F.col("id").alias("seed_id"), *DISTANCE_FEATURES).dropDuplicates(["seed_id"])


def nearest_same_key(seeds: DataFrame, catalog: DataFrame, n: int = 10,
                     min_popularity: int = MIN_POPULARITY) -> DataFrame:
    """For each seed, the ``n`` nearest popular catalog tracks with the same musical key."""
    candidates = popular(catalog, min_popularity).select("id", "name", "artists", *DISTANCE_FEATURES)
    found = nearest(seeds.withColumn("__group", F.col("key")),
                    candidates.withColumn("__group", F.col("key")),
                    "__group", DISTANCE_FEATURES, n, query_id="seed_id", candidate_id="id")
    return found.select("seed_id", "rank", "id", "name", "artists", "distance")


def with_scaled_features(tracks: DataFrame) -> DataFrame:
    """Tracks with all model features known, each also divided by its sample stddev as ``__s_<feature>``.

    The artist index is computed over all ``tracks``.
    """
    index = artist_index(tracks).select("artists", "artists_index")
    rows = tracks.join(index, "artists", "left")
    for c in MODEL_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    spread = feature_spread(rows, MODEL_FEATURES)
    return rows.withColumns({f"__s_{c}": divide_by_spread(c, spread[c]) for c in MODEL_FEATURES})


def compare_cluster_counts(catalog: DataFrame, counts: Iterable[int] = range(2, 9), random_seed: int = 1,
                           min_popularity: int = MIN_POPULARITY) -> DataFrame:
    """Silhouette and centres of the popular catalog clustered into each number of groups, the best one marked.

    ``best`` is true for the highest silhouette, on ties for the fewest groups.
    The silhouette is null where all tracks fall into one group.  Only centres
    and scores pass the driver.
    """
    scaled = with_scaled_features(popular(catalog, min_popularity).select("artists", *DISTANCE_FEATURES))
    vectors = freeze(assemble_features(scaled, [f"__s_{c}" for c in MODEL_FEATURES]).select("features"))

    def fit(k: int) -> tuple[int, float | None, list[list[float]]]:
        model = fit_kmeans(vectors, k, random_seed)
        groups = sum(size > 0 for size in model.summary.clusterSizes)
        score = silhouette(model.transform(vectors)) if groups > 1 else None
        return k, score, [c.tolist() for c in model.clusterCenters()]

    found = side_by_side(catalog.sparkSession, fit, list(counts))
    # Silhouettes are at least -1; max() keeps the first of equal ones.
    best = max(sorted(found, key=lambda f: f[0]), key=lambda f: -2.0 if f[1] is None else f[1], default=None)
    return catalog.sparkSession.createDataFrame(
        [(*f, f is best) for f in found], "k INT, silhouette DOUBLE, centers ARRAY<ARRAY<DOUBLE>>, best BOOLEAN")


def cluster_catalog(catalog: DataFrame, seeds: DataFrame, k: int = 3, random_seed: int = 1,
                    min_popularity: int = MIN_POPULARITY) -> DataFrame:
    """Cluster popular catalog tracks together with the seed tracks by scaled features.

    The artist index is computed over the union, rows with a missing feature
    are left out, each feature is divided by its sample stddev, and catalog
    rows equal in name, artists and features keep only their smallest id.
    Seeds are never removed.  Returns ``id``, ``is_seed`` and ``cluster``.
    """
    base = ["id", "name", "artists", *DISTANCE_FEATURES]
    union = popular(catalog, min_popularity).select(*base, F.lit(False).alias("is_seed")).unionByName(
        seeds.select(*base, F.lit(True).alias("is_seed")))
    scaled = with_scaled_features(union)
    keys= ["name", "artists", *MODEL_FEATURES]
    catalog_rows = scaled.where(~F.col("is_seed")).groupBy(*keys).agg(
        F.min_by(F.struct(*[c for c in scaled.columns if c not in keys]), F.col("id")).alias("r")
    ).select(*keys, "r.*")
    kept = catalog_rows.unionByName(scaled.where(F.col("is_seed")))
    vectors = freeze(assemble_features(kept, [f"__s_{c}" for c in MODEL_FEATURES], "features"))
    model = fit_kmeans(vectors, k, random_seed)
    return model.transform(vectors).select("id", "is_seed", F.col("prediction").cast("int").alias("cluster"))


def nearest_in_clusters(clustered: DataFrame, rows: DataFrame, n: int = 10) -> DataFrame:
    """For each seed, the ``n`` nearest catalog rows of its own cluster by raw-feature L1 distance."""
    feats = rows.select("id", "is_seed", "name", "artists", *DISTANCE_FEATURES)
    joined = clustered.join(feats, ["id", "is_seed"])
    seeds = joined.where(F.col("is_seed")).select(F.col("id").alias("seed_id"), "cluster", *DISTANCE_FEATURES)
    cands = joined.where(~F.col("is_seed")).select("id", "cluster", "name", "artists", *DISTANCE_FEATURES)
    found = nearest(seeds, cands, "cluster", DISTANCE_FEATURES, n, query_id="seed_id", candidate_id="id")
    return found.select("seed_id", "rank", "id", "name", "artists", "distance")


def recommend_in_clusters(catalog: DataFrame, liked: DataFrame, n: int = 10, k: int = 3, random_seed: int = 1,
                          min_popularity: int = MIN_POPULARITY) -> DataFrame:
    """For every account's seed track, its ``n`` nearest popular catalog tracks of its own cluster.

    The batch form of the streaming recommender: one random liked track per
    account is picked, clustered together with the popular catalog, and
    matched by raw-feature Manhattan distance within its cluster.  Accounts
    that picked the same track share one seed row.
    """
    picked = pick_seeds(liked, random_seed)
    seeds = picked.groupBy("id").agg(F.min_by(F.struct(*SEED_COLUMNS), F.col("account_id")).alias("s")) \
        .select("s.*")
    base = ["id", "name", "artists", *DISTANCE_FEATURES]
    rows = popular(catalog, min_popularity).select(*base, F.lit(False).alias("is_seed")).unionByName(
        seeds.select(*base, F.lit(True).alias("is_seed")))
    clustered = cluster_catalog(catalog, seeds, k, random_seed, min_popularity)
    return nearest_in_clusters(clustered, rows, n)


# ---------------------------------------------------------------- jobs over a folder of tables

def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_catalog")


def _liked(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat, _ = flatten_saved_tracks(read_table(spark, tables_dir, "saved_track_pages"))
    return attach_features(flat, read_table(spark, tables_dir, "audio_features"))


def clean_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_catalog(_catalog(spark, tables_dir))


def feed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed messages for the track topic, published if the session names one."""
    return publish_if_configured(encode_messages(clean_catalog(_catalog(spark, tables_dir))))


def feed_catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the tracks that never reached the topic intact, published if the session names one."""
    records = read_table(spark, tables_dir, "track_messages")
    return publish_if_configured(missing_messages(clean_catalog(_catalog(spark, tables_dir)), records))


def compare_cluster_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_cluster_counts(_catalog(spark, tables_dir))


def artist_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artist_index(_catalog(spark, tables_dir))


def flatten_saved_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, bad = flatten_saved_tracks(read_table(spark, tables_dir, "saved_track_pages"))
    bad.write.mode("overwrite").parquet(new_work_dir(spark, "saved_pages_quarantine"))
    return good


def liked_with_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _liked(spark, tables_dir)


def pick_seeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pick_seeds(_liked(spark, tables_dir))


def features_not_in_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_not_in_catalog(read_table(spark, tables_dir, "audio_features"), _catalog(spark, tables_dir))


def last_savers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_savers(read_table(spark, tables_dir, "track_messages"), read_table(spark, tables_dir, "saved_track_pages"))


def standard_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standard_scale_catalog(_catalog(spark, tables_dir))


def nearest_same_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_same_key(liked_seeds(_liked(spark, tables_dir)), _catalog(spark, tables_dir))


def cluster_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_catalog(_catalog(spark, tables_dir), pick_seeds(_liked(spark, tables_dir)))


def recommend_in_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_in_clusters(_catalog(spark, tables_dir), _liked(spark, tables_dir))


# ---------------------------------------------------------------- expected results as DuckDB SQL

_FEATURES_SQL = ", ".join(AUDIO_FEATURES)

CLEAN_CATALOG_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) - 1 AS BIGINT) AS order_id, id, replace(name, ',', '') AS name,
       popularity, duration_ms, explicit, regexp_replace(artists, '[^A-Za-z]', '', 'g') AS artists,
       regexp_replace(id_artists, '[^A-Za-z]', '', 'g') AS id_artists, release_date, {_FEATURES_SQL},
       time_signature
FROM track_catalog WHERE popularity > 50"""

ARTIST_INDEX_SQL = """
SELECT artists, COUNT(*) AS tracks,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, artists) - 1 AS DOUBLE) AS artists_index
FROM track_catalog WHERE artists IS NOT NULL GROUP BY artists"""

_LATEST_PAGES_CTE = """latest AS (
    SELECT request_url, arg_max(account_id, fetched_at) AS account_id, arg_max(body, fetched_at) AS body
    FROM saved_track_pages GROUP BY request_url),
ok AS (SELECT account_id, CAST(body AS JSON) AS j FROM latest WHERE json_valid(body)),
items AS (SELECT account_id, unnest(CAST(j->'$.items' AS JSON[])) AS it
          FROM ok WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.items') = 'ARRAY'),
flat AS (
    SELECT account_id, it->>'$.track.id' AS id, it->>'$.track.name' AS name,
           it->>'$.track.artists[0].name' AS artists,
           CAST(it->>'$.track.duration_ms' AS DOUBLE) / 1000 AS duration_s,
           CAST(it->>'$.track.popularity' AS INTEGER) AS popularity,
           CAST(it->>'$.added_at' AS TIMESTAMPTZ) AS added_at
    FROM items WHERE json_type(it->'$.track') = 'OBJECT')"""

SAVED_TRACKS_FLATTEN_SQL = "WITH " + _LATEST_PAGES_CTE + " SELECT * FROM flat"

LIKED_WITH_FEATURES_SQL = "WITH " + _LATEST_PAGES_CTE + f""",
af AS (SELECT DISTINCT id, {_FEATURES_SQL}, time_signature FROM audio_features)
SELECT f.account_id, f.id, f.name, f.artists, f.duration_s, f.popularity, f.added_at,
       {", ".join("af." + c for c in AUDIO_FEATURES)}, af.time_signature
FROM flat f LEFT JOIN af ON f.id = af.id"""

FEATURES_NOT_IN_CATALOG_SQL = f"""
SELECT a.id, {", ".join("a." + c for c in AUDIO_FEATURES)}
FROM audio_features a
WHERE NOT EXISTS (SELECT 1 FROM track_catalog c WHERE c.id IS NOT DISTINCT FROM a.id AND
      {" AND ".join(f"c.{c} IS NOT DISTINCT FROM a.{c}" for c in AUDIO_FEATURES)})"""

STANDARD_SCALE_SQL = f"""
WITH k AS (SELECT * FROM track_catalog WHERE popularity IS NOT NULL AND
           {" AND ".join(f"{c} IS NOT NULL" for c in AUDIO_FEATURES)}),
s AS (SELECT {", ".join(f"STDDEV_SAMP({c}) AS s_{c}" for c in DISTANCE_FEATURES)} FROM k)
SELECT id, [{", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) / s_{c} END"
                       for c in DISTANCE_FEATURES)}] AS scaled
FROM k, s"""

_DIST_SQL = " + ".join(f"ABS(CAST(c.{c} AS DOUBLE) - CAST(s.{c} AS DOUBLE))" for c in DISTANCE_FEATURES)

NEAREST_SAME_KEY_SQL = "WITH " + _LATEST_PAGES_CTE + f""",
af AS (SELECT DISTINCT id, {_FEATURES_SQL}, time_signature FROM audio_features),
liked AS (SELECT f.id, f.popularity, {", ".join("af." + c for c in AUDIO_FEATURES)}
          FROM flat f LEFT JOIN af ON f.id = af.id),
s AS (SELECT DISTINCT * FROM liked WHERE popularity IS NOT NULL AND
      {" AND ".join(f"{c} IS NOT NULL" for c in AUDIO_FEATURES)}),
c AS (SELECT * FROM track_catalog WHERE popularity > 50 AND
      {" AND ".join(f"{c} IS NOT NULL" for c in AUDIO_FEATURES)}),
pairs AS (SELECT s.id AS seed_id, c.id, c.name, c.artists, {_DIST_SQL} AS distance
          FROM s JOIN c ON s.key = c.key AND s.id <> c.id),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seed_id ORDER BY distance, id) AS rank FROM pairs)
SELECT seed_id, CAST(rank AS INTEGER) AS rank, id, name, artists, distance FROM ranked WHERE rank <= 10"""

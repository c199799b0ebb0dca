"""Learned and clustered views of mobility: next city, home city, mobility segments, dwell places.

All learning runs on Spark: transition counts are aggregations, clustering and
classification use Spark ML estimators over per-user feature vectors, and
dwell places are dense grid cells joined into connected groups.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators import graph, mobility, sequences
from geomarts.session import checkpointed
from geomarts.operators.normalize import messages_with_sender as _messages
from geomarts.plans.profiles import _inputs, stays_of, zoned_messages_of


# ---------------------------------------------------------------- next city


def transition_model(stays: DataFrame) -> DataFrame:
    """Counts of moves between zones over all users' consecutive stays, with the share per origin."""
    moves = stays.where(F.col("next_zone_id").isNotNull()).groupBy(
        F.col("zone_id").alias("from_zone_id"), F.col("next_zone_id").alias("to_zone_id")
    ).agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_zone_id")))


def predict_next_zone(model: DataFrame, current: DataFrame) -> DataFrame:
    """Most frequent next zone from each user's current zone (ties to the smaller zone id)."""
    best = model.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("from_zone_id").orderBy(F.desc("moves"), "to_zone_id"))
    ).where(F.col("_rank") == 1)
    return current.join(best, current["zone_id"] == best["from_zone_id"], "left").select(
        "user_id",
        F.col("zone_id").alias("current_zone_id"),
        F.col("to_zone_id").alias("predicted_zone_id"),
        F.col("share").alias("probability"),
    )


def next_city_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's likely next city: the most common move out of the user's current zone, over all routes."""
    events, zones = _inputs(spark, data_dir)
    stays = stays_of(events, zones)
    current = stays.where(F.col("next_first_ts").isNull()).select("user_id", "zone_id")
    predicted = predict_next_zone(transition_model(stays), current)
    names = zones.select(F.col("zone_id").alias("predicted_zone_id"), F.col("city").alias("predicted_city"))
    return predicted.join(names, "predicted_zone_id", "left").select(
        "user_id", "current_zone_id", "predicted_zone_id", "predicted_city", "probability"
    )


# ---------------------------------------------------------------- mobility features and segments


def mobility_features(events: DataFrame, zones: DataFrame, home_days: int = 27) -> DataFrame:
    """Per sender: stays, distinct zones, longest stay, share of stays at home, km moved, active days."""
    stays = stays_of(events, zones)
    home = mobility.home_city(stays, home_days).select("user_id", "home_zone_id")
    per_stay = stays.join(home, "user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_distinct("zone_id").alias("zones"),
        F.max("days").alias("longest_stay_days"),
        F.avg((F.col("zone_id") == F.col("home_zone_id")).cast("double")).alias("home_share"),
    )
    legs = sequences.with_previous(
        _messages(events).select("user_id", "ts", "message_id", "lat", "lon").distinct(), ["ts", "message_id", "lat", "lon"]
    ).withColumn("km", haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon")))
    per_leg = legs.groupBy("user_id").agg(
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"), F.count_distinct(F.to_date("ts")).alias("active_days")
    )
    return per_stay.join(per_leg, "user_id").fillna(0.0, ["home_share"])


FEATURES = ["stays", "zones", "longest_stay_days", "home_share", "km_per_day"]
# Segment names, assigned to clusters in order of their mean number of distinct zones.
SEGMENTS = ["resident", "commuter", "traveller", "nomad"]


def user_mobility_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Users clustered by mobility (KMeans on standardised stay and distance features), clusters named by how many zones they span."""
    events, zones = _inputs(spark, data_dir)
    feats = mobility_features(events, zones).withColumn("km_per_day", F.col("km") / F.greatest(F.col("active_days"), F.lit(1)))
    feats = feats.withColumns({c: F.col(c).cast("double") for c in FEATURES})
    vec = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(feats)
    # Iterative estimators pass over their input several times; a checkpoint fixes row order and cuts lineage.
    vec = checkpointed(vec)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    order = clustered.groupBy("cluster").agg(F.avg("zones").alias("_z"), F.avg("km_per_day").alias("_k"))
    ranked = order.withColumn("_rank", F.row_number().over(Window.orderBy("_z", "_k", "cluster")) - 1)
    names = F.element_at(F.array(*[F.lit(s) for s in SEGMENTS]), F.least(F.col("_rank"), F.lit(len(SEGMENTS) - 1)) + 1)
    return clustered.join(ranked.select("cluster", names.alias("segment")), "cluster").select(
        "user_id", "cluster", "segment", *FEATURES
    )


# ---------------------------------------------------------------- home city prediction


def zone_share_features(zoned_messages: DataFrame, zone_ids: list[int]) -> DataFrame:
    """Per sender: share of messages sent from each zone (a dense vector over the zone ids)."""
    counts = zoned_messages.groupBy("user_id").pivot("zone_id", zone_ids).agg(F.count(F.lit(1))).fillna(0)
    cols = [str(z) for z in zone_ids]
    total = sum(F.col(c) for c in cols)
    shares = counts.select("user_id", *[(F.col(c) / total).alias(f"z{c}") for c in cols])
    return VectorAssembler(inputCols=[f"z{c}" for c in cols], outputCol="features").transform(shares).select("user_id", "features")


def home_city_prediction(spark: SparkSession, data_dir: str, home_days: int = 27) -> DataFrame:
    """Home zone for users whose stays fix none, from a classifier trained on users whose home is known.

    Features are the shares of a user's messages per zone; the label is the
    known home zone. Multinomial logistic regression runs on Spark ML.
    """
    events, zones = _inputs(spark, data_dir)
    zoned = zoned_messages_of(events, zones)
    zone_ids = [r["zone_id"] for r in zones.select("zone_id").orderBy("zone_id").collect()]
    feats = zone_share_features(zoned, zone_ids)
    homes = mobility.home_city(stays_of(events, zones), home_days).select("user_id", "home_zone_id")
    data = feats.join(homes, "user_id")
    data = checkpointed(data)
    known = data.where(F.col("home_zone_id").isNotNull()).withColumn("label", F.col("home_zone_id").cast("double"))
    unknown = data.where(F.col("home_zone_id").isNull())
    model = LogisticRegression(maxIter=200, regParam=0.001, family="multinomial").fit(known)
    scored = model.transform(unknown)
    names = zones.select(F.col("zone_id").alias("predicted_home_zone_id"), F.col("city").alias("predicted_home_city"))
    return (
        scored.select(
            "user_id",
            F.col("prediction").cast("int").alias("predicted_home_zone_id"),
            F.array_max(vector_to_array("probability")).alias("probability"),
        )
        .join(names, "predicted_home_zone_id", "left")
        .select("user_id", "predicted_home_zone_id", "predicted_home_city", "probability")
    )


# ---------------------------------------------------------------- dwell places


def dwell_cells(messages: DataFrame, cell_deg: float = 0.002) -> DataFrame:
    """Messages and distinct senders per grid cell of ``cell_deg`` degrees."""
    return messages.groupBy(
        F.floor(F.col("lat") / cell_deg).cast("long").alias("cy"), F.floor(F.col("lon") / cell_deg).cast("long").alias("cx")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("users"),
        F.sum("lat").alias("_slat"),
        F.sum("lon").alias("_slon"),
    )


def stay_point_clusters(
    spark: SparkSession, data_dir: str, cell_deg: float = 0.002, min_users: int = 3, min_messages: int = 10
) -> DataFrame:
    """Places where users dwell, finer than zones: dense cells joined with their dense neighbours.

    A cell (about 200 m) is dense when at least ``min_users`` senders wrote
    ``min_messages`` messages from it. Dense cells that touch (8-neighbourhood)
    form one place, found as connected components; each place gets its
    centroid, nearest zone, size and activity.
    """
    events, zones = _inputs(spark, data_dir)
    cells = dwell_cells(_messages(events), cell_deg).where(
        (F.col("users") >= min_users) & (F.col("messages") >= min_messages)
    )
    cell_id = F.col("cy") * F.lit(4_000_000) + F.col("cx")
    dense = cells.withColumn("cell", cell_id)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    near = dense.select(
        F.col("cell").alias("src"),
        F.explode(F.flatten(F.transform(steps, lambda a: F.transform(steps, lambda b: (F.col("cy") + a) * F.lit(4_000_000) + F.col("cx") + b)))).alias("dst"),
    )
    edges = near.join(dense.select(F.col("cell").alias("dst")), "dst").select("src", "dst")
    labels = graph.connected_components(edges)
    places = dense.join(labels.select(F.col("node").alias("cell"), F.col("label").alias("place_id")), "cell").groupBy("place_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("messages").alias("messages"),
        (F.sum("_slat") / F.sum("messages")).alias("lat"),
        (F.sum("_slon") / F.sum("messages")).alias("lon"),
    )
    from geomarts.operators.zones import assign_zone

    return assign_zone(places, zones).select("place_id", "zone_id", "city", "lat", "lon", "cells", "messages")


# ---------------------------------------------------------------- friend link prediction

LINK_FEATURES = ["distance_km", "shared_channels", "jaccard", "common_contacts", "min_degree", "max_degree", "same_zone"]


def link_candidates(events: DataFrame, zones: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Nearby co-subscribing pairs without a contact, with pair features, over the given events."""
    from geomarts.operators import social
    from geomarts.operators.zones import assign_zone

    positions = assign_zone(mobility.last_position(_messages(events)), zones).select("user_id", "lat", "lon", F.col("zone_id").alias("zone"))
    members = checkpointed(social.memberships(events).select("channel_id", "user_id"))
    contacts = checkpointed(social.contact_edges(events).select("user_left", "user_right"))
    pairs = social.compared_pairs(positions, members, contacts, radius_km)
    return pairs.select("user_left", "user_right", *(F.col(c).cast("double").alias(c) for c in LINK_FEATURES))


def friend_link_prediction(
    spark: SparkSession, data_dir: str, cutoff_quantile: float = 0.75, radius_km: float = 1.0
) -> DataFrame:
    """Score today's friend candidates by how likely they are to start messaging.

    Training pairs are the candidates as of a cutoff (by default the time by
    which three quarters of the timed messages were sent), built from the
    events up to the cutoff; a pair is positive when the two users exchange a
    message after it. A logistic regression on distance, shared channels,
    Jaccard, common contacts, degrees and same-zone then scores the candidates
    built from all events.
    """
    from pyspark.ml.classification import LogisticRegression

    events, zones = _inputs(spark, data_dir)
    timed_msgs = events.where((F.col("event_type") == "message") & F.col("ts").isNotNull())
    cutoff = timed_msgs.select(
        F.percentile_approx(F.unix_micros(F.col("ts").cast("timestamp")), cutoff_quantile, 10000).alias("q")
    ).first()["q"]
    if cutoff is None:
        return spark.createDataFrame([], "user_left bigint, user_right bigint, score double")
    cut = F.timestamp_micros(F.lit(cutoff)).cast("timestamp_ntz")
    before = events.where(F.col("ts").isNotNull() & (F.col("ts") <= cut))
    after = events.where(F.col("ts") > cut)
    from geomarts.operators import social

    later = social.contact_edges(after).select("user_left", "user_right", F.lit(1.0).alias("label"))
    train = link_candidates(before, zones, radius_km).join(later, ["user_left", "user_right"], "left").fillna(0.0, ["label"])
    assembler = VectorAssembler(inputCols=LINK_FEATURES, outputCol="features", handleInvalid="keep")
    train = checkpointed(assembler.transform(train.fillna(0.0, LINK_FEATURES)))
    current = assembler.transform(link_candidates(events, zones, radius_km).fillna(0.0, LINK_FEATURES))
    labels = {r["label"] for r in train.select("label").distinct().collect()}
    if len(labels) < 2:
        scored = current.withColumn("score", F.lit(float(labels.pop()) if labels else 0.0))
    else:
        positives = train.where(F.col("label") == 1.0).count()
        total = train.count()
        weight = F.when(F.col("label") == 1.0, F.lit((total - positives) / max(positives, 1))).otherwise(F.lit(1.0))
        model = LogisticRegression(maxIter=100, regParam=0.01, weightCol="weight").fit(train.withColumn("weight", weight))
        scored = model.transform(current).withColumn("score", vector_to_array("probability")[1])
    return scored.select("user_left", "user_right", *LINK_FEATURES, "score")

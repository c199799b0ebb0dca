"""Channels, contacts and pairs of users.

Pairs are the expensive part: co-subscribers are quadratic in channel size,
and one channel can hold a quarter of all subscriptions. ``channel_pairs``
splits every channel into buckets of at most ``bucket_size`` members and pairs
bucket with bucket, so the work of a giant channel is spread over many tasks
of bounded size instead of landing in the one task that owns the channel key.
Nearby pairs come from a grid join on the unit sphere, never from all pairs.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import EARTH_RADIUS_KM, chord_for_km, closer_than, haversine_km, unit_vector
from geomarts.session import checkpointed, stored

# Members per bucket when pairing inside a channel; a task handles at most bucket_size^2 candidate pairs.
BUCKET_SIZE = 2000
# Keys over which the rows of one large group are spread when its size is looked up.
SALTS = 64
# Channels that have a bit of their own in a user's set; a long has one more, its sign.
LARGE_CHANNELS = 63
# Contacts above which a user's list is too long to be compared with that of everyone nearby.
POPULAR = 1000


def memberships(events: DataFrame) -> DataFrame:
    """Distinct (channel_id, user_id) with first/last subscription time and number of subscription rows."""
    subs = events.where(
        (F.col("event_type") == "subscription") & F.col("channel_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return subs.groupBy("channel_id", "user_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("subscriptions")
    )


def _large_groups(groups: DataFrame, key: str, block_size: int) -> DataFrame:
    """Groups with more than ``block_size`` rows and their number of blocks ``_b``: a short list, stored."""
    large = groups.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_size)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    return stored(large.select(key, F.ceil(F.col("_n") / block_size).cast("int").alias("_b"), salts), "large-groups")


def _in_blocks(rows: DataFrame, large: DataFrame, key: str, user: str) -> DataFrame:
    """Add the number of blocks ``_b`` of each row's group and the row's own block ``_i``.

    Only groups in ``large`` have more than one. Should that list be long, rows are spread over
    ``SALTS`` keys, so that the lookup of a huge group has no hot key.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(user), F.lit(SALTS)).cast("int")).join(large, [key, "_salt"], "left").drop("_salt")
    return salted.withColumn("_b", F.coalesce("_b", F.lit(1))).withColumn("_i", F.pmod(F.xxhash64(F.lit("block"), user), F.col("_b")).cast("int"))


def _paired(members: DataFrame, large: DataFrame) -> DataFrame:
    """Every two rows of ``members`` with the same ``channel_id``, as structs ``_u`` and ``_v`` of all their other columns.

    A channel with ``n`` members has ``b = ceil(n / bucket_size)`` hash
    buckets, listed in ``large``. A member of bucket ``i`` is sent to the tasks ``(channel, i, j)``
    for ``j >= i`` as a left member and ``(channel, j, i)`` for ``j <= i`` as a
    right member; task ``(channel, p, q)`` pairs bucket ``p`` with bucket ``q``.
    Every pair is produced exactly once, and no task sees more than two buckets.
    """
    row = F.struct(*(c for c in members.columns if c != "channel_id"))
    m = _in_blocks(members, large, "channel_id", "user_id")
    left = m.select(
        "channel_id",
        F.col("_i").alias("_p"),
        F.explode(F.sequence(F.col("_i"), F.col("_b") - 1)).alias("_q"),
        row.alias("_u"),
    )
    right = m.select(
        "channel_id",
        F.explode(F.sequence(F.lit(0), F.col("_i"))).alias("_p"),
        F.col("_i").alias("_q"),
        row.alias("_v"),
    )
    u, v = F.col("_u.user_id"), F.col("_v.user_id")
    return left.join(right, ["channel_id", "_p", "_q"]).where((F.col("_p") < F.col("_q")) & (u != v) | (F.col("_p") == F.col("_q")) & (u < v))


def _pair(a: str, z: str) -> list[Column]:
    return [F.least(f"{a}.user_id", f"{z}.user_id").alias("user_left"), F.greatest(f"{a}.user_id", f"{z}.user_id").alias("user_right")]


def channel_pairs(members: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """One row per (channel_id, user_left, user_right), user_left < user_right, both members."""
    return _paired(members.select("channel_id", "user_id"), _large_groups(members, "channel_id", bucket_size)).select("channel_id", *_pair("_u", "_v"))


def with_bits(members: DataFrame, *more: str) -> DataFrame:
    """``channel_id, user_id``, columns ``more`` and the ``bit`` of the channel: the lowest for the largest one, null beyond ``LARGE_CHANNELS``."""
    m = members.select("channel_id", "user_id", *more)
    largest = m.groupBy("channel_id").agg((-F.count(F.lit(1))).alias("_n")).orderBy("_n", "channel_id").limit(LARGE_CHANNELS)
    ranked = largest.agg(F.sort_array(F.collect_list(F.struct("_n", "channel_id"))).alias("_all")).select(F.posexplode("_all").alias("_k", "_c"))
    return m.join(F.broadcast(ranked.select("_c.channel_id", F.expr("shiftleft(1L, _k)").alias("bit"))), "channel_id", "left")


def _sets(marked: DataFrame) -> DataFrame:
    return marked.groupBy("user_id").agg(
        F.coalesce(F.bit_or("bit"), F.lit(0)).cast("long").alias("large"),
        F.collect_list(F.when(F.col("bit").isNull(), F.col("channel_id"))).alias("others"),
        F.count(F.lit(1)).alias("channels"),
    )


def channel_sets(members: DataFrame) -> DataFrame:
    """Each user's channels in a form in which two users are quick to compare: ``user_id, large, others, channels``.

    ``large`` has a bit for each of the largest channels, from which nearly all pairs come; ``others``
    lists the rest, and ``channels`` is the number of all.
    """
    return _sets(with_bits(members))


def _both_large(a: str, z: str) -> Column:
    return F.col(f"{a}.large").bitwiseAND(F.col(f"{z}.large"))


def shares_a_channel(a: str, z: str) -> Column:
    """Whether two users, structs with the columns of ``channel_sets``, have a channel in common."""
    return (_both_large(a, z) != 0) | F.arrays_overlap(f"{a}.others", f"{z}.others")


def shared_channels(a: str, z: str) -> Column:
    """How many channels two users have in common."""
    listed = (F.size(f"{a}.others") > 0) & (F.size(f"{z}.others") > 0)
    return F.bit_count(_both_large(a, z)) + F.when(listed, F.size(F.array_intersect(f"{a}.others", f"{z}.others"))).otherwise(0)


def contact_lists(contacts: DataFrame) -> DataFrame:
    """Contact pairs as a list ``met`` for each ``user_id``.

    A pair stands only in the list of the user with fewer contacts, so the lists stay short however
    many people one account writes to.
    """
    ends = contacts.select(F.explode(F.array("user_left", "user_right")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    of = lambda side: ends.select(F.col("user_id").alias(f"user_{side}"), F.col("_n").alias(f"_{side}"))
    sized = contacts.select("user_left", "user_right").join(of("left"), "user_left").join(of("right"), "user_right")
    way = lambda user, other: F.struct(F.col(user).alias("user_id"), F.col(other).alias("other"))
    kept = F.when(F.col("_left") <= F.col("_right"), way("user_left", "user_right")).otherwise(way("user_right", "user_left"))
    return sized.select(kept.alias("_way")).groupBy("_way.user_id").agg(F.collect_list("_way.other").alias("met"))


def have_met(a: str, z: str) -> Column:
    """Whether two users, structs with ``user_id`` and the list ``met``, were ever in contact."""
    listed = lambda one, other: F.coalesce(F.array_contains(F.col(f"{one}.met"), F.col(f"{other}.user_id")), F.lit(False))
    return listed(a, z) | listed(z, a)


def _mark(user: str) -> tuple[Column, Column]:
    """A user's bit among 128, as its place in one of two longs and whether that is the second."""
    number = F.xxhash64(user)
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")), number.bitwiseAND(64) != 0


def contact_marks(contacts: DataFrame) -> DataFrame:
    """``user_id, marks``: one bit of 128 for each contact. It takes little space however many contacts there are."""
    each = contacts.select(F.explode(F.expr("array(struct(user_left AS user_id, user_right AS other), struct(user_right AS user_id, user_left AS other))")).alias("_e")).select("_e.*")
    bit, second = _mark("other")
    return each.groupBy("user_id").agg(F.struct(F.bit_or(F.when(~second, bit)).alias("first"), F.bit_or(F.when(second, bit)).alias("second")).alias("marks"))


def may_have_met(a: str, z: str) -> Column:
    """False only for two users, structs with ``user_id`` and ``marks``, who never were in contact."""

    def marked(one: str, other: str) -> Column:
        bit, second = _mark(f"{other}.user_id")
        return F.coalesce(F.when(second, F.col(f"{one}.marks.second")).otherwise(F.col(f"{one}.marks.first")).bitwiseAND(bit) != 0, F.lit(False))

    return marked(a, z) & marked(z, a)


def _sharing_pairs(members: DataFrame, bucket_size: int, contacts: DataFrame | None = None) -> DataFrame:
    """Every two users with a channel in common, once, as structs ``_u`` and ``_v`` with their channel sets.

    A pair with several common channels is taken from the first of them. The two sets tell which that
    is, so pairs, far more than members, are never moved or stored to drop repeats.
    """
    marked = with_bits(members)
    people = _sets(marked)
    if contacts is not None:
        people = people.join(contact_lists(contacts), "user_id", "left")
    pairs = _paired(marked.join(people, "user_id"), _large_groups(members, "channel_id", bucket_size))
    both, bit = _both_large("_u", "_v"), F.col("_u.bit")
    first_other = F.array_min(F.array_intersect("_u.others", "_v.others"))
    return pairs.where(F.when(bit.isNotNull(), both.bitwiseAND(bit - 1) == 0).otherwise((both == 0) & (first_other == F.col("channel_id"))))


def co_subscribers(members: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Distinct unordered user pairs sharing at least one channel."""
    return _sharing_pairs(members, bucket_size).select(*_pair("_u", "_v"))


def uncontacted_co_subscribers(members: DataFrame, contacts: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Pairs of ``co_subscribers`` that never exchanged a message in either direction."""
    return _sharing_pairs(members, bucket_size, contacts).where(~have_met("_u", "_v")).select(*_pair("_u", "_v"))


def shared_channel_counts(members: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Channels shared by each co-subscribing pair and the Jaccard similarity of their channel sets."""
    counted = _sharing_pairs(members, bucket_size).select(
        *_pair("_u", "_v"), shared_channels("_u", "_v").cast("long").alias("shared"), (F.col("_u.channels") + F.col("_v.channels")).alias("_both")
    )
    return counted.select("user_left", "user_right", "shared", (F.col("shared") / (F.col("_both") - F.col("shared"))).alias("jaccard"))


def direct_messages(events: DataFrame) -> DataFrame:
    """Message rows with a sender and a different recipient (copies kept)."""
    return events.where(
        (F.col("event_type") == "message")
        & F.col("user_id").isNotNull()
        & F.col("recipient_id").isNotNull()
        & (F.col("user_id") != F.col("recipient_id"))
    )


def contact_edges(events: DataFrame) -> DataFrame:
    """Undirected contact edges with message counts in each direction."""
    msgs = direct_messages(events)
    lo, hi = F.least("user_id", "recipient_id"), F.greatest("user_id", "recipient_id")
    return msgs.groupBy(lo.alias("user_left"), hi.alias("user_right")).agg(
        F.count_if(F.col("user_id") < F.col("recipient_id")).alias("messages_left_to_right"),
        F.count_if(F.col("user_id") > F.col("recipient_id")).alias("messages_right_to_left"),
    )


def _cell(x, y, z, size: float):
    return F.struct(
        F.floor(x / size).cast("long").alias("cx"),
        F.floor(y / size).cast("long").alias("cy"),
        F.floor(z / size).cast("long").alias("cz"),
    )


def cubes_in_reach(points: DataFrame, size: float, steps: list[tuple[int, int, int]], reach: float | None = None) -> DataFrame:
    """Each point once for every cube, of those ``steps`` away from its own, that can hold a partner less than ``reach`` away.

    ``reach`` is at most, and by default, the side ``size`` of a cube.

    ``points`` has the cube ``_cell`` and the position ``_x, _y, _z`` on the unit sphere; ``_cell`` becomes the cube
    reached, and ``_home`` the point's own. Partners lie on the sphere too, so most of the cubes around a point are out of reach.
    """
    reach = reach or size
    axes = (("_x", "cx"), ("_y", "cy"), ("_z", "cz"))
    step = F.explode(F.array(*(F.struct(*(F.lit(d).alias(c) for d, (_, c) in zip(s, axes))) for s in steps))).alias("_step")
    sent = points.withColumnRenamed("_cell", "_home").select("*", step)
    sent = sent.withColumn("_cell", F.struct(*((F.col(f"_home.{c}") + F.col(f"_step.{c}")).alias(c) for _, c in axes)))
    low = lambda c: F.col(f"_cell.{c}") * size
    gaps = [F.greatest(low(c) - F.col(v), F.col(v) - low(c) - size, F.lit(0.0)) for v, c in axes]
    # Along the line from the earth's centre through the point, partners lie at 1 or just below.
    height = sum((F.col(v) * (low(c) + size / 2) for v, c in axes), F.lit(0.0))
    half = sum((F.abs(v) for v, _ in axes), F.lit(0.0)) * (size / 2) + 1e-12
    reached = (sum((g * g for g in gaps), F.lit(0.0)) <= reach * reach * (1 + 1e-6)) & height.between(1 - reach * reach / 2 - half, 1 + half)
    return sent.where(reached).drop("_step", "_x", "_y", "_z")


def _near(positions: DataFrame, radius_km: float, radius_earth_km: float = EARTH_RADIUS_KM, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Every two rows of ``positions`` strictly closer than ``radius_km``, as structs ``_a`` and ``_z`` of all columns, with ``distance_km``.

    Points go to unit-sphere cubes whose side is the chord of ``radius_km``. A
    chord never exceeds its arc, so a partner lies in one of the 27 cubes around
    a point's cube. A point is sent to its own cube and, as far as they are in reach, to half of the others, which
    brings every two cubes together once; the exact haversine test follows. Cubes
    with more than ``bucket_size`` points are split, as channels are, so that a task compares
    only a part of them. Poles and the date line need no special case.
    """
    size = chord_for_km(radius_km, radius_earth_km) * (1.0 + 1e-9)
    x, y, z = unit_vector("lat", "lon")
    pts = positions.where("lat IS NOT NULL AND lon IS NOT NULL").select(F.struct(*positions.columns).alias("_row"), "user_id", _cell(x, y, z, size).alias("_cell"))
    half = [step for step in itertools.product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]
    on_sphere = (v.alias(name) for v, name in zip(unit_vector("_row.lat", "_row.lon"), ("_x", "_y", "_z")))
    sent = cubes_in_reach(pts.select("*", *on_sphere), size, half)
    large = _large_groups(pts, "_cell", bucket_size)
    left = _in_blocks(sent, large, "_cell", "user_id").select(
        F.col("_row").alias("_a"), (F.col("_home") == F.col("_cell")).alias("_own"), "_cell", F.col("_i").alias("_p"), F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_q")
    )
    right = _in_blocks(pts, large, "_cell", "user_id").select(
        F.col("_row").alias("_z"), "_cell", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_p"), F.col("_i").alias("_q")
    )
    return (
        left.join(right, ["_cell", "_p", "_q"])
        .where((~F.col("_own") & (F.col("_a.user_id") != F.col("_z.user_id"))) | (F.col("_a.user_id") < F.col("_z.user_id")))
        .where(closer_than("_a", "_z", radius_km, radius_earth_km))
        .withColumn("distance_km", haversine_km("_a.lat", "_a.lon", "_z.lat", "_z.lon", radius_earth_km))
    )


def nearby_pairs(
    positions: DataFrame, radius_km: float = 1.0, radius_earth_km: float = EARTH_RADIUS_KM, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Pairs of positions strictly closer than ``radius_km``, found by a grid equi-join."""
    if radius_km <= 0:
        return positions.sparkSession.createDataFrame([], "user_left bigint, user_right bigint, distance_km double")
    return _near(positions.select("user_id", "lat", "lon"), radius_km, radius_earth_km, bucket_size).select(*_pair("_a", "_z"), "distance_km")


def _people(positions: DataFrame, described: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per user with all that a pair is judged by, checkpointed; ``described`` has the channel sets."""
    return checkpointed(positions.join(described, "user_id").join(contact_lists(contacts), "user_id", "left"))


def _judged(people: DataFrame, radius_km: float) -> DataFrame:
    """Rows of ``_near`` whose users share a channel and were never in contact.

    Everything a pair is judged by travels with its users, so nearby pairs, far more than users, are
    never moved or stored.
    """
    return _near(people, radius_km).where(shares_a_channel("_a", "_z") & ~have_met("_a", "_z"))


def _recommended(positions: DataFrame, described: DataFrame, contacts: DataFrame, radius_km: float) -> DataFrame:
    return _judged(_people(positions, described, contacts), radius_km)


def recommendable(positions: DataFrame, members: DataFrame, contacts: DataFrame) -> DataFrame:
    """Users with all that ``pairs_among`` judges them by, and the further columns of ``positions``."""
    return _people(positions, channel_sets(members), contacts)


def pairs_among(people: DataFrame, radius_km: float = 1.0, unlike: DataFrame | None = None) -> DataFrame:
    """Pairs of ``recommended_pairs`` from the users that ``recommendable`` gives.

    With ``unlike``, the same users at another time, pairs are left out if they are recommended at both times
    and neither user's position, nor a further column of it, is another. So to compare two times only few pairs are moved.
    """
    more = [c for c in people.columns if c not in ("user_id", "lat", "lon", "large", "others", "channels", "met")]
    if unlike is not None:
        place = F.struct("lat", "lon", *more)
        then = unlike.select("user_id", place.alias("_place"), F.struct("user_id", "large", "others", "met").alias("_then"))
        both = people.join(then, "user_id", "left").withColumn("_then", F.when(F.col("_place").eqNullSafe(place), F.col("_then")))
        people = checkpointed(both.drop("_place"))
    near = _judged(people, radius_km)
    if unlike is not None:
        stayed = F.col("_a._then").isNotNull() & F.col("_z._then").isNotNull()
        near = near.where(~F.coalesce(stayed & shares_a_channel("_a._then", "_z._then") & ~have_met("_a._then", "_z._then"), F.lit(False)))
    a_is_left = F.col("_a.user_id") < F.col("_z.user_id")
    return near.select(*_pair("_a", "_z"), "distance_km", *(F.when(a_is_left, F.col(f"_a.{c}")).otherwise(F.col(f"_z.{c}")).alias(c) for c in more))


def recommended_pairs(positions: DataFrame, members: DataFrame, contacts: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Users nearby who share a channel and were never in contact: ``user_left, user_right, distance_km``.

    Further columns of ``positions`` are added as they are for the left user.
    """
    return pairs_among(recommendable(positions, members, contacts), radius_km)


def contact_sets(contacts: DataFrame, popular: int = POPULAR) -> DataFrame:
    """Each user's contacts in a form in which two users are quick to compare: ``user_id, degree, contacts, via``.

    ``contacts`` lists the contacts of users with at most ``popular`` of them and is null for the few others. For
    each of those, ``via`` tells how many of the user's contacts are theirs too.
    """
    both = contacts.select(F.explode(F.expr("array(struct(user_left AS user_id, user_right AS other), struct(user_right AS user_id, user_left AS other))")).alias("_e")).select("_e.*")
    sets = both.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"), F.collect_list("other").alias("contacts"))
    sets = sets.withColumn("contacts", F.when(F.col("degree") <= popular, F.col("contacts")))
    famous = both.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > popular).select("user_id")
    known_by = both.join(famous, "user_id").select("other", F.col("user_id").alias("_famous"))
    via = both.join(known_by, "other").where("user_id <> _famous").groupBy("user_id", "_famous").agg(F.count(F.lit(1)).alias("_n"))
    return sets.join(via.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("_famous", "_n"))).alias("via")), "user_id", "left")


def common_contacts(a: str, z: str, popular: int = POPULAR) -> Column:
    """How many contacts two users, structs with the columns of ``contact_sets``, have in common."""
    via = lambda one, other: F.try_element_at(F.col(f"{one}.via"), F.col(f"{other}.user_id"))
    listed = F.size(F.array_intersect(f"{a}.contacts", f"{z}.contacts")).cast("long")
    both = F.col(f"{a}.contacts").isNotNull() & F.col(f"{z}.contacts").isNotNull()
    found = F.when(both, listed).when(F.col(f"{z}.degree") > popular, via(a, z)).when(F.col(f"{a}.degree") > popular, via(z, a))
    return F.coalesce(found, F.lit(0).cast("long"))


def compared_pairs(positions: DataFrame, members: DataFrame, contacts: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Pairs of ``recommended_pairs`` with what their users have in common.

    ``user_left, user_right, distance_km, shared_channels, jaccard, common_contacts, min_degree, max_degree``; for each
    further column ``x`` of ``positions``, ``same_x`` tells whether it is the same for both.
    """
    described = channel_sets(members).join(contact_sets(contacts), "user_id", "left")
    near = _recommended(positions, described, contacts, radius_km).withColumn("shared_channels", shared_channels("_a", "_z").cast("long"))
    degrees = [F.coalesce(f"{side}.degree", F.lit(0)) for side in ("_a", "_z")]
    return near.select(
        *_pair("_a", "_z"),
        "distance_km",
        "shared_channels",
        (F.col("shared_channels") / (F.col("_a.channels") + F.col("_z.channels") - F.col("shared_channels"))).alias("jaccard"),
        common_contacts("_a", "_z").alias("common_contacts"),
        F.least(*degrees).alias("min_degree"),
        F.greatest(*degrees).alias("max_degree"),
        *((F.col(f"_a.{c}") == F.col(f"_z.{c}")).alias(f"same_{c}") for c in positions.columns if c not in ("user_id", "lat", "lon")),
    )


def suggestions(pairs: DataFrame, positions: DataFrame, members: DataFrame, contacts: DataFrame, top: int = 10) -> DataFrame:
    """The best ``top`` suggestions of each user: ``user_id, rank, suggested_id, common_contacts, shared_channels, distance_km``.

    Each row of ``pairs`` (``user_left, user_right``) suggests either user to the other. More common
    contacts come first, then more shared channels, the shorter distance and the smaller id.
    What two users have in common is counted from the list of the one with the shorter list, so
    a very popular user's contacts or a collector's channels are never paired with all others.
    """
    both = lambda e: e.select(F.col("user_left").alias("user_id"), F.col("user_right").alias("item")).unionByName(
        e.select(F.col("user_right").alias("user_id"), F.col("user_left").alias("item"))
    )

    def in_common(lists: DataFrame, name: str) -> DataFrame:
        size = lists.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        of = lambda side: size.select(F.col("user_id").alias(f"user_{side}"), F.col("_n").alias(f"_{side}"))
        sized = pairs.join(of("left"), "user_left").join(of("right"), "user_right")
        shorter = F.col("_left") <= F.col("_right")
        asked = sized.select("user_left", "user_right", F.when(shorter, F.col("user_left")).otherwise(F.col("user_right")).alias("user_id"), F.when(shorter, F.col("user_right")).otherwise(F.col("user_left")).alias("_other"))
        listed = asked.join(lists, "user_id").select("user_left", "user_right", F.col("_other").alias("user_id"), "item")
        return listed.join(lists, ["user_id", "item"], "left_semi").groupBy("user_left", "user_right").agg(F.count(F.lit(1)).alias(name))

    at = lambda side: positions.select(F.col("user_id").alias(f"user_{side}"), F.struct("lat", "lon").alias(f"_at_{side}"))
    described = (
        pairs.join(in_common(both(contacts), "common_contacts"), ["user_left", "user_right"], "left")
        .join(in_common(members.select("user_id", F.col("channel_id").alias("item")), "shared_channels"), ["user_left", "user_right"], "left")
        .join(at("left"), "user_left")
        .join(at("right"), "user_right")
        .withColumn("distance_km", haversine_km("_at_left.lat", "_at_left.lon", "_at_right.lat", "_at_right.lon"))
    )
    return best_suggestions(described, top)


def best_suggestions(pairs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` suggestions of each user, in the order of ``suggestions``, from pairs with what their users have in common."""
    way = lambda user, other: F.struct(F.col(user).alias("user_id"), F.col(other).alias("suggested_id"))
    each = pairs.select(
        F.explode(F.array(way("user_left", "user_right"), way("user_right", "user_left"))).alias("_way"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("common_contacts", "shared_channels")),
        "distance_km",
    ).select("_way.*", "common_contacts", "shared_channels", "distance_km")
    # Spark keeps only the first rows of each user before it moves them, so a user with many suggestions is no large task.
    best = Window.partitionBy("user_id").orderBy(F.desc("common_contacts"), F.desc("shared_channels"), "distance_km", "suggested_id")
    ranked = each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("user_id", "rank", "suggested_id", "common_contacts", "shared_channels", "distance_km")

"""Listing state and changes from the at-least-once change feed ``listing_events``.

A listing's history is its events ordered by ``(event_time, seq)``.  Replayed events are identical rows
with the same ``seq``; operators note how they treat them.  Last-state questions (current listings,
stale listings, reconciliation) are answered with one partial aggregation per listing -- the maximum
of a struct that starts with ``(event_time, seq)`` -- so copies collapse map-side and a listing with
very many events never needs a sort of its own.  Sequential questions (changes, relists, price history,
days on market, weekly inventory) are ordered scans per listing that split very active listings into ranges
(``rentflow.operators.sequences``), so no listing is ever ordered in one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions import city_key, days_between, strip_ws, utc_instant, utc_month
from rentflow.operators.sequences import HOT_ROWS, RANGE_ROWS, next_row, previous_row, scan_before, split_hot_keys

UPSERT = "upsert"
DELETE = "delete"
# Columns of a listing's current state, in table order.
STATE_COLUMNS = ("city", "state", "price", "sqfeet", "beds", "baths", "housing_type")
# Columns whose change starts a new version of a listing.
VERSION_COLUMNS = ("price", "sqfeet", "beds", "baths", "housing_type")

_BEFORE = Window.unboundedPreceding
_KEY = ["listing_id"]
_TIME_ORDER = ["event_time", "seq"]


def last_events(events: DataFrame, columns: Sequence[str] = STATE_COLUMNS, before: Column | None = None) -> DataFrame:
    """Per listing its last event by ``(event_time, seq)``: ``listing_id``, ``op``, ``event_time``, ``seq``
    and ``columns``; only events where ``before`` holds take part.  Replays change nothing."""
    rows = events if before is None else events.where(before)
    last = F.max(F.struct("event_time", "seq", "op", *columns)).alias("last")
    state = rows.groupBy("listing_id").agg(last)
    return state.select("listing_id", *[F.col(f"last.{c}").alias(c) for c in ("op", "event_time", "seq", *columns)])


def current_listings(events: DataFrame, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """Listings whose last event is an upsert, with that upsert's columns as they are."""
    last = last_events(events, columns).where(F.col("op") == UPSERT)
    return last.select(
        "listing_id", *columns, F.col("event_time").alias("last_event_time"), F.col("seq").alias("last_seq")
    )


def monitor_changes(
    events: DataFrame,
    hot_rows: int = HOT_ROWS,
    range_rows: int = RANGE_ROWS,
    with_city: bool = False,
    with_prices: bool = False,
) -> DataFrame:
    """The change monitor's output: ``listing_id, seq, event_time, change``.

    Events are taken in arrival (``seq``) order per listing.  An event no newer by ``(event_time, seq)``
    than one already applied is ignored, so late events and replays emit nothing.  An applied upsert of
    an absent listing is ``new``; of a present one with a different price (null-safe) ``modified``; an
    applied delete of a present listing is ``deleted``.  Listings with very many events are scanned in
    ranges (see ``rentflow.operators.sequences``).  ``with_city`` adds the listing's raw ``city``: the
    upsert's own, or for a deletion the city of the upsert it removes.  ``with_prices`` adds
    ``old_price`` (the price before the change, null for ``new``) and ``new_price`` (the price after,
    null for ``deleted``).
    """
    ev = events.select("listing_id", "seq", "event_time", "op", "price", *(["city"] if with_city else []))
    ev, split = split_hot_keys(ev, _KEY, F.col("seq"), hot_rows, range_rows)
    stamp = F.struct("event_time", "seq")
    ev = scan_before(ev, _KEY, ["seq"], stamp, "max", "_newest", split=split)
    applied = ev.where(F.col("_newest").isNull() | (stamp > F.col("_newest")))
    presence = F.when(F.col("op") == UPSERT, True).when(F.col("op") == DELETE, False)
    applied = scan_before(applied, _KEY, ["seq"], presence, "last", "_present", split=split)
    carried = [F.col("price").alias("p")] + ([F.col("city").alias("c")] if with_city else [])
    upsert_price = F.when(F.col("op") == UPSERT, F.struct(*carried))
    applied = scan_before(applied, _KEY, ["seq"], upsert_price, "last", "_prior", split=split)
    is_upsert, is_delete = F.col("op") == UPSERT, F.col("op") == DELETE
    was = F.coalesce(F.col("_present"), F.lit(False))
    change = (
        F.when(is_upsert & ~was, "new")
        .when(is_upsert & ~F.col("price").eqNullSafe(F.col("_prior.p")), "modified")
        .when(is_delete & was, "deleted")
    )
    out = applied.withColumn("change", change).where(F.col("change").isNotNull())
    extra = []
    if with_city:
        extra.append(F.when(F.col("change") == "deleted", F.col("_prior.c")).otherwise(F.col("city")).alias("city"))
    if with_prices:
        extra.append(F.when(F.col("change") != "new", F.col("_prior.p")).alias("old_price"))
        extra.append(F.when(F.col("change") != "deleted", F.col("price")).alias("new_price"))
    return out.select("listing_id", "seq", "event_time", "change", *extra)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def lifecycle_funnel(
    changes: DataFrame, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS, events: DataFrame | None = None
) -> DataFrame:
    """Market turnover per city key and UTC month from the change monitor's output (``with_city``).

    A listing's first ``new`` is a publication and every later ``new`` a relist.  Each removal carries
    its days on market since the ``new`` that opened its spell, and each relist its days off the market
    since the preceding removal.  Columns: ``city, month, n_published, n_relisted, n_modified,
    n_removed, avg_days_on_market, avg_days_off_market``; cities are trimmed and lower-cased, and
    changes without a city are left out.  The scans per listing split very active listings into
    ranges, and the counts are partial aggregations, so neither a hot listing nor a hot city meets in
    one task.  Passing the ``events`` the changes came from lets the hot-listing check count events
    (a plain scan) instead of computing the changes twice.
    """
    stats = None if events is None else events.select("listing_id", "seq")
    ch, split = split_hot_keys(changes, _KEY, F.col("seq"), hot_rows, range_rows, stats_from=stats)
    ch = scan_before(ch, _KEY, ["seq"], F.lit(1), "sum", "_n_before", split=split)
    opened = F.when(F.col("change") == "new", F.col("event_time"))
    ch = scan_before(ch, _KEY, ["seq"], opened, "last", "_listed_at", split=split)
    closed = F.when(F.col("change") == "deleted", F.col("event_time"))
    ch = scan_before(ch, _KEY, ["seq"], closed, "last", "_removed_at", split=split)
    is_new, is_removal = F.col("change") == "new", F.col("change") == "deleted"
    is_relist = is_new & (F.col("_n_before") > 0)
    on_market = F.when(is_removal, days_between(F.col("_listed_at"), F.col("event_time")))
    off_market = F.when(is_relist, days_between(F.col("_removed_at"), F.col("event_time")))
    keyed = ch.select(
        city_key(F.col("city")).alias("city"),
        utc_month(F.col("event_time")).alias("month"),
        "change",
        is_relist.alias("_relist"),
        on_market.alias("_on"),
        off_market.alias("_off"),
    ).where(F.col("city").isNotNull())
    return keyed.groupBy("city", "month").agg(
        _count_if((F.col("change") == "new") & ~F.col("_relist")).alias("n_published"),
        _count_if(F.col("_relist")).alias("n_relisted"),
        _count_if(F.col("change") == "modified").alias("n_modified"),
        _count_if(F.col("change") == "deleted").alias("n_removed"),
        F.avg("_on").alias("avg_days_on_market"),
        F.avg("_off").alias("avg_days_off_market"),
    )


def listing_versions(events: DataFrame, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every version of every listing with the time span it was valid.

    In ``(event_time, seq)`` order, a version starts at an upsert that is the listing's first event, follows a delete, or
    differs (null-safe) from the upsert before it in a tracked column.  It ends at the next version or delete; the last
    one of a listing on the market has no end.  Replays need no removal: a copy directly follows its original and equals it.
    Both scans run over ranges of very active listings, so no listing is ordered in one task as a whole.
    """
    columns = ["listing_id", "seq", "event_time", "op", "city", *VERSION_COLUMNS]
    ev = events.where(F.col("op").isin(UPSERT, DELETE)).select(*columns)
    ev, split = split_hot_keys(ev, _KEY, F.unix_micros("event_time"), hot_rows, range_rows)
    ev = previous_row(ev, _KEY, _TIME_ORDER, ["op", *VERSION_COLUMNS], "_prev", split)
    same = F.coalesce(F.col("_prev.op") == UPSERT, F.lit(False))
    for c in VERSION_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    bounds = ev.where((F.col("op") == DELETE) | ~same).drop("_prev")
    bounds = next_row(bounds, _KEY, _TIME_ORDER, ["event_time"], "_after", split).where(F.col("op") == UPSERT)
    return bounds.select("listing_id", "seq", F.col("event_time").alias("valid_from"), F.col("_after.event_time").alias("valid_to"), "city", *VERSION_COLUMNS)


def price_history(events: DataFrame, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Upserts whose price differs (null-safe) from the listing's preceding upsert.

    Replays need no removal: a copy directly follows its original and has the same price.
    """
    ups = events.where(F.col("op") == UPSERT).select("listing_id", "seq", "event_time", "price")
    ups, split = split_hot_keys(ups, _KEY, F.unix_micros("event_time"), hot_rows, range_rows)
    ups = previous_row(ups, _KEY, _TIME_ORDER, ["price"], "_prev", split)
    changed = F.col("_prev").isNotNull() & ~F.col("price").eqNullSafe(F.col("_prev.price"))
    return ups.where(changed).select(
        "listing_id", "seq", "event_time", F.col("_prev.price").alias("old_price"), F.col("price").alias("new_price")
    )


def relists(events: DataFrame, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Upserts that find their listing absent after it had been present, with the time it was off.

    Replays need no removal: a copied delete follows a delete and a copied upsert follows an upsert,
    so neither changes presence.
    """
    ev = events.where(F.col("op").isin(UPSERT, DELETE)).select("listing_id", "seq", "event_time", "op")
    ev, split = split_hot_keys(ev, _KEY, F.unix_micros("event_time"), hot_rows, range_rows)
    ev = previous_row(ev, _KEY, _TIME_ORDER, ["op"], "_prev", split)
    removal = F.when((F.col("op") == DELETE) & (F.col("_prev.op") == UPSERT), F.col("event_time"))
    ev = scan_before(ev, _KEY, _TIME_ORDER, removal, "last", "_removed_at", split=split)
    is_relist = (F.col("op") == UPSERT) & (F.col("_prev.op") == DELETE) & F.col("_removed_at").isNotNull()
    return ev.where(is_relist).select(
        "listing_id",
        "seq",
        F.col("_removed_at").alias("deleted_at"),
        F.col("event_time").alias("relisted_at"),
        days_between(F.col("_removed_at"), F.col("event_time")).alias("days_off"),
    )


def time_on_market(
    events: DataFrame, hot_rows: int = HOT_ROWS, range_rows: int = RANGE_ROWS, with_city: bool = False
) -> DataFrame:
    """First upsert time per listing and the first delete at or after it, with the days between.

    Events are scanned in time order with upserts before deletes at equal times, so a delete counts
    once any upsert at or before its time has been seen; one aggregation per listing then takes both
    times.  No join, so a listing with very many deletes is never gathered in one task.  ``with_city`` adds
    the raw ``city`` of the first upsert by ``(event_time, seq)``.
    """
    city = ["city"] if with_city else []
    ev = events.where(F.col("op").isin(UPSERT, DELETE)).select("listing_id", "seq", "event_time", "op", *city)
    ev = ev.withColumn("_o", F.when(F.col("op") == UPSERT, 0).otherwise(1))
    ev, split = split_hot_keys(ev, _KEY, F.unix_micros("event_time"), hot_rows, range_rows)
    listed = (F.col("op") == UPSERT).cast("int")
    ev = scan_before(ev, _KEY, ["event_time", "_o", "seq"], listed, "max", "_listed", split=split)
    is_upsert = F.col("op") == UPSERT
    removal = (F.col("op") == DELETE) & (F.col("_listed") == 1)
    per_listing = ev.groupBy("listing_id").agg(
        F.min(F.when(is_upsert, F.col("event_time"))).alias("first_listed"),
        F.min(F.when(removal, F.col("event_time"))).alias("removed_at"),
        *[F.min(F.when(is_upsert, F.struct("event_time", "seq", c))).getField(c).alias(c) for c in city],
    )
    out = per_listing.where(F.col("first_listed").isNotNull())
    return out.select(
        "listing_id", "first_listed", "removed_at", days_between(F.col("first_listed"), F.col("removed_at")).alias("days"), *city
    )


def stale_listings(events: DataFrame, as_of: str, idle_days: float = 30.0) -> DataFrame:
    """Listings present as of ``as_of`` whose last change is more than ``idle_days`` old."""
    cutoff = utc_instant(as_of)
    last = last_events(events, [], before=F.col("event_time") < cutoff).where(F.col("op") == UPSERT)
    idle = days_between(F.col("event_time"), cutoff)
    return last.where(idle > idle_days).select(
        "listing_id", F.col("event_time").alias("last_event_time"), idle.alias("days_idle")
    )


def weekly_inventory(
    events: DataFrame,
    first_week: str,
    last_week: str,
    step_days: int = 7,
    hot_rows: int = HOT_ROWS,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Active listings per city key at every instant ``first_week + k * step`` up to ``last_week``.

    Each upsert is in force from its time until the listing's next event; it adds one listing to its
    city from the first instant after it to the last instant not after the next event.  Only these
    +1/-1 deltas are aggregated and summed over instants per city, and each running count is expanded to
    the instants it covers, so no listing is ever multiplied by the number of weeks.
    """
    step = step_days * 86_400_000_000
    start = F.unix_micros(utc_instant(first_week))
    last_k = F.floor((F.unix_micros(utc_instant(last_week)) - start) / F.lit(step))
    ev = events.select("listing_id", "seq", "event_time", "op", "city")
    ev, split = split_hot_keys(ev, _KEY, F.unix_micros("event_time"), hot_rows, range_rows)
    ev = next_row(ev, _KEY, _TIME_ORDER, ["event_time"], "_after", split).withColumn("_next", F.col("_after.event_time"))
    ev = ev.where(F.col("op") == UPSERT)
    ev = ev.withColumn("city", city_key(F.col("city"))).where(F.col("city").isNotNull())
    k_first = F.greatest(F.floor((F.unix_micros("event_time") - start) / F.lit(step)) + 1, F.lit(0))
    k_next = F.floor((F.unix_micros("_next") - start) / F.lit(step))
    k_last = F.least(F.coalesce(k_next, last_k), last_k)
    spans = ev.select("city", k_first.alias("k0"), k_last.alias("k1")).where(F.col("k0") <= F.col("k1"))
    deltas = spans.select("city", F.explode(F.array(
        F.struct(F.col("k0").alias("k"), F.lit(1).alias("d")),
        F.struct((F.col("k1") + 1).alias("k"), F.lit(-1).alias("d")),
    )).alias("e")).select("city", "e.k", "e.d")
    per_k = deltas.groupBy("city", "k").agg(F.sum("d").alias("d"))
    by_k = Window.partitionBy("city").orderBy("k")
    running = per_k.withColumn("n_active", F.sum("d").over(by_k.rowsBetween(_BEFORE, 0)))
    running = running.withColumn("_until", F.coalesce(F.lead("k").over(by_k) - 1, last_k))
    running = running.where((F.col("n_active") > 0) & (F.col("k") <= last_k))
    weeks = running.select("city", "n_active", F.explode(F.sequence("k", F.least("_until", last_k))).alias("k"))
    week_start = F.timestamp_micros((start + F.col("k") * F.lit(step)).cast("long"))
    return weeks.select(week_start.alias("week_start"), "city", F.col("n_active").cast("long").alias("n_active"))


def reconcile_snapshot(snapshots: DataFrame, events: DataFrame, snapshot_date: str) -> DataFrame:
    """Listings in only one of a snapshot and the feed state at the end of its day, or priced differently.

    The snapshot rows of that date and the feed's events before the next midnight are aggregated
    together per listing in one shuffle: the snapshot price, and the feed's last event by
    ``(event_time, seq)``.
    """
    next_midnight = F.timestamp_micros(F.unix_micros(utc_instant(snapshot_date)) + F.lit(86_400_000_000))
    snap = snapshots.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")).select(
        "listing_id", F.struct(F.col("price").alias("p")).alias("_snap"), F.lit(None).alias("_ev")
    )
    feed = events.where(F.col("event_time") < next_midnight).select(
        "listing_id", F.lit(None).alias("_snap"), F.struct("event_time", "seq", "op", F.col("price").alias("p")).alias("_ev")
    )
    both = snap.unionByName(feed, allowMissingColumns=False).groupBy("listing_id").agg(
        F.max("_snap").alias("_snap"), F.max("_ev").alias("_ev")
    )
    in_snapshot = F.col("_snap").isNotNull()
    in_feed = F.coalesce(F.col("_ev.op") == UPSERT, F.lit(False))
    snapshot_price = F.when(in_snapshot, F.col("_snap.p"))
    event_price = F.when(in_feed, F.col("_ev.p"))
    status = (
        F.when(in_snapshot & ~in_feed, "only_snapshot")
        .when(~in_snapshot & in_feed, "only_events")
        .when(in_snapshot & in_feed & ~snapshot_price.eqNullSafe(event_price), "price_differs")
    )
    out = both.select("listing_id", status.alias("status"), snapshot_price.alias("snapshot_price"), event_price.alias("event_price"))
    return out.where(F.col("status").isNotNull())


def validate_events(events: DataFrame) -> DataFrame:
    """Every event with ``valid`` and the first failing rule as ``reason`` (null when valid)."""
    op, price = F.col("op"), F.col("price")
    upsert = op == UPSERT
    blank_city = F.col("city").isNull() | (strip_ws(F.col("city")) == "")
    reason = (
        F.when(~op.isin(UPSERT, DELETE) | op.isNull(), "bad_op")
        .when(upsert & blank_city, "missing_city")
        .when(upsert & price.isNull(), "missing_price")
        .when(upsert & (F.isnan(price) | (price <= 0)), "bad_price")
        .when(upsert & F.col("sqfeet").isNotNull() & (F.col("sqfeet") <= 0), "bad_sqfeet")
    )
    return events.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def price_drops(history: DataFrame, min_drop: float = 0.10) -> DataFrame:
    """Price changes that cut a positive asking price by more than ``min_drop`` (a share of the old price)."""
    share = (F.col("old_price") - F.col("new_price")) / F.col("old_price")
    drops = history.where((F.col("old_price") > 0) & F.col("new_price").isNotNull()).withColumn("drop_share", share)
    return drops.where(F.col("drop_share") > min_drop)

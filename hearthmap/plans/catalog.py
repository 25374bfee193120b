"""Named analytics over a folder of landed tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the landed
Parquet tables, and returns a lazy DataFrame. Parameters that the jobs take
(load day, site origins, boxes) default to the values the daily runs use;
the underlying operators take them explicitly.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmap.operators import alerts as AL
from hearthmap.operators import commute as C
from hearthmap.operators import comparables as CP
from hearthmap.operators import current as CUR
from hearthmap.operators import enrich as EN
from hearthmap.operators import profiles as PR
from hearthmap.operators import regions as RG
from hearthmap.operators import rental_clean as RC
from hearthmap.operators import sale_clean as SC
from hearthmap.operators.ranking import with_positions
from hearthmap.operators import layers_ops as LO
from hearthmap.operators import report as RP
from hearthmap.operators import stats as ST
from hearthmap.plans import jobs as JB
from hearthmap.session import materialize, run_folder
from hearthmap.sources import layers as L
from hearthmap.sources import pages as PG
from hearthmap.sources import store_csv as CSV
from hearthmap.sources.tables import read_table

# Site origins that the feeds' relative links belong to.
SALE_ORIGIN = "https://www.realtor.ca"
RENTAL_ORIGIN = "https://www.rentfaster.ca"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _latest_scrape_day(spark: SparkSession, base_dir: str, feed: str) -> dt.date:
    return CUR.latest_day(_t(spark, base_dir, feed), "scrape_day")


# --- for-sale cleaning --------------------------------------------------------


def sale_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-vacant raw for-sale records as named text columns, values unchanged."""
    return SC.sale_flatten(_t(spark, base_dir, "sale_feed"))


def sale_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """For-sale records a clean load refuses, with the first failing check."""
    return SC.sale_rejects(_t(spark, base_dir, "sale_feed"))


def sale_daily_snapshots(spark: SparkSession, base_dir: str, sale_origin: str = SALE_ORIGIN) -> DataFrame:
    """Every landed for-sale record cleaned into typed day snapshots, repeats collapsed."""
    return SC.sale_daily_snapshots(_t(spark, base_dir, "sale_feed"), sale_origin)


def sale_day_snapshot(spark: SparkSession, base_dir: str, day, sale_origin: str = SALE_ORIGIN) -> DataFrame:
    """One day's snapshot rows, cleaning only that day's raw rows."""
    feed = _t(spark, base_dir, "sale_feed").where(F.col("scrape_day") == F.lit(day))
    return SC.sale_daily_snapshots(feed, sale_origin)


def sale_current_table(spark: SparkSession, base_dir: str, load_day=None, sale_origin: str = SALE_ORIGIN) -> DataFrame:
    """The for-sale listings of one load day (default: the latest), one row per id, with points."""
    day = load_day or _latest_scrape_day(spark, base_dir, "sale_feed")
    return CUR.sale_current(sale_day_snapshot(spark, base_dir, day, sale_origin), day)[0]


# --- rental cleaning ------------------------------------------------------------


def rental_keep_housing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental records that are housing with a vacancy, columns renamed, values unchanged."""
    return RC.rental_keep_housing(_t(spark, base_dir, "rental_feed"))


def rental_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental records a clean load refuses, with the first failing check."""
    return RC.rental_rejects(_t(spark, base_dir, "rental_feed"))


def rental_daily_snapshots(spark: SparkSession, base_dir: str, rental_origin: str = RENTAL_ORIGIN) -> DataFrame:
    """Every kept rental record cleaned into typed day snapshots (no de-duplication)."""
    return RC.rental_daily_snapshots(_t(spark, base_dir, "rental_feed"), rental_origin)


def first_seen_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-seen date of every rental unit on every load it is present in."""
    return CUR.first_seen_history(rental_daily_snapshots(spark, base_dir)).drop("load_no")


def first_seen_resets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental units whose first-seen date restarted after missing loads."""
    return CUR.first_seen_resets(CUR.first_seen_history(rental_daily_snapshots(spark, base_dir)))


def rental_current_table(
    spark: SparkSession, base_dir: str, load_day=None, rental_origin: str = RENTAL_ORIGIN
) -> DataFrame:
    """The rental units of one load day, one row per unit, with first-seen dates."""
    day = load_day or _latest_scrape_day(spark, base_dir, "rental_feed")
    feed = _t(spark, base_dir, "rental_feed").where(F.col("scrape_day") <= F.lit(day))
    snaps = RC.rental_daily_snapshots(feed, rental_origin)
    history = CUR.first_seen_history(snaps)
    return CUR.rental_current(snaps, day, history)[0]


# --- location layers -------------------------------------------------------------


def isochrone_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated travel-time areas, one polygon set and bounding box per key."""
    return L.isochrone_zones(_t(spark, base_dir, "isochrones"))


def flood_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flood map parts of both scenarios, labelled, kept separate."""
    return L.flood_zones(_t(spark, base_dir, "flood_features"))


def store_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store points from the place-search responses, repeats kept."""
    return L.store_points(_t(spark, base_dir, "store_search"))


def places_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commute destinations as rows, latitude and longitude split out."""
    return L.places_load(_t(spark, base_dir, "places"))


def layer_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location-layer rows refused on load, with reasons."""
    return L.layer_rejects(
        _t(spark, base_dir, "isochrones"), _t(spark, base_dir, "flood_features"), _t(spark, base_dir, "store_search")
    )


_LAYER_TABLES = ["places", "isochrones", "flood_features", "store_search"]
_layer_cache: dict[tuple, EN.Layers] = {}


def _layer_files_key(spark: SparkSession, base_dir: str) -> tuple:
    """Identity of the layer inputs: their files' paths, sizes and times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [spark.sparkContext.applicationId, base_dir]
    for name in _LAYER_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):  # only an index that needs this layer will miss it
            continue
        for st in fs.listStatus(path) if fs.getFileStatus(path).isDirectory() else [fs.getFileStatus(path)]:
            parts.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(parts)


def layers(spark: SparkSession, base_dir: str) -> EN.Layers:
    """Indexes over the location layers, each built once per session and layer files.

    The layers are small, fixed-size tables that change rarely, while every
    enrichment reads them; their indexes are checkpointed, so reusing them
    across queries of one session is safe for as long as the files are
    unchanged (the key includes their sizes and modification times).
    """
    key = _layer_files_key(spark, base_dir)
    hit = _layer_cache.get(key)
    if hit is None:
        hit = EN.Layers(
            lambda: isochrone_zones(spark, base_dir),
            lambda: flood_zones(spark, base_dir),
            lambda: store_points(spark, base_dir),
            lambda: _t(spark, base_dir, "places"),
        )
        _layer_cache[key] = hit
    return hit


# --- spatial features of current for-sale listings ----------------------------


def point_in_zone(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Every (current for-sale listing, travel-time area) pair with the listing strictly inside."""
    cur = sale_current_table(spark, base_dir, load_day).select("mls_id", "lon", "lat")
    found = EN.with_inside_zones(cur, layers(spark, base_dir).zones)
    return found.select("mls_id", F.explode("_inside").alias("z")).select(
        "mls_id", "z.place_name", "z.commute_mode", "z.cutoff_time"
    )


def _inside_for_current(spark: SparkSession, base_dir: str, load_day) -> tuple[DataFrame, list[str]]:
    cur = sale_current_table(spark, base_dir, load_day).select("mls_id", "lon", "lat")
    lay = layers(spark, base_dir)
    return EN.with_inside_zones(cur, lay.zones), lay.places


def commute_flags(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Inside-or-not per current listing, place, commute mode and cutoff."""
    found, places = _inside_for_current(spark, base_dir, load_day)
    return C.commute_flags_long(found, "mls_id", "_inside", places)


def commute_band(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Smallest containing cutoff per current listing, place and commute mode, as a band label."""
    found, places = _inside_for_current(spark, base_dir, load_day)
    return C.commute_band_long(found, "mls_id", "_inside", places)


def commute_pivot(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """All commute flags and bands of each current listing as two maps."""
    found, places = _inside_for_current(spark, base_dir, load_day)
    return found.select(
        "mls_id",
        C.flags_map(F.col("_inside"), places).alias("flags"),
        C.bands_map(F.col("_inside"), places).alias("bands"),
    )


def flood_risk(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Flood class of each current for-sale listing."""
    cur = sale_current_table(spark, base_dir, load_day).select("mls_id", "lon", "lat")
    return EN.with_flood_risk(cur, layers(spark, base_dir).flood).select("mls_id", "flood_risk")


def nearest_store(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Closest store and its great-circle distance for each current for-sale listing."""
    cur = materialize(sale_current_table(spark, base_dir, load_day).select("mls_id", "lon", "lat"))
    return EN.with_nearest_store(cur, layers(spark, base_dir).stores).select(
        "mls_id", "grocery_store_name", "m_to_grocery"
    )


def sale_enriched_wide(spark: SparkSession, base_dir: str, load_day=None, lay: EN.Layers | None = None) -> DataFrame:
    """The wide for-sale table: current listings with commute maps, nearest store and flood class."""
    lay = lay or layers(spark, base_dir)
    return materialize(EN.enrich(materialize(sale_current_table(spark, base_dir, load_day)), lay))


def rental_enriched_wide(spark: SparkSession, base_dir: str, load_day=None, lay: EN.Layers | None = None) -> DataFrame:
    """The wide rental table: current units with commute maps, nearest store and flood class."""
    lay = lay or layers(spark, base_dir)
    return materialize(EN.enrich(materialize(rental_current_table(spark, base_dir, load_day)), lay))


# --- saved searches ------------------------------------------------------------------


def _searched_wide(
    spark: SparkSession, base_dir: str, profiles: list[PR.Profile], load_day=None, lay: EN.Layers | None = None
) -> DataFrame:
    """The wide rows that the profiles, all of one feed, may match: price, rooms
    and the like are tested before the listings are located."""
    table = sale_current_table if profiles[0].feed == "sale" else rental_current_table
    candidates = PR.open_to(table(spark, base_dir, load_day), profiles)
    return materialize(EN.enrich(materialize(candidates), lay or layers(spark, base_dir)))


def _profile(spark: SparkSession, base_dir: str, profile: PR.Profile, load_day=None) -> DataFrame:
    return PR.run_profile(_searched_wide(spark, base_dir, [profile], load_day), profile)


def profile_sale_commuter(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Saved search: mid-priced family homes within the set commute limits, newest first."""
    return _profile(spark, base_dir, PR.COMMUTER, load_day)


def profile_sale_compact(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Saved search: smaller homes or apartments near one workplace by car, newest first."""
    return _profile(spark, base_dir, PR.COMPACT, load_day)


def profile_sale_large(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Saved search: large houses near the centre, away from one place, newest first."""
    return _profile(spark, base_dir, PR.LARGE, load_day)


def profile_rental(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Saved search: dog-friendly two-bath rentals within the commute limits, newest first."""
    return _profile(spark, base_dir, PR.RENTAL, load_day)


def sale_by_recency(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """All current for-sale listings ordered by their latest insert or price change."""
    cur = sale_current_table(spark, base_dir, load_day).select("mls_id", "mls_insert_dt", "price_change_dt")
    ranked = with_positions(cur, PR.sale_order())
    return ranked.select("position", "mls_id", PR.sale_recency().alias("recency"))


def rental_by_recency(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """All current rental units ordered by first-seen date."""
    cur = rental_current_table(spark, base_dir, load_day).select("rfaster_id", "first_seen_dt")
    return with_positions(cur, PR.rental_order()).select("position", "rfaster_id", "first_seen_dt")


def _all_matches(wide_sale: DataFrame | None, wide_rental: DataFrame | None) -> DataFrame:
    """Every profile's matches with position and newest flag, labelled by profile.

    All profiles' matches are ranked by one shared sort (positions restart per
    profile), and the latest recency per profile is a one-row-per-profile
    table joined back by broadcast.
    """
    parts = []
    todo = []
    if wide_sale is not None:
        todo += [(p, wide_sale) for p in PR.SALE_PROFILES]
    if wide_rental is not None:
        todo += [(p, wide_rental) for p in PR.RENTAL_PROFILES]
    for p, wide in todo:
        m = PR.matches(wide, p)
        if p.feed == "sale":
            rows = m.select(
                F.col("mls_id").alias("_sale_id"),
                F.lit(None).cast("string").alias("_rental_id"),
                PR.sale_recency().alias("_recency"),
                "link",
                "price",
                "flood_risk",
            )
        else:
            rows = m.select(
                F.lit(None).cast("bigint").alias("_sale_id"),
                F.col("rfaster_id").alias("_rental_id"),
                F.col("first_seen_dt").cast("timestamp_ntz").alias("_recency"),
                "link",
                "price",
                "flood_risk",
            )
        parts.append(rows.withColumn("profile", F.lit(p.name)))
    if not parts:
        return None
    union = parts[0]
    for r in parts[1:]:
        union = union.unionByName(r)
    order = [F.col("_recency").desc_nulls_first(), F.col("_sale_id").asc(), F.col("_rental_id").asc()]
    ranked = with_positions(union, order, partition_by=["profile"])
    top = ranked.groupBy("profile").agg(F.max("_recency").alias("_top"))
    return ranked.join(F.broadcast(top), "profile", "left").select(
        "profile",
        F.coalesce(F.col("_sale_id").cast("string"), F.col("_rental_id")).alias("listing_id"),
        "position",
        "link",
        "price",
        "flood_risk",
        F.coalesce(F.col("_recency") == F.col("_top"), F.lit(False)).alias("newest"),
    )


def sale_newest(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Each for-sale profile's matches tied at its latest recency; needs no ranking."""
    wide = _searched_wide(spark, base_dir, PR.SALE_PROFILES, load_day)
    out = None
    for p in PR.SALE_PROFILES:
        m = PR.matches(wide, p).select("mls_id", "mls_insert_dt", "price_change_dt")
        rows = PR.newest(m, p).select(F.lit(p.name).alias("profile"), "mls_id", "recency")
        out = rows if out is None else out.unionByName(rows)
    return out


def rental_newest(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """The rental profile's matches tied at its latest first-seen day."""
    wide = _searched_wide(spark, base_dir, PR.RENTAL_PROFILES, load_day)
    m = PR.matches(wide, PR.RENTAL).select("rfaster_id", "first_seen_dt")
    return PR.newest(m, PR.RENTAL).select("rfaster_id", F.col("recency").alias("first_seen_dt"))


def all_profile_matches(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Every saved search's matches with position and newest flag."""
    lay = layers(spark, base_dir)
    return _all_matches(
        _searched_wide(spark, base_dir, PR.SALE_PROFILES, load_day, lay),
        _searched_wide(spark, base_dir, PR.RENTAL_PROFILES, load_day, lay),
    )


def profile_views(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Store every saved search's matches, register its view, and report what each view shows."""
    root = run_folder(spark, "profile-views")
    lay = layers(spark, base_dir)
    PR.save_matches(_searched_wide(spark, base_dir, PR.SALE_PROFILES, load_day, lay), "sale", root)
    PR.save_matches(_searched_wide(spark, base_dir, PR.RENTAL_PROFILES, load_day, lay), "rental", root)
    shown = [
        spark.table(name).agg(F.count("*").alias("matches"), F.min("price").cast("double").alias("lowest_price")).select(
            F.lit(name).alias("view_name"), "*", F.array(*map(F.lit, sorted(spark.table(name).columns))).alias("column_names")
        )
        for name in PR.register_profile_views(spark, root)
    ]
    return reduce(DataFrame.unionByName, shown)


def match_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alerts of all load days: each home once for each saved search, on the first day that it matches."""
    root, lay = run_folder(spark, "alerts"), layers(spark, base_dir)
    matches = AL.daily_matches(sale_daily_snapshots(spark, base_dir), "sale", lay).unionByName(
        AL.daily_matches(rental_daily_snapshots(spark, base_dir), "rental", lay)
    )
    return AL.send_alerts(spark, matches, root)


# --- layers, tiles and the street network ----------------------------------------

# The invented city's box (degrees) and the search grid the stored store
# searches were cut from.
CITY_BOX = {"west": -97.42, "east": -96.96, "south": 44.11, "north": 44.43}
SEARCH_STEPS = 20

# Zone keys the saved searches test, used as the default zone selection.
PROFILE_ZONE_KEYS = [
    ("north_campus", "CAR", 30),
    ("east_plant", "CAR", 40),
    ("city_centre", "WALK, TRANSIT", 40),
    ("east_plant", "CAR", 20),
    ("city_centre", "CAR", 25),
    ("city_centre", "WALK", 30),
    ("lake_club", "CAR", 10),
]


def select_zones(spark: SparkSession, base_dir: str, keys: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Travel-time areas named by a selection of keys (default: those the saved searches test)."""
    sel = spark.createDataFrame(PROFILE_ZONE_KEYS if keys is None else keys, "place_name string, commute_mode string, cutoff_time int")
    return L.select_zones(isochrone_zones(spark, base_dir), sel)


def bbox_filter(
    spark: SparkSession,
    base_dir: str,
    load_day=None,
    box: dict | None = None,
    price_min: float | None = None,
    price_max: float | None = None,
    listing_types: list[str] | None = None,
) -> DataFrame:
    """Current for-sale listings inside a box (default: the city box), optionally by price and type."""
    b = box or CITY_BOX
    cur = sale_current_table(spark, base_dir, load_day)
    return ST.bbox_filter(cur, b["west"], b["east"], b["south"], b["north"], price_min, price_max, listing_types)


def clip_complete_ways(spark: SparkSession, base_dir: str, box: dict | None = None) -> DataFrame:
    """Street ways with a node inside the box, with all their nodes in order."""
    b = box or CITY_BOX
    return LO.clip_complete_ways(
        _t(spark, base_dir, "street_nodes"), _t(spark, base_dir, "street_ways"), b["west"], b["east"], b["south"], b["north"]
    )


def store_grid_tiles(spark: SparkSession, base_dir: str, box: dict | None = None, steps: int = SEARCH_STEPS) -> DataFrame:
    """The place-search grid tiles with corners and whether each was searched."""
    b = box or CITY_BOX
    return LO.store_grid_tiles(
        spark, _t(spark, base_dir, "store_search"), b["west"], b["east"], b["south"], b["north"], steps
    )


def saturated_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results per search tile and whether the source's cap may have cut them."""
    return LO.saturated_tiles(_t(spark, base_dir, "store_search"))


# Time zone the departure times are written in.
TRAVEL_TZ = "America/Edmonton"


def travel_requests(spark: SparkSession, base_dir: str, run_date=None, tz: str = TRAVEL_TZ) -> DataFrame:
    """Travel-time areas to request, with time budgets and departure times."""
    day = run_date or _latest_scrape_day(spark, base_dir, "sale_feed")
    return LO.travel_requests(_t(spark, base_dir, "places"), day, tz)


# What travel-time areas are wanted by, beside the modes that are requested daily: driving in traffic.
TRAFFIC_MODE = "azure_car"


def travel_area_gaps(spark: SparkSession, base_dir: str, run_date: dt.date = dt.date(2026, 6, 29), tz: str = TRAVEL_TZ) -> DataFrame:
    """Travel-time areas that are wanted but not stored in usable form, ready to request."""
    modes = [*C.REQUEST_MODES, TRAFFIC_MODE]
    return LO.travel_area_gaps(_t(spark, base_dir, "places"), _t(spark, base_dir, "isochrones"), run_date, tz, modes)


def store_density_by_tile(spark: SparkSession, base_dir: str, box: dict | None = None, steps: int = SEARCH_STEPS) -> DataFrame:
    """Stores per search tile and square kilometre, and those that the tile's own search missed."""
    b = box or CITY_BOX
    return LO.store_density_by_tile(
        _t(spark, base_dir, "store_search"), store_points(spark, base_dir), b["west"], b["east"], b["south"], b["north"], steps
    )


def area_scorecard(spark: SparkSession, base_dir: str, load_day=None, box: dict | None = None, steps: int = SEARCH_STEPS) -> DataFrame:
    """Each part of the city: commute bands, flood class and nearest store at its
    centre, and the homes for sale in it with their median price."""
    b = box or CITY_BOX
    edges = (b["west"], b["east"], b["south"], b["north"], steps)
    centre = [((F.col(lo) + F.col(hi)) / 2).alias(name) for lo, hi, name in (("west", "east", "lon"), ("south", "north", "lat"))]
    scored = EN.enrich(LO.grid_tiles(spark, *edges).select("tile_no", *centre), layers(spark, base_dir))
    homes = LO.assign_tiles(sale_current_table(spark, base_dir, load_day), "lon", "lat", *edges).where("tile_no is not null")
    per_tile = homes.groupBy("tile_no").agg(F.count("*").alias("listings"), F.median("price").alias("median_price"))
    return scored.join(per_tile, "tile_no", "left").na.fill({"listings": 0}).select(
        "tile_no", "lon", "lat", "bands", "flood_risk", "grocery_store_name", "m_to_grocery", "listings", "median_price"
    )


def dissolve_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flood scenario as one region: its closed rings, holes too, one row per corner."""
    return RG.dissolve_zones(flood_zones(spark, base_dir), layers(spark, base_dir).flood, EN.FLOOD_PERIODS)


# --- reports over features and feeds ---------------------------------------------


def zone_listing_counts(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Current for-sale listings and their mean price inside each travel-time area."""
    cur = sale_current_table(spark, base_dir, load_day)
    zones = isochrone_zones(spark, base_dir)
    pairs = EN.with_inside_zones(cur.select("mls_id", "lon", "lat"), layers(spark, base_dir).zones).select(
        "mls_id", F.explode("_inside").alias("z")
    ).select("mls_id", "z.*")
    return ST.zone_listing_counts(zones, pairs, cur)


def store_catchment(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Listings that have each store as nearest, with mean and largest distance."""
    return ST.store_catchment(nearest_store(spark, base_dir, load_day))


def scrape_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages and records per feed and scrape day."""
    return ST.scrape_days(_t(spark, base_dir, "sale_feed"), _t(spark, base_dir, "rental_feed"))


def page_price_ceiling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed for-sale page's top price and the next page's price floor."""
    return ST.page_price_ceiling(_t(spark, base_dir, "sale_feed"))


# Time of day of the scheduled cleaning run, after both feeds have landed.
CLEANING_RUN_TIME = "02:00:00"


def late_pages(spark: SparkSession, base_dir: str, run_time: str = CLEANING_RUN_TIME) -> DataFrame:
    """Pages with rows landed after their day's scheduled cleaning run."""
    return ST.late_pages(_t(spark, base_dir, "sale_feed"), _t(spark, base_dir, "rental_feed"), run_time)


def repeated_listing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids with several cleaned rows on a day, per feed."""
    return ST.repeated_listing_ids(sale_daily_snapshots(spark, base_dir), rental_daily_snapshots(spark, base_dir))


def sale_duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scrape day: raw, vacant, refused and kept for-sale rows."""
    feed = _t(spark, base_dir, "sale_feed")
    snap, rejects = SC.sale_clean(feed, SALE_ORIGIN)
    return ST.sale_duplicate_counts(feed, rejects, snap)


def listing_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When every listing of both feeds came and went, the loads it missed, and its first and last price."""
    sale = ST.listing_lifetimes(sale_daily_snapshots(spark, base_dir), "sale", "mls_id")
    return sale.unionByName(ST.listing_lifetimes(rental_daily_snapshots(spark, base_dir), "rental", "rfaster_id"))


def price_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """For-sale price cuts between consecutive days a listing was seen."""
    return ST.price_drops(sale_daily_snapshots(spark, base_dir))


def price_comparables(spark: SparkSession, base_dir: str, load_day=None, radius_m: float = 2000.0) -> DataFrame:
    """Each current for-sale listing's price per square foot against that of similar homes nearby."""
    return CP.price_comparables(sale_current_table(spark, base_dir, load_day), radius_m)


def rental_supply(spark: SparkSession, base_dir: str, load_day=None, recent_days: int = 7) -> DataFrame:
    """Current rental units per neighbourhood with approximate median price and share new."""
    day = load_day or _latest_scrape_day(spark, base_dir, "rental_feed")
    snap = RC.rental_daily_snapshots(
        _t(spark, base_dir, "rental_feed").where(F.col("scrape_day") == F.lit(day)), RENTAL_ORIGIN
    )
    return ST.rental_supply(snap, rental_current_table(spark, base_dir, day), recent_days)


# --- jobs that write, run in a fresh folder under the shared checkpoint folder ---


def snapshot_for_day(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Write the for-sale day snapshots, then read one day's partition only."""
    root = run_folder(spark, "snapshots")
    feed = _t(spark, base_dir, "sale_feed")
    JB.write_day_snapshots("sale", feed, SALE_ORIGIN, root, JB.END_OF_TIME, force=False)
    snaps = JB.read_snapshots(spark, root, "sale")
    d = day or CUR.latest_day(snaps, "scrape_dt")
    return JB.read_snapshot_day(spark, root, "sale", d).select(*SC.SNAPSHOT_COLUMNS)


def raw_pages_land(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land both feeds as compressed JSON pages; returns records per page."""
    root = run_folder(spark, "landing")
    sale = PG.land_pages(_t(spark, base_dir, "sale_feed"), "sale", root)
    rental = PG.land_pages(_t(spark, base_dir, "rental_feed"), "rental", root)
    return sale.unionByName(rental)


def raw_pages_scan(spark: SparkSession, base_dir: str, days: list | None = None) -> DataFrame:
    """Land the for-sale pages, then read them back as raw records."""
    root = run_folder(spark, "landing")
    PG.land_pages(_t(spark, base_dir, "sale_feed"), "sale", root)
    return PG.scan_pages(spark, root, "sale", days)


def store_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store points written as CSV with a header and read back with a schema."""
    path = run_folder(spark, "stores-csv")
    return CSV.store_csv_roundtrip(store_points(spark, base_dir), path)


def location_layers_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and store every location layer; rows written and refused per layer."""
    root = run_folder(spark, "layers")
    return JB.location_layers_load(
        spark,
        _t(spark, base_dir, "places"),
        _t(spark, base_dir, "isochrones"),
        _t(spark, base_dir, "flood_features"),
        _t(spark, base_dir, "store_search"),
        root,
    )


def default_backfill_runs(spark: SparkSession, base_dir: str) -> list[tuple[dt.datetime, bool]]:
    """Two scheduled runs: mid-span and after the last day, both unforced.

    Pages landing after their day's first run are ignored by the second
    run, as the daily schedule would.
    """
    days = _t(spark, base_dir, "sale_feed").agg(F.min("scrape_day").alias("a"), F.max("scrape_day").alias("b")).first()
    mid = days["a"] + (days["b"] - days["a"]) / 2
    run_at = dt.time.fromisoformat(CLEANING_RUN_TIME)
    return [(dt.datetime.combine(mid, run_at), False), (dt.datetime.combine(days["b"], run_at), False)]


def snapshot_backfill(spark: SparkSession, base_dir: str, runs: list[tuple[dt.datetime, bool]] | None = None) -> DataFrame:
    """Apply backfill runs (default: two scheduled runs) and report who wrote each day."""
    root = run_folder(spark, "backfill")
    feeds = {
        "sale": (_t(spark, base_dir, "sale_feed"), SALE_ORIGIN),
        "rental": (_t(spark, base_dir, "rental_feed"), RENTAL_ORIGIN),
    }
    return JB.snapshot_backfill(spark, feeds, default_backfill_runs(spark, base_dir) if runs is None else runs, root)


def _daily(spark: SparkSession, base_dir: str, feed: str, load_day, origin: str) -> DataFrame:
    root = run_folder(spark, f"daily-{feed}")
    raw = _t(spark, base_dir, f"{feed}_feed")
    day = load_day or CUR.latest_day(raw, "scrape_day")
    lay = layers(spark, base_dir)
    return JB.daily_refresh(spark, feed, raw, day, origin, root, lay)


def daily_sale_refresh(spark: SparkSession, base_dir: str, load_day=None, sale_origin: str = SALE_ORIGIN) -> DataFrame:
    """The daily for-sale job end to end for one day; returns its saved-search rows."""
    return _daily(spark, base_dir, "sale", load_day, sale_origin)


def daily_rental_refresh(
    spark: SparkSession, base_dir: str, load_day=None, rental_origin: str = RENTAL_ORIGIN
) -> DataFrame:
    """The daily rental job end to end for one day; returns its saved-search rows."""
    return _daily(spark, base_dir, "rental", load_day, rental_origin)


def candidate_report(spark: SparkSession, base_dir: str, load_day=None) -> DataFrame:
    """Publish all and newest matches per profile as HTML tables."""
    root = run_folder(spark, "reports")
    lay = layers(spark, base_dir)
    wide_sale = _searched_wide(spark, base_dir, PR.SALE_PROFILES, load_day, lay)
    wide_rental = _searched_wide(spark, base_dir, PR.RENTAL_PROFILES, load_day, lay)
    _, sale_reports = JB.profile_outputs(wide_sale, PR.SALE_PROFILES)
    _, rental_reports = JB.profile_outputs(wide_rental, PR.RENTAL_PROFILES)
    return RP.write_reports(sale_reports + rental_reports, f"{root}/reports")

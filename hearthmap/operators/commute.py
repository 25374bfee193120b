"""Commute flags and bands from travel-time areas.

A listing is tested against every zone once (see :mod:`spatial`); the result
is an array of the zone keys that contain it. Flags, bands and their
one-row-per-listing maps are all derived from that array with column
expressions, so the listing table is never multiplied by the zone count
unless the long form is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Travel modes that get commute flags and bands, as the zone source writes them.
COMMUTE_MODES = ["CAR", "WALK, TRANSIT", "WALK"]
# Every mode a travel-time area is requested for.
REQUEST_MODES = ["CAR", "WALK, TRANSIT", "WALK", "BICYCLE", "WALK, BICYCLE, TRANSIT"]
# Travel-time cutoffs in minutes: 10, 15, .., 60.
CUTOFFS = list(range(10, 61, 5))
OVER_BAND = "over_60_or_unknown"


def mode_label(mode: str) -> str:
    """``"WALK, TRANSIT"`` -> ``"walk_transit"``."""
    return mode.replace(", ", "_").lower()


def flag_name(place: str, mode: str, cutoff: int) -> str:
    return f"{place}_{mode_label(mode)}_{cutoff}"


def band_name(place: str, mode: str) -> str:
    return f"{place}_{mode_label(mode)}_time"


def place_names(places: DataFrame) -> list[str]:
    """Names of the commute destinations.

    They name the keys of every listing's flags and bands, so they are needed
    on the driver, like the explicit values of a pivot.
    """
    names = places.select("place_name").where(F.col("place_name").isNotNull()).distinct()
    return sorted(r["place_name"] for r in names.collect())


def flag_keys(places: list[str]) -> list[tuple[str, str, int]]:
    return [(p, m, c) for p in places for m in COMMUTE_MODES for c in CUTOFFS]


def _mode_label_col(mode: Column) -> Column:
    return F.lower(F.replace(mode, F.lit(", "), F.lit("_")))


def flags_map(inside: Column, places: list[str]) -> Column:
    """map<flag name, inside?> with every place, commute mode and cutoff.

    An all-false map of every flag name is merged by key with a map of the
    flags the listing's zones set, so each row does one pass over its zones
    and one over the flag names.
    """
    keys = flag_keys(places)
    names = [flag_name(*k) for k in keys]
    all_false = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.lit(False)] * len(names)))
    flagged = F.filter(
        inside,
        lambda z: z["commute_mode"].isin(*COMMUTE_MODES)
        & z["cutoff_time"].isin(*CUTOFFS)
        & z["place_name"].isin(*places),
    )
    set_names = F.array_distinct(
        F.transform(
            flagged,
            lambda z: F.concat_ws(
                "_", z["place_name"], _mode_label_col(z["commute_mode"]), z["cutoff_time"].cast("string")
            ),
        )
    )
    set_map = F.map_from_arrays(set_names, F.transform(set_names, lambda n: F.lit(True)))
    return F.map_zip_with(all_false, set_map, lambda k, a, b: F.coalesce(b, F.lit(False)))


def band_value(inside: Column, place: str, mode: str) -> Column:
    cut = F.array_min(
        F.transform(
            F.filter(
                inside,
                lambda z: (z["place_name"] == F.lit(place))
                & (z["commute_mode"] == F.lit(mode))
                & z["cutoff_time"].isin(*CUTOFFS),
            ),
            lambda z: z["cutoff_time"],
        )
    )
    return F.when(cut.isNotNull(), F.format_string("up_to_%d_min", cut)).otherwise(F.lit(OVER_BAND))


def bands_map(inside: Column, places: list[str]) -> Column:
    names, values = [], []
    for p in places:
        for m in COMMUTE_MODES:
            names.append(F.lit(band_name(p, m)))
            values.append(band_value(inside, p, m))
    return F.map_from_arrays(F.array(*names), F.array(*values))


def commute_flags_long(points: DataFrame, id_col: str, inside: str, places: list[str]) -> DataFrame:
    """One row per listing, place, commute mode and cutoff with ``inside``.

    The flags map is built once per listing and exploded; a literal map from
    flag name to its (place, mode, cutoff) key restores the key columns.
    """
    keys = F.create_map(
        *[
            x
            for p, m, c in flag_keys(places)
            for x in (
                F.lit(flag_name(p, m, c)),
                F.struct(F.lit(p).alias("place_name"), F.lit(m).alias("commute_mode"), F.lit(c).alias("cutoff_time")),
            )
        ]
    )
    exploded = points.select(id_col, F.explode(flags_map(F.col(inside), places)).alias("_name", "inside"))
    return exploded.select(
        id_col,
        keys[F.col("_name")]["place_name"].alias("place_name"),
        keys[F.col("_name")]["commute_mode"].alias("commute_mode"),
        keys[F.col("_name")]["cutoff_time"].alias("cutoff_time"),
        "inside",
    )


def commute_band_long(points: DataFrame, id_col: str, inside: str, places: list[str]) -> DataFrame:
    """One row per listing, place and commute mode with its band label."""
    entries = []
    for p in places:
        for m in COMMUTE_MODES:
            entries.append(
                F.struct(
                    F.lit(p).alias("place_name"),
                    F.lit(m).alias("commute_mode"),
                    band_value(F.col(inside), p, m).alias("band"),
                )
            )
    return points.select(id_col, F.explode(F.array(*entries)).alias("b")).select(
        id_col, "b.place_name", "b.commute_mode", "b.band"
    )

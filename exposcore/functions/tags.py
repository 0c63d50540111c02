"""Map tag rules.

Tag matching is exact and case-sensitive: ``Park`` or ``house `` do not
match. The outdoor lists come in two forms. The *applied* form keeps the
lists as the scoring system has always applied them, misspellings
included (``picinc``, ``orcahrd``, ``resevoir``), with ``allotments``
never matching and ``landuse`` also matching any value that starts with
``greenfield``. The *documented* form corrects them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# building values that make a building a house (exact match).
RESIDENTIAL_BUILDINGS = [
    "house", "apartment", "detached", "semidetached", "terraced", "condominium", "dormitory",
    "bungalow", "chalet", "cabin", "cottage", "duplex", "flat", "houseboat", "hut", "maisonette",
    "mansion", "mews", "mobile_home", "semidetached_house", "terraced_house", "retirement_home",
    "town_house", "villa", "yurt",
]

# Tags of a map point that make it a point of interest (any value, even empty).
POI_KEYS = ["amenity", "shop", "leisure", "office", "tourism", "sport", "religion", "historic"]

# Outdoor leisure values, applied form (with its misspelling "picinc").
OUTDOOR_LEISURE = [
    "park", "beach_resort", "dog_park", "fishing", "garden", "marina", "golf_course",
    "miniature_golf", "nature_reserve", "outdoor_seating", "pitch", "playground", "resort",
    "slipway", "sports_centre", "sports_center", "stadium", "summer_camp", "swimming_area",
    "track", "picinc", "picnic_site",
]
# Outdoor area, place and tourism values (same in both forms).
OUTDOOR_AREA = ["yes"]
OUTDOOR_PLACE = ["farm", "square"]
OUTDOOR_TOURISM = ["camp_pitch", "camp_site", "caravan_site", "picnic_site", "theme_park", "zoo"]
# Outdoor landuse values, applied form (with "orcahrd" and "resevoir").
OUTDOOR_LANDUSE = [
    "farmland", "farmyard", "flowerbed", "forest", "meadow", "orcahrd", "vineyard", "aquaculture",
    "basin", "resevoir", "salt_pond", "grass", "plant_nursery", "recreation_ground", "religious",
    "village_green", "winter_sports",
]
OUTDOOR_LANDUSE_PREFIX = "greenfield"

# Corrections of the documented form.
DOCUMENTED_LEISURE_EXTRA = ["allotments", "picnic"]
DOCUMENTED_LANDUSE_FIXES = {"orcahrd": "orchard", "resevoir": "reservoir"}

# Administrative divisions, by place or by boundary.
ADMIN_PLACES = ["neighbourhood", "county", "municipality"]
ADMIN_BOUNDARIES = ["administrative", "postal_code"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def is_poi() -> Column:
    return _any([F.col(k).isNotNull() for k in POI_KEYS])


def is_building() -> Column:
    """Any non-null building tag counts, even ``no``."""
    return F.col("building").isNotNull()


def is_residential() -> Column:
    return F.coalesce(F.col("building").isin(RESIDENTIAL_BUILDINGS), F.lit(False))


def outdoor_lists(documented: bool) -> dict[str, list[str]]:
    leisure = list(OUTDOOR_LEISURE)
    landuse = list(OUTDOOR_LANDUSE)
    if documented:
        leisure = leisure + DOCUMENTED_LEISURE_EXTRA
        landuse = [DOCUMENTED_LANDUSE_FIXES.get(v, v) for v in landuse] + [OUTDOOR_LANDUSE_PREFIX]
    return {
        "leisure": leisure,
        "area": OUTDOOR_AREA,
        "place": OUTDOOR_PLACE,
        "tourism": OUTDOOR_TOURISM,
        "landuse": landuse,
    }


def is_outdoor(documented: bool = False) -> Column:
    """Null building, null boundary, and a matching outdoor tag."""
    rule = matches_outdoor(outdoor_lists(documented))
    if documented:
        return rule
    prefix = F.coalesce(F.col("landuse").startswith(OUTDOOR_LANDUSE_PREFIX), F.lit(False))
    return rule | (F.col("building").isNull() & F.col("boundary").isNull() & prefix)


def matches_outdoor(lists: dict[str, list[str]]) -> Column:
    """Null building, null boundary, and a tag with one of its listed values or any ``natural`` tag."""
    conds = [F.coalesce(F.col(k).isin(v), F.lit(False)) for k, v in lists.items()]
    conds.append(F.col("natural").isNotNull())
    return F.col("building").isNull() & F.col("boundary").isNull() & _any(conds)


def is_admin_division() -> Column:
    return F.coalesce(F.col("place").isin(ADMIN_PLACES), F.lit(False)) | F.coalesce(
        F.col("boundary").isin(ADMIN_BOUNDARIES), F.lit(False)
    )

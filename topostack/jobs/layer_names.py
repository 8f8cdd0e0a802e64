"""Layer names and filter predicates used by specific jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

BUILDINGS_LAYER = "BGT_PND_pand"
HOUSE_NUMBERS_LAYER = "BGT_LBL_huisnummer"
STREET_NAMES_LAYER = "BGT_LBL_straatnaam"

# The built-up blocks of the 1:10,000 map.
BLOCKS_DATASET, BLOCKS = "kbk10", "GBW_bouwblok"

RAIL_PREFIX = "BGT_SPR_"
ROAD_PREFIX = "BGT_WGL_"
WATER_PREFIX = "BGT_WDL_"


def in_layer(name: str) -> Column:
    return col("layer") == name


def has_layer_prefix(prefix: str) -> Column:
    return col("layer").startswith(prefix)

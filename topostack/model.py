"""Constants and catalog metadata types shared across the library."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

# The Dutch national grid, in metres. Every stored geometry is tagged with this SRID.
SRID = 28992

# The large-scale dataset and its well-known columns.
DETAIL_DATASET = "bgt"
GEOMETRY = "geometrie"
LEVEL = "relatievehoogteligging"
OBJECT_ID = "identificatie_lokaalid"
OBJECT_KEY = ("layer", OBJECT_ID)

# The columns that an import adds to every layer, before names are restored.
FEATURE_KEY = "ogc_fid"
SOURCE_GEOMETRY = "geom"

ENVELOPE = ("xmin", "ymin", "xmax", "ymax")
Rectangle = tuple[float, float, float, float]

# Geometry kinds; each covers both the single-part and the multi-part type.
POINT, LINE, POLYGON = 1, 2, 3

# Kinds of relation in a dataset.
TABLE, VIEW, REJECTS = "table", "view", "rejects"


@dataclass(frozen=True)
class Field:
    """A column's exact logical name, SQL type and physical name."""

    name: str
    data_type: str
    stored_as: str


@dataclass(frozen=True)
class Relation:
    """A layer table, level view or rejects table of a dataset.

    ``folder`` is relative to the warehouse root and is ``None`` while there are no stored rows.
    ``family`` and ``lvl`` are set for views only. An empty view with ``last_lvl`` represents all
    levels from ``lvl`` through ``last_lvl``, so any run of empty levels needs one catalog entry.
    """

    dataset: str
    kind: str
    name: str
    fields: tuple[Field, ...]
    folder: str | None = None
    lookup_columns: tuple[str, ...] = ()
    family: str | None = None
    lvl: int | None = None
    last_lvl: int | None = None

    @property
    def attributes(self) -> tuple[Field, ...]:
        """The non-geometry columns."""
        return tuple(field for field in self.fields if field.data_type != "BINARY")

    @property
    def levels(self) -> range:
        """The levels that this entry covers; empty for a table."""
        last = self.lvl if self.last_lvl is None else self.last_lvl
        return range(0) if self.lvl is None else range(self.lvl, last + 1)

    def at_level(self, lvl: int) -> Relation:
        return replace(self, name=view_name(self.family, lvl), lvl=lvl, last_lvl=None)

    def named(self, name: str) -> Relation | None:
        """Return the relation with this exact name, or ``None`` if this entry does not cover it."""
        if self.last_lvl is None:
            return self if name == self.name else None
        match = re.fullmatch(
            re.escape(view_name(self.family, 0)[:-1]) + r"(0|_?[1-9]\d*)", name
        )
        lvl = match and int(match[1].replace("_", "-"))
        return self.at_level(lvl) if match and lvl in self.levels else None

    def field(self, name: str) -> Field | None:
        """Return the field with this exact name, or ``None`` if there is none."""
        return next((field for field in self.fields if field.name == name), None)

    @classmethod
    def from_json(cls, entry: dict) -> Relation:
        """Deserialize a relation from the output of ``dataclasses.asdict``."""
        fields = tuple(Field(**field) for field in entry["fields"])
        return cls(
            **{
                **entry,
                "fields": fields,
                "lookup_columns": tuple(entry["lookup_columns"]),
            }
        )


def view_name(family: str, lvl: int) -> str:
    """Return a level view's name, e.g. ``spoor_lijn_2`` for level -2 and ``spoor_lijn2`` for 2."""
    return f"{family}{lvl}".replace("-", "_")


def to_stored_fields(columns: Iterable[tuple[str, str]]) -> tuple[Field, ...]:
    """Choose physical names for ``(name, type)`` columns.

    A column keeps its name unless it collides with an earlier one (Spark is case-insensitive) or
    starts with an underscore, the prefix reserved for helper columns.
    """
    fields, used_names = [], set()
    for name, data_type in columns:
        stored_as = name if name[:1] not in ("", "_") else f"col{name}"
        while stored_as.lower() in used_names:
            stored_as += "_"
        used_names.add(stored_as.lower())
        fields.append(Field(name, data_type, stored_as))
    return tuple(fields)

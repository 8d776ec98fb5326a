"""The railway data model: declared schemas, keys, references and rules.

Every table is described once by a :class:`TableSpec`; the integrity checks, the
change jobs and the loaders read the specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()

# Default stored in stations.address when a form leaves the address blank
# ("address not given").
ADDRESS_PLACEHOLDER = "Адрес не указан"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to the key of ``parent``."""

    child: str
    column: str
    parent: str
    cascade: bool = False

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    generated_key: bool
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STATIONS = TableSpec(
    "stations",
    _struct(("station_id", L), ("name", S), ("inn", S), ("address", S), ("staff_count", I)),
    key=("station_id",),
    generated_key=True,
    required=("station_id", "name"),
    unique=("inn",),
    max_length={"name": 150, "inn": 12},
    defaults={"address": ADDRESS_PLACEHOLDER, "staff_count": 0},
)
TRAIN_TYPES = TableSpec(
    "train_types",
    _struct(("train_type_id", L), ("type_name", S)),
    key=("train_type_id",),
    generated_key=True,
    required=("train_type_id", "type_name"),
    unique=("type_name",),
    max_length={"type_name": 100},
)
POSITIONS = TableSpec(
    "positions",
    _struct(("position_id", L), ("position_name", S)),
    key=("position_id",),
    generated_key=True,
    required=("position_id", "position_name"),
    unique=("position_name",),
    max_length={"position_name": 100},
)
CREWS = TableSpec(
    "crews",
    _struct(("crew_id", L), ("crew_name", S)),
    key=("crew_id",),
    generated_key=True,
    required=("crew_id", "crew_name"),
    unique=("crew_name",),
    max_length={"crew_name": 100},
)
TRAINS = TableSpec(
    "trains",
    _struct(("train_id", L), ("station_id", L), ("train_type_id", L), ("name", S)),
    key=("train_id",),
    generated_key=True,
    required=("train_id", "station_id", "train_type_id", "name"),
    max_length={"name": 100},
)
STAFF = TableSpec(
    "staff",
    _struct(("inn", S), ("station_id", L), ("full_name", S), ("position_id", L), ("crew_id", L)),
    key=("inn",),
    generated_key=False,
    required=("inn", "station_id", "full_name", "position_id"),
    max_length={"inn": 12, "full_name": 200},
)
ROUTES = TableSpec(
    "routes",
    _struct(
        ("route_id", L),
        ("owner_station_id", L),
        ("train_id", L),
        ("departure_station_id", L),
        ("arrival_station_id", L),
        ("departure_time", TS),
        ("arrival_time", TS),
        ("crew_id", L),
    ),
    key=("route_id",),
    generated_key=True,
    required=(
        "route_id",
        "owner_station_id",
        "train_id",
        "departure_station_id",
        "arrival_station_id",
        "departure_time",
        "arrival_time",
    ),
)
ROUTE_DATA = TableSpec(
    "route_data",
    _struct(
        ("route_id", L),
        ("stop_number", I),
        ("station_id", L),
        ("arrival_time", TS),
        ("departure_time", TS),
    ),
    key=("route_id", "stop_number"),
    generated_key=False,
    required=("route_id", "stop_number", "station_id"),
)

# Load order: every parent comes before its children.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (STATIONS, TRAIN_TYPES, POSITIONS, CREWS, TRAINS, STAFF, ROUTES, ROUTE_DATA)
}

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("trains", "station_id", "stations"),
    ForeignKey("trains", "train_type_id", "train_types"),
    ForeignKey("staff", "station_id", "stations"),
    ForeignKey("staff", "position_id", "positions"),
    ForeignKey("staff", "crew_id", "crews"),
    ForeignKey("routes", "owner_station_id", "stations"),
    ForeignKey("routes", "train_id", "trains"),
    ForeignKey("routes", "departure_station_id", "stations"),
    ForeignKey("routes", "arrival_station_id", "stations"),
    ForeignKey("routes", "crew_id", "crews"),
    ForeignKey("route_data", "route_id", "routes", cascade=True),
    ForeignKey("route_data", "station_id", "stations"),
)

# Reference tables keep their scale-1 size however large the rest grows, so a
# broadcast of their keys is bounded by construction.
BOUNDED_TABLES = frozenset({"stations", "train_types", "positions"})

_IMAGE = _struct(
    ("inn", S), ("station_id", L), ("full_name", S), ("position_id", L), ("crew_id", L)
)

STAFF_CHANGES_SCHEMA = _struct(
    ("change_id", L),
    ("op", S),
    ("changed_at", TS),
    ("received_at", TS),
    ("before", _IMAGE),
    ("after", _IMAGE),
)
STATION_REQUESTS_SCHEMA = _struct(
    ("request_id", L),
    ("name", S),
    ("inn", S),
    ("address", S),
    ("trains", T.ArrayType(_struct(("train_type_id", L), ("name", S)), True)),
    ("submitted_at", TS),
)
ROUTE_EDIT_FIELDS = (
    "route_id",
    "owner_station_id",
    "train_id",
    "departure_station_id",
    "arrival_station_id",
    "departure_time",
    "arrival_time",
    "crew_id",
)
ROUTE_EDITS_SCHEMA = _struct(
    ("edit_id", L),
    ("action", S),
    *[(c, S) for c in ROUTE_EDIT_FIELDS],
    ("edited_at", TS),
)
DELETE_REQUESTS_SCHEMA = _struct(
    ("request_id", L),
    ("table_name", S),
    ("key_value", S),
    ("stop_number", S),
    ("requested_at", TS),
)

CHANGE_INPUTS: dict[str, T.StructType] = {
    "staff_changes": STAFF_CHANGES_SCHEMA,
    "station_requests": STATION_REQUESTS_SCHEMA,
    "route_edits": ROUTE_EDITS_SCHEMA,
    "delete_requests": DELETE_REQUESTS_SCHEMA,
}

VIOLATIONS_SCHEMA = _struct(("table_name", S), ("rule", S), ("row_key", S))


def schema_of(name: str) -> T.StructType:
    if name in TABLES:
        return TABLES[name].schema
    return CHANGE_INPUTS[name]


def children_of(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]

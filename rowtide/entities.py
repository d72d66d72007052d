"""The four keyed entities and the schemas derived from them.

One spec per entity holds the key, the columns (kind, staging width, path in
the landed profile), the single column a staging upsert changes on a key
conflict, and the columns cleaning requires.  Staging, wire and serving
schemas are all derived from it, so a user can declare an entity of their
own and reuse every operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column kinds and their types in each layer.
#   text   string in every layer; ``width`` is the staging VARCHAR width
#   int    int in every layer
#   number int in staging, JSON integer on the wire, string when served
#   money  decimal(10,2) in staging, base64 unscaled bytes on the wire, double served
#   time   timestamp in staging, epoch milliseconds on the wire, timestamp served
MONEY = T.DecimalType(10, 2)

_STAGING = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "number": T.IntegerType(),
    "money": MONEY,
    "time": T.TimestampType(),
}
_WIRE = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "number": T.IntegerType(),
    "money": T.StringType(),
    "time": T.LongType(),
}
_SERVING = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "number": T.StringType(),
    "money": T.DoubleType(),
    "time": T.TimestampType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    kind: str = "text"
    width: int | None = None
    path: str | None = None  # dotted path in the landed bundle


@dataclass(frozen=True)
class EntitySpec:
    name: str
    key: str
    fields: tuple[Field, ...]
    update_column: str
    required: tuple[str, ...]
    root: str  # struct of the bundle the columns come from: "user" or "purchase"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def topic(self, prefix: str = "src01", database: str = "profile_store") -> str:
        return f"{prefix}.{database}.{self.name}"

    def _schema(self, types: dict, key_nullable: bool) -> T.StructType:
        return T.StructType(
            [
                T.StructField(f.name, types[f.kind], key_nullable or f.name != self.key)
                for f in self.fields
            ]
        )

    def staging_schema(self, key_nullable: bool = True) -> T.StructType:
        return self._schema(_STAGING, key_nullable)

    def wire_schema(self) -> T.StructType:
        return self._schema(_WIRE, True)

    def serving_schema(self, key_nullable: bool = True) -> T.StructType:
        return self._schema(_SERVING, key_nullable)


def _f(name, kind="text", width=None, path=None):
    return Field(name, kind, width, path)


USERS = EntitySpec(
    name="users",
    key="user_id",
    fields=(
        _f("user_id", width=100, path="login.uuid"),
        _f("gender", width=10, path="gender"),
        _f("title", width=100, path="name.title"),
        _f("first_name", width=100, path="name.first"),
        _f("last_name", width=100, path="name.last"),
        _f("email", width=255, path="email"),
        _f("dob_date", width=50, path="dob.date"),
        _f("dob_age", "int", path="dob.age"),
        _f("registered_date", width=50, path="registered.date"),
        _f("registered_age", "int", path="registered.age"),
        _f("phone", width=50, path="phone"),
        _f("cell", width=50, path="cell"),
        _f("nat", width=10, path="nat"),
    ),
    update_column="email",
    required=("email",),
    root="user",
)

LOGINS = EntitySpec(
    name="logins",
    key="user_id",
    fields=(
        _f("user_id", width=100, path="login.uuid"),
        _f("username", width=100, path="login.username"),
        _f("password", width=100, path="login.password"),
        _f("salt", width=50, path="login.salt"),
        _f("md5", width=100, path="login.md5"),
        _f("sha1", width=100, path="login.sha1"),
        _f("sha256", width=100, path="login.sha256"),
    ),
    update_column="username",
    required=("username",),
    root="user",
)

LOCATIONS = EntitySpec(
    name="locations",
    key="user_id",
    fields=(
        _f("user_id", width=100, path="login.uuid"),
        _f("street_number", "number", path="location.street.number"),
        _f("street_name", width=255, path="location.street.name"),
        _f("city", width=255, path="location.city"),
        _f("state", width=255, path="location.state"),
        _f("country", width=100, path="location.country"),
        _f("postcode", width=50, path="location.postcode"),
        _f("latitude", width=50, path="location.coordinates.latitude"),
        _f("longitude", width=50, path="location.coordinates.longitude"),
        _f("timezone_offset", width=10, path="location.timezone.offset"),
        _f("timezone_desc", width=255, path="location.timezone.description"),
    ),
    update_column="city",
    required=("city",),
    root="user",
)

PURCHASES = EntitySpec(
    name="purchases",
    key="purchase_id",
    fields=(
        _f("purchase_id", width=100, path="purchase_id"),
        _f("user_id", width=100, path="user_id"),
        _f("product", width=255, path="product"),
        _f("unit_price", "money", path="unit_price"),
        _f("quantity", "int", path="quantity"),
        _f("total", "money", path="total"),
        _f("timestamp", "time", path="timestamp"),
    ),
    update_column="total",
    required=("user_id",),
    root="purchase",
)

ENTITIES = {e.name: e for e in (USERS, LOGINS, LOCATIONS, PURCHASES)}
